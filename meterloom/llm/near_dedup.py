"""Near-duplicate texts by weighted MinHash signatures over word shingles.

A text is the multiset of its five-word shingles. Every shingle runs Poisson processes over its
discretised weight: one for the first unit and one for each further doubling, whose points carry
a level and count only up to the shingle's weight. A signature component keeps the earliest
point that falls to it, so two texts agree on a component with exactly their weighted Jaccard
similarity. Bands of components propose pairs; the multisets of proposed pairs are then compared
in full, and linked texts form a class. A band shared by many texts proposes only pairs with two of
them; the others are paired by their rarest shingles, of which texts so similar must share one. There,
classes meet before their members do, and a member only meets the classes that it may have a link to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.llm.components import connected_components, join_components, with_component
from meterloom.llm.store import keep_for_joins as keep, read_documents
from meterloom.llm.words import Words, as_texts, hash_strings, mix, slices, split

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# 22 bands of 5 components propose a pair of similarity 0.8 with probability 0.9998
BANDS, BAND_ROWS = 22, 5
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
NEVER = np.uint64(2**64 - 1)
COUNTERS = 1 << 21


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, shingle hash) of every run of five words; a shorter text is one shingle."""
    word = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    size = np.diff(words.offsets)
    n = np.where(size > 0, np.maximum(size - SHINGLE_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(size)), n)
    start = words.offsets[:-1][text] + np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    hashed = np.zeros(len(text), np.uint64)
    for k in range(SHINGLE_WORDS):
        inside = k < size[text]
        hashed[inside] = mix(hashed[inside] * np.uint64(31) + word[start[inside] + k] + np.uint64(k))
    return text, hashed


def count_pairs(text: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, item) pairs with their counts, in text order.

    An item is known by 46 bits of its hash from here on, which leaves room to sort both as one.
    """
    keys = np.sort(text.astype(np.uint64) << np.uint64(46) | item >> np.uint64(18))
    at = np.flatnonzero(np.diff(keys, prepend=NEVER) != 0)
    keys, count = keys[at], np.diff(at, append=len(keys))
    return (keys >> np.uint64(46)).astype(np.int64), keys & np.uint64(2**46 - 1), count


def signatures(text: np.ndarray, item: np.ndarray, weight: np.ndarray, texts: int, size: int) -> np.ndarray:
    """A (texts, size) array of signature components; a text without items keeps `NEVER`."""
    out = np.full(texts * size, NEVER)
    total = np.bincount(text, weight, minlength=texts)
    # levels (0, 1], (1, 2], (2, 4], ...: as many streams per item as its weight reaches into
    blocks = 1 + np.ceil(np.log2(weight)).astype(np.int64)
    of = np.repeat(np.arange(len(text)), blocks)
    block = np.arange(len(of)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    rate = np.where(block > 0, 2.0 ** (block - 1), 1.0)
    seed = mix(item[of] + GOLDEN * block.astype(np.uint64))
    todo, reach = total > 0, np.log(size) + 4
    while todo.any():
        limit = np.where(todo, reach * size / np.maximum(total, 1), 0)
        live = np.flatnonzero(todo[text[of]])
        clock, drawn = np.zeros(len(live)), 0
        step = int(np.clip(reach * size * todo.sum() / max(1, len(live)), 1, 4))
        while len(live):
            number = np.arange(drawn, drawn + step, dtype=np.uint64) + np.uint64(1)
            bits = mix(seed[live][:, None] + number * GOLDEN)
            gap = -np.log(((bits >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / rate[live][:, None]
            time = clock[:, None] + np.cumsum(gap, axis=1)
            row, column = np.nonzero(time < limit[text[of[live]]][:, None])
            stream, point = live[row], mix(bits[row, column] ^ GOLDEN)
            span = np.where(block[stream] > 0, rate[stream], 1).astype(np.uint64)
            level = np.where(block[stream] > 0, span + np.uint64(1) + (point >> np.uint64(40)) % span, 1)
            fits = level <= weight[of[stream]]
            stream, point, when = stream[fits], point[fits], time[row, column][fits]
            key = (when.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (point & np.uint64(2**32 - 1))
            component = ((point >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
            np.minimum.at(out, text[of[stream]] * size + component, key)
            go_on = time[:, -1] < limit[text[of[live]]]
            live, clock = live[go_on], time[go_on, -1]
            drawn, step = drawn + step, min(2 * step, 1024)
        todo &= (out.reshape(texts, size) == NEVER).any(axis=1)
        reach *= 2
    return out.reshape(texts, size)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split(batch["text"], lower=False)
        text, hashed = shingles(words)
        text, hashed, count = count_pairs(text, hashed)
        signed = signatures(text, hashed, count, batch.num_rows, BANDS * BAND_ROWS)
        bands = np.zeros((batch.num_rows, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for row in range(BAND_ROWS):
            bands = mix(bands * np.uint64(31) + signed[:, row::BAND_ROWS][:, :BANDS])
        # equal multisets have equal sums of two independent scramblings
        parts = [np.zeros(batch.num_rows, np.uint64) for _ in range(2)]
        for k, part in enumerate(parts):
            np.add.at(part, text, mix(mix(hashed + np.uint64(k)) * count.astype(np.uint64)))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "same_a": parts[0].view(np.int64), "same_b": parts[1].view(np.int64),
            "bands": pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel().view(np.int64))})


def overlap(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle multisets of paired texts (two empty ones: 1)."""
    keys = []
    for texts in (left, right):
        text, hashed = shingles(split(texts, lower=False))
        keys.append(count_pairs(text, hashed))
    text, hashed, count = (np.concatenate(x) for x in zip(*keys))
    order = np.argsort(text.astype(np.uint64) << np.uint64(46) | hashed, kind="stable")
    text, hashed, count = text[order], hashed[order], count[order]
    same = (text[1:] == text[:-1]) & (hashed[1:] == hashed[:-1])
    common = np.bincount(text[1:][same], np.minimum(count[1:], count[:-1])[same], minlength=len(left))
    total = np.bincount(text, count, minlength=len(left)) - common
    return np.where(total > 0, common / np.maximum(total, 1), 1.0)


def _compared(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) with the `similarity` of their texts."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2 << 20):
            yield pa.RecordBatch.from_pydict({"a": batch["a"], "b": batch["b"], "similarity": overlap(batch["text"], as_texts(batch["other"]))})

    texts = docs.select("doc_id", "text")
    return (pairs.join(texts.withColumnRenamed("doc_id", "a"), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b")
            .select("a", "b", "text", "other").mapInArrow(compare, "a long, b long, similarity double"))


def _verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts overlap by the least similarity or more."""
    return _compared(docs, pairs).where(F.col("similarity") >= SIMILARITY).select("a", "b")


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents whose id is in `wanted`, and few others, without moving any text.

    A bit set tells them apart: 16 bits per wanted id, up to 32 MB. Beyond that more texts pass,
    which costs time but changes no result.
    """
    bits = min(1 << 28, max(1 << 15, 1 << (16 * wanted.distinct().count()).bit_length()))
    at = F.col("doc_id").bitwiseAND(F.lit(bits - 1))
    blocks = wanted.groupBy(F.floor(at / 32768).alias("block")).agg(F.bitmap_construct_agg(at % 32768).alias("bits")).collect()
    bitmap = bytearray(bits // 8)
    for block, part in blocks:
        bitmap[block * 4096:(block + 1) * 4096] = part
    shared = docs.sparkSession.sparkContext.broadcast(bytes(bitmap))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            place = batch["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64) & (bits - 1)
            yield batch.filter(pa.array(known[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1))

    return docs.mapInArrow(choose, docs.schema)


def _joined(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Classes that `pairs` (a, b, votes) make: first each text with its likeliest partner, then only
    pairs that would join two classes."""
    best = keep(pairs.groupBy("a").agg(F.max(F.struct("votes", F.negative("b").alias("b"))).alias("top"))
                .select("a", F.negative("top.b").alias("b")), "near-best")
    class_of = connected_components(_verified(docs, best))
    apart = with_component(with_component(pairs.select("a", "b"), class_of, "a", "x"), class_of, "b", "y")
    apart = apart.where("x != y").select("a", "b").join(best, ["a", "b"], "left_anti")
    return join_components(class_of, _verified(docs, apart))


def _units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, unit) in text order: a shingle that occurs n times in a text gives n different units."""
    text, item, count = count_pairs(*shingles(split(texts, lower=False)))
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(text, count), mix(np.repeat(item, count) + GOLDEN * nth.astype(np.uint64))


def _facing(texts: DataFrame) -> DataFrame:
    """Members that may be similar to a text of another class: unit, a, class, other_class, size, most.

    `texts` has doc_id, text and class. All units are put in one order, rare ones first. If the first
    unit that two texts share has `left` units of a text from it on, they share at most that many, so
    only units early enough for the least similarity need to be matched. Counts are by hash and may
    be too high, which changes the order but loses no pair.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in slices(batches):
            total += np.bincount((_units(batch["text"])[1] % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        slot = np.flatnonzero(total)
        for at in range(0, len(slot), 1 << 16):
            part = slot[at:at + (1 << 16)]
            yield pa.RecordBatch.from_pydict({"slot": part.astype(np.int32), "n": total[part]})

    counts = texts.select("text").mapInArrow(tally, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    often = np.zeros(COUNTERS, np.uint32)
    often[counts["slot"]] = np.minimum(counts["n"], 2**32 - 1)
    shared = texts.sparkSession.sparkContext.broadcast(often)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, unit = _units(batch["text"])
            seen = shared.value[(unit % np.uint64(COUNTERS)).astype(np.int64)]
            order = np.lexsort((unit, seen, text))
            unit, seen = unit[order], seen[order]
            size = np.bincount(text, minlength=batch.num_rows)
            left = size[text] - (np.arange(len(text)) - (np.cumsum(size) - size)[text])
            # similar texts share at least SIMILARITY * size units; a unit counted once has no partner
            at = np.flatnonzero((left >= SIMILARITY * size[text] - 1e-6) & (seen > 1))
            yield pa.RecordBatch.from_pydict({
                "unit": unit[at].view(np.int64), "a": batch["doc_id"].take(pa.array(text[at])),
                "class": batch["class"].take(pa.array(text[at])), "size": size[text[at]],
                # the largest partner for which so many common units are enough
                "most": left[at] * (1 + SIMILARITY) / SIMILARITY - size[text[at]] + 1e-6})

    rare = keep(texts.mapInArrow(rarest, "unit long, a long, class long, size long, most double"), "near-rare")
    # a member meets whole classes, not their members
    classes = rare.groupBy("unit", F.col("class").alias("other_class")).agg(F.min("size").alias("other_size"), F.max("most").alias("other_most"))
    fits = (F.col("class") != F.col("other_class")) & (F.col("most") >= F.col("other_size")) & (F.col("other_most") >= F.col("size"))
    return keep(rare.join(classes, "unit").where(fits).select(rare.columns + ["other_class"]), "near-facing")


def _join_crowded(texts: DataFrame, class_of: DataFrame) -> DataFrame:
    """`class_of` after all links between the classes of `texts` (doc_id, text, class).

    Of two classes that face each other, the members of the smaller one are compared with one text of
    the larger. That often joins them. Otherwise it rules out most pairs: one minus the similarity is a
    distance, so a text far from another cannot be near a third one that is close to it.
    """
    facing = _facing(texts)
    sides = keep(facing.groupBy("class", "other_class").agg(F.countDistinct("a").alias("n")), "near-sides")
    others = sides.select(F.col("class").alias("other_class"), F.col("other_class").alias("class"), F.col("n").alias("other_n"))
    fewer = sides.join(others, ["class", "other_class"]).where("n < other_n or (n = other_n and class < other_class)")
    fewer = keep(facing.join(fewer.select("class", "other_class"), ["class", "other_class"], "left_semi"), "near-fewer")
    middle = texts.groupBy("class").agg(F.min("doc_id").alias("b"))
    other_middle = middle.select(F.col("class").alias("other_class"), "b")
    away = keep(_compared(texts, fewer.select("a", "other_class").distinct().join(other_middle, "other_class").select("a", "b")), "near-away")
    class_of = join_components(class_of, away.where(F.col("similarity") >= SIMILARITY).select("a", "b"))

    apart = with_component(with_component(fewer, class_of, "class", "x"), class_of, "other_class", "y").where("x != y")
    left = apart.join(other_middle, "other_class").join(away, ["a", "b"]).select(*fewer.columns, "similarity")
    radius = _compared(texts, facing.select("a", "class").distinct().join(middle, "class").select("a", "b"))
    right = facing.join(keep(radius, "near-radius").select("a", F.col("similarity").alias("other_similarity")), "a").select(
        "unit", F.col("class").alias("other_class"), F.col("other_class").alias("class"), F.col("a").alias("b"),
        F.col("size").alias("other_size"), F.col("most").alias("other_most"), "other_similarity")
    fits = ((F.col("most") >= F.col("other_size")) & (F.col("other_most") >= F.col("size"))
            & (F.col("other_similarity") - F.col("similarity") <= 1 - SIMILARITY + 1e-6))
    pairs = keep(left.join(right, ["unit", "class", "other_class"]).where(fits).select("a", "b").distinct(), "near-pairs")
    return join_components(class_of, _verified(texts, pairs))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Classes of near-duplicate texts: doc_id, class_id, class_size, kept.

    Texts whose five-word shingles overlap by 0.8 or more are linked, and linked texts form one
    class, named by its smallest doc_id; that document is the one kept. Letter case and spacing
    are ignored. Null and empty texts are equal to one another. Copies are folded into one
    representative before any pairing. Rows without a doc_id are not
    reported; rows that repeat a doc_id are reported once; an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    signed = keep(docs.mapInArrow(_sign, "doc_id long, same_a long, same_b long, bands array<long>"), "near-signatures")
    same = ["same_a", "same_b"]
    copies = signed.groupBy(same).agg(F.min("doc_id").alias("node"))
    members = signed.select("doc_id", *same).distinct().join(copies, same).select("doc_id", "node")
    heads = signed.join(copies.select(F.col("node").alias("doc_id"), *same), ["doc_id", *same], "left_semi")
    rows = keep(heads.select(F.col("doc_id").alias("a"), F.explode("bands").alias("band")), "near-bands")
    ends = keep(rows.groupBy("band").agg(F.min("a").alias("low"), F.max("a").alias("high")).where("low < high"), "near-ends")
    pairs = keep(rows.join(ends, "band").select("a", F.explode(F.array("low", "high")).alias("b")).where("a != b")
                 .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .groupBy("a", "b").agg(F.count(F.lit(1)).alias("votes")), "near-pairs")
    docs = keep(_texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))), "near-texts")
    class_of = _joined(docs, pairs)
    # texts between the two ends of a band have not met; those still in different classes may be similar
    between = keep(with_component(rows.join(ends, "band").where("low < a and a < high").select("a", "band"), class_of, "a", "class"), "near-between")
    mixed = between.groupBy("band").agg(F.min("class").alias("x"), F.max("class").alias("y")).where("x < y")
    unmet = keep(between.join(mixed, "band", "left_semi").select(F.col("a").alias("doc_id"), "class").distinct(), "near-unmet")
    if not unmet.isEmpty():
        class_of = _join_crowded(keep(_texts_of(docs, unmet.select("doc_id")).join(unmet, "doc_id"), "near-texts"), class_of)
    classes = keep(members.join(class_of, "node", "left").select("doc_id", F.coalesce("component", "node").alias("class_id")), "near-classes")
    sizes = classes.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    return classes.join(sizes, "class_id").select("doc_id", "class_id", "class_size", (F.col("doc_id") == F.col("class_id")).alias("kept"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of `docs`, unchanged, with one document of each near-duplicate class.

    A doc_id with several texts stays if any of them is kept; rows without a doc_id stay.
    """
    dropped = near_duplicates(docs).groupBy("doc_id").agg(F.max("kept").alias("kept")).where(~F.col("kept"))
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of the whole `documents` table."""
    return near_duplicates(read_documents(spark, folder))
