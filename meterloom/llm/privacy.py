"""Personal data in texts, and the terms that would give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern. Masking them is not
enough where other words point to the same person: a name that keeps company with one address
reveals it. The corpus tells how strongly: for a term t in texts with a protected value e, the
disclosure is PMI(t, e) / IC(e), the share of the value's information that the term carries. Where a
text holds several telling terms, a reader starts from those nearest to a value: the k-th nearest is
one of k candidates and tells log2(k) bits less. So ordinary rare words far from a value stay, and a
name far from it counts where nothing else in its text tells. From the lower threshold on, every
occurrence in a text with the value is to be generalised, from the upper one on removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterloom.llm.store import keep, read_documents
from meterloom.llm.words import hash_strings, slices, split

KINDS = ("email", "ip", "card", "phone")
LOCAL_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# the look-behind only spares tries inside a number, which fail like the one at its start
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")
WORD = re.compile(r"[^\W\d_]+(?:['-][^\W\d_]+)*")

UNSEEN_TEXTS = 2  # texts with a term but without the value that are assumed beyond those counted
GENERALISE, REMOVE = 0.8, 0.9
SIFT = 1 << 20
FOUND = ("row long, doc_id long, digest long, spans array<struct<kind:string,start:int,end:int>>, entities array<long>, "
         "words array<struct<term:string,start:int,end:int,distance:int>>")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Address spans, in time linear in the text: the local part is read backwards from each @."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_SIGNS:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if domain and start < at:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """All (kind, start, end) of personal data, by kind and start; ends are exclusive."""
    spans = [("email", a, b) for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


def _company(text: str, spans: list[tuple[str, int, int]]) -> tuple[list[int], list[dict]]:
    """Hashes of the distinct personal values of a text, and all words outside them with their distance to the nearest."""
    values = {text[a:b].lower() if kind == "email" else kind + NOT_DIGIT.sub("", text[a:b]) for kind, a, b in spans}
    words, at, far = [], 0, 2 * len(text)
    for a, b in [*sorted((a, b) for _, a, b in spans), (far, far)]:
        words += [{"term": m[0].lower(), "start": m.start(), "end": m.end(), "distance": min(a - m.end(), m.start() - at if at else far)}
                  for m in WORD.finditer(text, at, min(len(text), max(at, a)))]
        at = max(at, b)
    return hash_strings(pa.array(sorted(values), pa.string())).view(np.int64).tolist(), words


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = TaskContext.get().partitionId() << 40
    for batch in slices(batches):
        spans, company = [], []
        signs = pc.match_substring_regex(batch["text"], r"[0-9@]").to_pylist()
        for text, any_sign in zip(batch["text"].to_numpy(zero_copy_only=False), signs):
            spans.append(personal_spans(text) if any_sign else [])
            company.append(_company(text, spans[-1]) if spans[-1] else ([], []))
        as_rows = [[{"kind": k, "start": a, "end": b} for k, a, b in x] for x in spans]
        place = [("start", pa.int32()), ("end", pa.int32())]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.arange(first, first + batch.num_rows)), batch["doc_id"], batch["digest"],
            pa.array(as_rows, pa.list_(pa.struct([("kind", pa.string()), *place]))),
            pa.array([e for e, _ in company], pa.list_(pa.int64())),
            pa.array([w for _, w in company], pa.list_(pa.struct([("term", pa.string()), *place, ("distance", pa.int32())])))],
            names=["row", "doc_id", "digest", "spans", "entities", "words"])
        first += batch.num_rows


def _texts_per_term(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """In how many of all texts each of `terms` occurs: term, texts.

    A bit set of fixed size first sifts out most other words.
    """
    bits = np.zeros(SIFT, bool)
    bits[[r[0] for r in terms.select(F.pmod(F.crc32("term"), F.lit(SIFT)).cast("int")).distinct().collect()]] = True
    packed = np.packbits(bits).tobytes()

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zlib import crc32

        wanted = np.unpackbits(np.frombuffer(packed, np.uint8)).astype(bool)
        for batch in slices(batches):
            words = split(batch["text"], lower=False)
            parts = [[x for x in set(WORD.findall(w.lower())) if wanted[crc32(x.encode()) % SIFT]]
                     for w in words.vocabulary.to_numpy(zero_copy_only=False)]
            names = {x: k for k, x in enumerate(sorted({x for p in parts for x in p}))}
            size = np.array([len(p) for p in parts], np.int64)
            flat = np.array([names[x] for p in parts for x in p], np.int64)
            of = np.repeat(words.text_of_word(), size[words.codes])
            first = (np.cumsum(size) - size)[words.codes]
            at = np.repeat(first - (np.cumsum(size[words.codes]) - size[words.codes]), size[words.codes]) + np.arange(len(of))
            seen = np.unique(of * max(1, len(names)) + flat[at]) % max(1, len(names))
            yield pa.RecordBatch.from_pydict({
                "term": pa.array(list(names), pa.string()), "texts": np.bincount(seen, minlength=len(names)).astype(np.int64)})

    return (docs.select("text").mapInArrow(tally, "term string, texts long").groupBy("term").agg(F.sum("texts").alias("texts"))
            .join(terms, "term", "left_semi"))


def _further_copies(docs: DataFrame) -> DataFrame:
    """Ids of documents whose text another document with a smaller id has too."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("digest"))
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("first"))
    return texts.join(first, "digest").where("doc_id > first").select("doc_id").distinct()


def disclosing_terms(docs: DataFrame, company: DataFrame) -> DataFrame:
    """Terms that reveal a protected value: entity, term, disclosure, information (the value's, in bits).

    `company` has doc_id, the entities of a text and its terms. Copies of a text count once.
    A term seen once may be commoner than it looks, so a few more texts with it are assumed: rare
    terms disclose less in a small corpus, and nearly all of a value's information in a large one.
    """
    copies = keep(_further_copies(docs), "privacy-copies")
    docs, company = docs.join(copies, "doc_id", "left_anti"), company.join(copies, "doc_id", "left_anti")
    held = company.select("doc_id", F.explode("entities").alias("entity"), "terms")
    pairs = keep(held.select("doc_id", "entity", F.explode("terms").alias("term")).groupBy("entity", "term").agg(F.count_distinct("doc_id").alias("together")), "privacy-pairs")
    if pairs.isEmpty():
        return pairs.select("entity", "term", F.lit(0.0).alias("disclosure"), F.lit(0.0).alias("information"))
    texts = _texts_per_term(docs, pairs.select("term").distinct())
    of_entity = held.groupBy("entity").agg(F.count_distinct("doc_id").alias("entity_texts"))
    total = docs.count()
    share = F.least(F.lit(1.0), F.col("together") / (F.col("texts") + UNSEEN_TEXTS))
    return (pairs.join(texts, "term").join(of_entity, "entity")
            .withColumn("information", -F.log2(F.col("entity_texts") / F.lit(total + 1)))
            .select("entity", "term", (1 + F.log2(share) / F.col("information")).alias("disclosure"), "information")
            .where(F.col("disclosure") >= GENERALISE))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, digest (of the text) and spans (kind, start, end), by kind, then start.

    Kinds are email, ip, card and phone, then `generalise` and `remove` for disclosing terms.
    Offsets count characters; ends are exclusive. Null and empty texts have no spans. Rows that
    repeat a doc_id are reported each time.
    """
    found = keep(docs.select("doc_id", "text", F.xxhash64("text").alias("digest")).mapInArrow(_scan, FOUND), "privacy-found")
    holders = found.where(F.size("entities") > 0)
    terms = keep(disclosing_terms(docs, holders.select("doc_id", "entities", F.array_distinct("words.term").alias("terms"))), "privacy-terms")
    kind = F.when(F.col("disclosure") >= REMOVE, "remove").otherwise("generalise").alias("kind")
    telling = (holders.select("row", F.explode("entities").alias("entity")).join(terms, "entity")
               .groupBy("row", "term").agg(F.max(F.struct("disclosure", "information")).alias("of")).select("row", "term", "of.*"))
    words = holders.select("row", F.inline("words")).join(telling, ["row", "term"])
    nearest = words.groupBy("row", "term", "disclosure", "information").agg(F.min("distance").alias("distance"))
    candidates = F.rank().over(Window.partitionBy("row").orderBy("distance"))
    marked = nearest.select("row", "term", (F.col("disclosure") - F.log2(candidates) / F.col("information")).alias("disclosure"))
    added = (words.drop("disclosure").join(marked.where(F.col("disclosure") >= GENERALISE), ["row", "term"])
             .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(kind, "start", "end"))).alias("added")))
    return found.select("row", "doc_id", "digest", "spans").join(added, "row", "left").select(
        "doc_id", "digest", F.when(F.col("added").isNull(), F.col("spans")).otherwise(F.concat("spans", "added")).alias("spans"))


def sanitise(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Texts with personal data and disclosing terms masked: doc_id, text.

    Patterns become their kind in brackets, generalised terms `[term]`, removed terms nothing.
    `found` comes from `find_personal_data` on the same texts and is matched by text, so rows with a
    repeated or missing doc_id are masked like any other; texts without spans stay as they are.
    """

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                parts, at = [], 0
                for span in sorted(spans or [], key=lambda s: (s["start"], -s["end"])):
                    if span["start"] >= at:
                        word = {"generalise": "[term]", "remove": ""}.get(span["kind"], f"[{span['kind']}]")
                        parts += [text[at:span["start"]], word]
                        at = span["end"]
                    elif span["end"] > at:  # what sticks out of an overlapping span goes too
                        at = span["end"]
                out.append("".join([*parts, text[at:]]))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "text": pa.array(out, pa.string())})

    spans = found.where(F.size("spans") > 0).select("digest", "spans").dropDuplicates(["digest"])
    return (docs.select("doc_id", "text", F.xxhash64("text").alias("digest")).join(spans, "digest", "left")
            .mapInArrow(mask, "doc_id long, text string"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in the whole `documents` table."""
    found = find_personal_data(read_documents(spark, folder))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, KINDS), F.sha2(F.array_join(F.transform(base, place), ","), 256).alias("base_sha256"),
                        F.array_join(F.transform("spans", place), ",").alias("spans"))
