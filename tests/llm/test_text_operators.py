"""Text operators against brute-force versions, on small made-up rows with odd cases among them."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterloom.llm import (decontamination, exact_dedup, language, near_dedup, packing, privacy, quality,
                           token_shards, toxicity, words)
from meterloom.llm.components import connected_components
from meterloom.llm.tokens import encoder, read_tokenizer, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, keep_id string, n long"
COLOURS = "amber azure coral ebony green ivory lilac mauve olive pearl ruby sepia topaz umber white".split()


def sentence(seed: int, size: int) -> str:
    random = np.random.default_rng(seed)
    return " ".join(f"{COLOURS[random.integers(15)]}{'abcdefghij'[random.integers(10)]}" for _ in range(size))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: null, empty, blank, very long, copies, near copies, repeated rows."""
    base = sentence(1, 80)
    near = base.replace(base.split()[40], "changed", 1)
    texts = [None, "", " \n", base, base.upper(), base, near, sentence(2, 9000), "one", "ONE", "a b", "Éa ß 👍"]
    out = [(k, t, None if k % 3 else "en", None, None) for k, t in enumerate(texts)]
    return [*out, *[(100 + k, sentence(50 + k, 30), "en", "x", 1) for k in range(20)], out[3], out[8]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def fold(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("missing", [None, ""])
def test_slices_keep_every_word(missing):
    texts = [missing if k % 7 == 0 else sentence(k, k % 40) for k in range(300)]
    whole = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())}).slice(5)
    found = []
    for part in words.slices([whole], 1000):
        cut = words.split(part["text"])
        names = cut.vocabulary.to_pylist()
        found += [[names[c] for c in cut.codes[a:b]] for a, b in zip(cut.offsets, cut.offsets[1:])]
    assert found == [(t or "").split() for t in texts[5:]]


def test_exact_copies(docs, rows, empty):
    groups: dict[str, list[int]] = {}
    for row in rows:
        groups.setdefault(fold(row[1]), []).append(row[0])
    want = sorted((k, max(groups[fold(t)]), len(groups[fold(t)]), k == max(groups[fold(t)]),
                   hashlib.sha256(fold(t).encode()).hexdigest()) for k, t, *_ in rows)
    assert sorted(map(tuple, exact_dedup.dedup_exact(docs).collect())) == want
    everything_new = exact_dedup.dedup_exact(docs, F.col("doc_id") < 0)
    assert sorted(map(tuple, everything_new.collect())) == want
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({max(g) for g in groups.values()})
    assert exact_dedup.dedup_exact(empty).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(0).integers(0, 2**63, (5000, 4)).astype(np.uint64)
    levels, slot = exact_dedup.build_slots(keys)
    assert sorted(slot) == list(range(5000))
    assert (exact_dedup.find_slots(levels, keys) == slot).all()


def test_weighted_signatures_are_unbiased():
    random, agree = np.random.default_rng(5), []
    left = random.integers(0, 9, 60)
    right = np.where(random.random(60) < 0.6, left, random.integers(0, 9, 60))
    for seed in range(40):
        item = np.arange(60, dtype=np.uint64) + np.uint64(1000 * seed + 7)
        text = np.repeat([0, 1], [(left > 0).sum(), (right > 0).sum()])
        both = near_dedup.signatures(text, near_dedup.mix(np.concatenate([item[left > 0], item[right > 0]])),
                                     np.concatenate([left[left > 0], right[right > 0]]), 2, 100)
        agree.append((both[0] == both[1]).mean())
    assert abs(np.mean(agree) - np.minimum(left, right).sum() / np.maximum(left, right).sum()) < 0.03


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    texts = {row[0]: row[1] or "" for row in rows}

    def bag(text):
        words = text.lower().split()
        return Counter(tuple(words[k:k + 5]) for k in range(max(len(words) - 4, min(len(words), 1))))

    bags, lead = {k: bag(t) for k, t in texts.items()}, {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                union = sum((bags[a] | bags[b]).values())
                if not union or sum((bags[a] & bags[b]).values()) / union >= 0.8 or a == b:
                    lead[a] = lead[b] = min(lead[a], lead[b])
    found = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: r.class_id for r in found} == lead and len(found) == len(texts)
    assert all(r.class_size == sum(x == r.class_id for x in lead.values()) for r in found)
    assert near_dedup.near_duplicates(empty).count() == 0


def test_crowded_classes_meet_as_a_whole(spark, monkeypatch):
    """Members of two large classes are not paired with each other, whether the classes join or not."""
    common, left, right = sentence(70, 150), sentence(71, 60), sentence(72, 60)
    edited = lambda text, k: " ".join(w if i != k else f"edit{k}" for i, w in enumerate(text.split()))
    apart = [(f"{edited(common, k)} {end}") for end in (left, right) for k in range(40)]
    schema = "doc_id long, text string, class long"
    classes = lambda of: spark.createDataFrame([(k, of(k)) for k in range(80) if of(k) != k], "node long, component long")
    texts = spark.createDataFrame([(k, t, k // 40 * 40) for k, t in enumerate(apart)], schema)
    compared = []
    compare = near_dedup._compared
    monkeypatch.setattr(near_dedup, "_compared", lambda docs, pairs: compared.append(pairs.count()) or compare(docs, pairs))
    components = near_dedup._join_crowded(texts, classes(lambda k: k // 40 * 40)).collect()
    assert {r.node: r.component for r in components} == {k: k // 40 * 40 for k in range(80) if k % 40}
    assert sum(compared) <= 200
    compared.clear()
    near = spark.createDataFrame([(k, f"{edited(common, k)} {left}", k % 2) for k in range(80)], schema)
    components = near_dedup._join_crowded(near, classes(lambda k: k % 2)).collect()
    assert {r.node: r.component for r in components} == {k: 0 for k in range(1, 80)}
    assert sum(compared) <= 200


def test_near_pairs_within_a_family_of_less_similar_texts(spark):
    """Made-up texts share one passage (similarity 0.78); each has one partner at 0.82."""
    tail = lambda name, size: " ".join(f"{name}x{k}" for k in range(size))
    texts = [(k, f"{sentence(5, 204)} {tail(f'pair{k // 2}', 5)} {tail(f'own{k}', 23)}") for k in range(60)]
    found = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {k: k // 2 * 2 for k in range(60)}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 102), (102, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{k: 0 for k in range(1, 41)}, 101: 100, 102: 100}


def test_walk_keys_select_and_miss_no_match():
    """Against the edit distance from every item to every window, on texts with edited copies of items."""
    random = np.random.default_rng(5)
    items = [sentence(700 + k, int(random.integers(8, 40))) for k in range(40)]
    texts = []
    for k in range(200):
        copy = items[k % 40].split()
        for _ in range(int(random.integers(len(copy) // 4 + 1))):
            at, kind = random.integers(len(copy)), random.integers(3)
            copy[at:at + int(kind != 0)] = ["other"][:int(kind != 2)]
        texts.append(" ".join([sentence(2000 + k, 20), *copy, sentence(3000 + k, 20)]))
    index, split = decontamination.ItemIndex(list(range(40)), items), words.split(pa.array(texts, pa.large_string()), lower=False)
    found = index.search(split)
    got = set(zip(found["text"].tolist(), found["item"].tolist()))

    symbols = decontamination._symbols(split)
    start, end = np.arange(len(symbols)), split.offsets[1:][split.text_of_word()]
    want, shared = set(), []
    for item in range(40):
        length, edits = np.full(len(start), index.length[item]), index.edits[item]
        near = decontamination.edit_distances(np.repeat(index.windows[item:item + 1], len(start), 0), length,
                                              decontamination._windows(symbols, start, length + edits, end)) <= edits
        want |= {(int(t), item) for t in split.text_of_word()[near]}
        keys = decontamination.walk_keys(decontamination._windows(symbols, start, length, end), length, index.walks)
        elsewhere = split.text_of_word() % 40 != item
        shared.append(np.isin(keys, index.keys[index.key_item == item]).any(axis=1)[elsewhere].mean())
    assert got <= want and len(got) >= 0.95 * len(want) and len(want) > 100
    assert np.mean(shared) < 0.05


def test_edited_benchmark_passages_are_found(spark, docs, empty):
    items = [(k, sentence(900 + k, 30)) for k in range(20)] + [(77, None), (78, "")]
    texts = []
    for k in range(20):
        words = items[k][1].split()
        words[5], words[20:21] = "other", ["two", "more"]
        texts.append((1000 + k, sentence(300 + k, 50) + " " + " ".join(words) + " " + sentence(400 + k, 50), "en", None, None))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    both = docs.union(spark.createDataFrame(texts, SCHEMA))
    found = decontamination.find_passages(both, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1000 + k, k) for k in range(20)}
    assert {r.edits for r in found} == {3}
    clean = decontamination.drop_contaminated(both, benchmark)
    assert clean.count() == docs.count() and clean.columns == docs.columns
    assert decontamination.find_passages(both, benchmark.where("item_id < 0")).count() == 0
    assert decontamination.find_passages(empty, benchmark).count() == 0


def test_packing_keeps_every_token_and_pads_nothing(docs, rows, empty):
    coder = encoder(read_tokenizer(tokenizer_path())).tokenizer
    want = {k: [*coder.encode(t or "", add_special_tokens=False).ids, 2] for k, t, *_ in rows}
    pieces = packing.pack(docs, tokenizer_path()).collect()
    fill: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == fill.get(p.sequence_id, 0)
        fill[p.sequence_id] = p.offset + p.length
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert ids == want[p.doc_id][p.start:p.start + p.length] and p.doc_tokens == len(want[p.doc_id])
    assert all(n <= 4096 and n & (n - 1) == 0 for n in fill.values())
    assert sum(fill.values()) == sum(len(want[row[0]]) for row in rows)
    assert packing.pack(empty, tokenizer_path()).count() == 0


def test_token_shards_round_trip(spark, docs, rows, empty, scratch):
    token_shards.write_shards(docs, tokenizer_path(), f"{scratch}/shards")
    coder = encoder(read_tokenizer(tokenizer_path())).tokenizer
    start = 0
    found = sorted(token_shards.read_shards(spark, f"{scratch}/shards").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted(row[0] for row in rows)
    texts = {row[0]: row[1] or "" for row in rows}
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == start and ids == [*coder.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
        start += len(ids)
    token_shards.write_shards(empty, tokenizer_path(), f"{scratch}/none")
    assert token_shards.read_shards(spark, f"{scratch}/none").count() == 0


def test_wavelet_matrix_access_count_and_locate():
    random = np.random.default_rng(0)
    tokens = random.integers(0, 300, 3000).astype(np.uint32)
    matrix = token_shards.WaveletMatrix.build(tokens)
    assert (matrix.decode() == tokens).all()
    for at in random.integers(0, 3000, 50).tolist():
        token = int(tokens[at])
        places = np.flatnonzero(tokens == token)
        assert matrix.access(at) == token and matrix.count(token, at) == (places < at).sum()
        assert matrix.locate(token, int((places < at).sum())) == at and matrix.locate(token, len(places)) == -1


def test_personal_data_and_revealing_terms(spark, docs, empty):
    # made-up person and addresses
    texts = [(k, f"{COLOURS[k]} {COLOURS[k + 1]} Quist jq@made.example {COLOURS[k + 2]} 10.0.0.{k}", None, None, None) for k in range(8)]
    texts += [(900, "call +1 (212) 555-0100, card 4111 1111 1111 1111, not 300.1.1.1 or 1234567890123", None, None, None)]
    both = docs.union(spark.createDataFrame([(200 + r[0], *r[1:]) for r in texts], SCHEMA))
    found = privacy.find_personal_data(both)
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found.collect()}
    assert spans[1100] == [("card", 29, 48), ("phone", 5, 22)]
    assert all([s[0] for s in spans[200 + k]][:2] == ["email", "ip"] and spans[200 + k][2:3] for k in range(8))
    assert all(not spans[r] for r in range(12))
    masked = {r.doc_id: r.text for r in privacy.sanitise(both, found).collect()}
    assert "Quist" not in masked[203] and "@" not in masked[203] and masked[3] == sentence(1, 80)
    assert privacy.find_personal_data(empty).count() == 0


def test_name_beside_an_address_seen_once_is_masked(spark):
    # made-up person and address, in one text and its copy
    texts = [(k, sentence(k, 30)) for k in range(400)] + [(k, f"{sentence(7, 9)} Quist jq@made.example {sentence(8, 9)}") for k in (900, 901)]
    both = spark.createDataFrame(texts, "doc_id long, text string")
    masked = {r.doc_id: r.text for r in privacy.sanitise(both, privacy.find_personal_data(both)).collect()}
    assert masked[900] == masked[901] == f"{sentence(7, 9)} [term] [email] {sentence(8, 9)}"


def test_names_are_masked_and_rare_words_are_not(spark):
    """Every text has many words of its own; made-up people stand beside their addresses."""
    own = lambda k: " ".join(f"{COLOURS[k % 15]}{COLOURS[n]}{'x' * (k // 15 % 15)}{'z' * (k // 225)}" for n in range(15))
    name = lambda k: f"Q{COLOURS[k % 15]}{'o' * (k // 15 + 1)}"
    plain = [(k, f"{sentence(k, 60)} {own(k)} {sentence(k + 5000, 60)}") for k in range(2000)]
    people = [(k, f"{t} {own(k)} {sentence(k, 9)} {name(k)} made{k}@made.example {sentence(k + 9, 9)}") for k, t in plain[:60]]
    both = spark.createDataFrame(people + plain[60:], "doc_id long, text string")
    texts, named, other, words = dict(people), 0, 0, 0
    for r in privacy.find_personal_data(both).where("doc_id < 60").collect():
        terms = [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind in ("generalise", "remove")]
        named += name(r.doc_id) in terms
        other += len(set(terms) - {name(r.doc_id)})
        words += len(texts[r.doc_id].split()) - 2
    assert named >= 54 and other <= 0.01 * words


def test_rows_are_masked_by_their_own_text(spark):
    # made-up addresses; two rows share an id, one has none
    rows = [(1, "to a@made.example"), (1, "b@made.example now"), (None, "or c@made.example"), (None, None)]
    both = spark.createDataFrame(rows, "doc_id long, text string")
    masked = [r.text for r in privacy.sanitise(both, privacy.find_personal_data(both)).collect()]
    assert len(masked) == 4 and not any("@" in x for x in masked) and sum("[email]" in x for x in masked) == 3


def test_every_mention_of_a_revealing_name_is_masked(spark):
    # made-up person and address, far apart
    text = f"Quist {sentence(7, 40)} jq@made.example {sentence(8, 40)} quist"
    both = spark.createDataFrame([*((k, sentence(k, 30)) for k in range(400)), (900, text)], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in privacy.sanitise(both, privacy.find_personal_data(both)).collect()}
    assert masked[900] == f"[term] {sentence(7, 40)} [email] {sentence(8, 40)} [term]"


def test_email_spans_equal_the_pattern():
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    random = np.random.default_rng(1)
    for _ in range(3000):
        text = "".join(random.choice(list("ab.@- é"), 14))
        assert list(privacy.emails(text)) == [m.span() for m in pattern.finditer(text)]


def test_language_of_held_out_texts(spark, docs, empty):
    words = {"de": ["und", "der", "nicht", "schön", "auch"], "es": ["que", "los", "niño", "para", "una"]}
    random = np.random.default_rng(2)
    text = lambda lang: " ".join(random.choice(words[lang], 20))
    learned = spark.createDataFrame([(k, text(lang), lang, None, None) for k in range(10) for lang in words] + [(99, None, "de", None, None)], SCHEMA)
    profiles = language.learn_profiles(learned)
    asked = spark.createDataFrame([(1, text("de"), None, None, None), (2, text("es"), None, None, None), (3, None, None, None, None),
                                   (4, "12 34!", None, None, None)], SCHEMA)
    assert {r.doc_id: r.lang_pred for r in language.identify(asked, profiles).collect()} == {1: "de", 2: "es", 3: "und", 4: "und"}
    assert {r.lang_pred for r in language.identify(asked, language.learn_profiles(empty)).collect()} == {"und"}


def test_letters_beyond_the_basic_plane_count():
    texts = pa.array(["\U0001E900\U0001E901 \U0001E902", "\U00010330\U00010331", "\U00020000", "\U0001F44D 12"], pa.large_string())
    assert language.count_ngrams(texts)[3].tolist() == [True, True, True, False]


def test_quality_model_orders_grades(spark, docs, empty):
    text = lambda grade, k: ["SPAM!! " * 20, sentence(k, 20) + " MEH", sentence(k, 30)][grade]
    rated = spark.createDataFrame([(k, text(k % 3, k), None, None, None) for k in range(90)], SCHEMA)
    model = quality.train(rated, rated.select("doc_id", (F.col("doc_id") % 3).alias("grade")))
    assert (np.diff(model.thresholds) > 0).all()
    scores = {r.doc_id: r.expected_grade for r in quality.score_quality(rated, model).collect()}
    assert np.mean([scores[k] for k in range(0, 90, 3)]) < 0.4 < 0.7 < np.mean([scores[k] for k in range(1, 90, 3)]) < 1.4
    assert quality.score_quality(docs, model).count() == docs.count()
    assert quality.select_documents(docs, model).columns == docs.columns
    untrained = quality.train(empty, empty.select("doc_id", F.lit(1).alias("grade")))
    assert quality.score_quality(empty, untrained).count() == 0


def test_toxic_neighbours_match_brute_force(spark, docs, empty):
    # "vile" and "foul" stand in for toxic words
    texts = [(k, sentence(k, 15) + (" vile" if k % 4 == 0 else "") + (" foul foul" if k % 8 == 0 else ""), None, None, None) for k in range(400)]
    learned = spark.createDataFrame(texts, SCHEMA)
    index = toxicity.learn_examples(learned, learned.select("doc_id", F.expr("int(doc_id % 4 = 0)").alias("toxic")))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(learned, index).collect()}
    assert min(scores[k] for k in range(0, 400, 4)) > 0.5 > max(v for k, v in scores.items() if k % 4)
    random = np.random.default_rng(3)
    dense = np.zeros((len(index.ids), len(index.terms)))
    cell = np.searchsorted(index.begin, np.arange(len(index.weight)), "right") - 1
    dense[index.example, np.searchsorted(index.cells, cell, "right") - 1] = index.weight
    np.testing.assert_allclose((dense**2).sum(axis=1), 1, rtol=1e-5)
    for _ in range(20):
        terms = np.sort(random.choice(len(index.terms), 12, replace=False))
        counts = random.integers(1, 9, 12)
        asked = (1 + np.log(counts)) * index.value[terms]
        best = np.sort(dense[:, terms] @ (asked / np.sqrt((asked**2).sum())))[::-1][:index.neighbours]
        found, cosine = index.nearest(terms, counts)
        np.testing.assert_allclose(np.pad(cosine, (0, len(best) - len(cosine))), best, atol=1e-6)
    conflicting = spark.createDataFrame([(k, k % 2) for k in range(20)] + [(k, 1) for k in range(20)], "doc_id long, toxic int")
    assert toxicity.learn_examples(learned, conflicting).toxic.tolist() == [1.0] * 20
    nothing = toxicity.learn_examples(empty, empty.select("doc_id", F.lit(1).alias("toxic")))
    assert {r.score for r in toxicity.score_toxicity(docs, nothing).collect()} == {0.0}


def test_checksum_columns(docs):
    assert packing.piece_table(docs, tokenizer_path()).where("doc_id = 0").first().ids_crc32 == zlib.crc32(np.array([2], "<u4").tobytes())


def test_pipeline_keeps_clean_documents_and_packs_each_once(spark, scratch):
    """All stages together, over made-up rows with nulls, copies and rejected texts; then over no rows."""
    import corpus_pipeline

    poor = "SPAM!! click " * 12
    good = [(k, sentence(k, 60)) for k in range(40)]
    passage = sentence(900, 40)
    edited = good[3][1].replace(good[3][1].split()[30], "changed", 1)
    other = [(100, None), (101, ""), (102, good[0][1].upper()), (103, edited), (104, f"{sentence(901, 30)} {passage} {sentence(902, 30)}")]
    docs = good + other + [(200 + k, poor + sentence(k, 3)) for k in range(40)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    write = lambda folder, name, rows, kind: spark.createDataFrame(rows, kind).write.parquet(f"{scratch}/{folder}/{name}.parquet")
    for folder, rows in (("some", docs), ("none", [])):
        write(folder, "documents", [(k, t, None, "made-up", None) for k, t in rows], schema)
        write(folder, "labels", [(k, int(k < 200), 0) for k, _ in rows], "doc_id long, quality int, toxic int")
        write(folder, "benchmark", [(1, passage), (2, None)], "item_id long, text string")
    pieces = corpus_pipeline.run(spark, f"{scratch}/some").collect()
    kept = {r.doc_id for r in pieces}
    assert {k for k, _ in good} - {0, 3, 102, 103} <= kept
    assert len(kept & {0, 102}) == 1 and len(kept & {3, 103}) == 1
    assert not kept & {104, *range(200, 240)}
    assert sum(r.length for r in pieces) == sum({r.doc_id: r.doc_tokens for r in pieces}.values())
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
