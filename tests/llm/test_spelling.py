"""Spelling variants against a comparison of all words, on texts the tests make up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from meterloom.llm.spelling import LetterSets, spelling_variants


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("abé", min_size=1, max_size=7), min_size=1, max_size=90, unique=True))
def test_letter_sets_find_all_words_one_letter_apart(words):
    a, b = LetterSets(pa.array(words)).pairs()
    assert list(zip(a, b)) == [(i, j) for i, x in enumerate(words) for j, y in enumerate(words) if one_apart(x, y)]


def expected(texts):
    runs = [run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    fold = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    n = {w: k for w, k in Counter(run.translate(fold) for run in runs).items() if len(w) >= 5 and k >= 3}
    near = {w: sorted((v for v in n if one_apart(v, w)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] if v and n[v[0]] >= 2 * n[w] else None for w, v in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def made_up_texts():
    rng = random.Random(6)
    base = ["".join(rng.choices("abcÉéß", k=rng.randint(4, 9))) for _ in range(60)]
    words = []
    for w in base:
        for times in (40, 15, 6, 3, 1):
            words += [w] * times
            at = rng.randrange(len(w))
            w = rng.choice([w[:at] + w[at + 1:], w[:at] + rng.choice("abcé") + w[at:], w[:at] + rng.choice("abcé") + w[at + 1:]])
    rng.shuffle(words)
    return [" ".join(words[i:i + 50]) for i in range(0, len(words), 50)] + [None, "", "1 2 3", "Tall-TALL,tall" * 3, ("q" * 3000 + " ") * 3]


def test_variants_match_a_comparison_of_all_words(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    assert {tuple(r) for r in spelling_variants(docs).collect()} == expected(texts)
    # halves shared by more words than one task takes are cut into parts
    monkeypatch.setattr("meterloom.llm.spelling.PART_WORDS", 3)
    assert {tuple(r) for r in spelling_variants(docs).collect()} == expected(texts)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("",)], "text string")).count() == 0
