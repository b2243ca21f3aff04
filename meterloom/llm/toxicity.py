"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over all terms of the labelled examples; terms whose use differs between
toxic and clean examples weigh more. A text's nearest examples by cosine vote on its label, weighted by
their similarity, and are returned as evidence. The search is exact: similar examples lie together in
blocks, each term knows its highest weight in every block that has it, and a block is read only if
the sum of those can beat the worst neighbour of the most promising blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.llm.store import read_documents
from meterloom.llm.words import Words, hash_strings, slices, split

NEIGHBOURS = 15
MAX_EXAMPLES = 2_048
CONTRAST = 8.0  # standard deviations between toxic and clean use at which a term has half its full weight
LEAST_WEIGHT = 0.02  # of a term used alike in both
BLOCK = 64
FIRST_BLOCKS = 4
MARKS = ".,;:!?\"'()[]*#%&$"


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash per distinct term, and each word's term."""
    hashed, at = np.unique(hash_strings(pc.utf8_trim(pc.utf8_lower(words.vocabulary), MARKS)), return_inverse=True)
    return hashed, at[words.codes]


def _count_terms(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, number of the term, count) in text order, and the hash of each numbered term."""
    hashed, at = _terms(words)
    width = max(1, len(hashed))
    keys, count = np.unique(words.text_of_word() * np.int64(width) + at, return_counts=True)
    return keys // width, keys % width, count, hashed


def _ranges(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """begin[0] .. end[0] - 1, begin[1] .. end[1] - 1, and so on."""
    size = end - begin
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())


class ExampleIndex:
    def __init__(self, examples: pd.DataFrame, neighbours: int = NEIGHBOURS):
        """`examples` has doc_id, toxic (0 or 1), terms (hashes) and counts, both as arrays."""
        self.neighbours = neighbours
        toxic, size = examples["toxic"].to_numpy(float), examples["terms"].map(len).to_numpy(np.int64)
        self.rate = toxic.mean() if len(toxic) else 0.0
        # texts without a known term: the rate among such examples, drawn towards the general one
        self.without_terms = (toxic[size == 0].sum() + 0.5 * self.rate) / ((size == 0).sum() + 0.5)
        gather = lambda name, kind: np.concatenate([np.zeros(0, kind), *examples[name]]).astype(kind)
        example = np.repeat(np.arange(len(examples)), size)
        self.terms, term = np.unique(gather("terms", np.uint64), return_inverse=True)
        self.value = self._value_of_terms(term, example, toxic)
        weight = (1 + np.log(gather("counts", np.float64))) * self.value[term]
        weight = weight / np.sqrt(np.maximum(np.bincount(example, weight**2, minlength=len(examples)), 1e-24))[example]
        # examples with the same weightiest term become neighbours in a block
        leading = np.zeros(len(examples), np.int64)
        order = np.lexsort((weight, example))
        last = np.flatnonzero(np.diff(example[order], append=-1))
        leading[example[order][last]] = term[order][last]
        place = np.lexsort((np.arange(len(examples)), leading, -toxic))
        self.ids, self.toxic = examples["doc_id"].to_numpy(np.int64)[place], toxic[place]
        example = np.argsort(place)[example]
        order = np.lexsort((example, term))
        self.example, self.weight, term = example[order].astype(np.int32), weight[order].astype(np.float32), term[order]
        # one cell per term and block that has it
        cell = term * np.int64(len(examples) // BLOCK + 1) + self.example // BLOCK
        begin = np.flatnonzero(np.diff(cell, prepend=-1))
        self.begin = np.append(begin, len(cell)).astype(np.int64)
        self.block = (self.example[begin] // BLOCK).astype(np.int32)
        self.highest = np.maximum.reduceat(self.weight, begin) if len(begin) else self.weight
        self.cells = np.searchsorted(term[begin], np.arange(len(self.terms) + 1))

    def _value_of_terms(self, term: np.ndarray, example: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        """Inverse document frequency times a factor for how differently toxic and clean examples use a term."""
        texts = np.bincount(term, minlength=len(self.terms))
        in_toxic = np.bincount(term, toxic[example], minlength=len(self.terms))
        spread = np.sqrt(texts * self.rate * (1 - self.rate) * (1 - texts / (len(toxic) + 1)) + 1e-9)
        contrast = np.maximum(np.abs(in_toxic - texts * self.rate) - 1, 0) / spread
        return np.log((len(toxic) + 1) / texts) * (LEAST_WEIGHT + contrast**2 / (contrast**2 + CONTRAST**2))

    def _read(self, cells: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(example, cosine) of the examples in the cells."""
        begin, end = self.begin[cells], self.begin[cells + 1]
        at = _ranges(begin, end)
        total = np.bincount(self.example[at], np.repeat(weight, end - begin) * self.weight[at])
        found = np.flatnonzero(total)
        return found, total[found]

    def _best(self, found: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(found) > self.neighbours:
            near = score >= np.partition(score, -self.neighbours)[-self.neighbours] - 1e-9
            found, score = found[near], score[near]
        best = np.lexsort((found, -score.round(9)))[:self.neighbours]
        return found[best], score[best]

    def nearest(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(example, cosine) of the nearest examples, best first; ties in example order."""
        weight = (1 + np.log(counts)) * self.value[terms]
        weight = weight / max(np.sqrt((weight**2).sum()), 1e-12)
        begin, end = self.cells[terms], self.cells[terms + 1]
        cells, weight = _ranges(begin, end), np.repeat(weight, end - begin)
        block = self.block[cells]
        most = np.bincount(block, weight * self.highest[cells])
        first = np.zeros(len(most), bool)
        first[np.argsort(-most, kind="stable")[:FIRST_BLOCKS]] = True
        here = first[block]
        found, score = self._best(*self._read(cells[here], weight[here]))
        worst = score[-1] if len(score) == self.neighbours else 0.0
        here = (~first & (most >= worst - 1e-6))[block]
        if here.any():
            more, gain = self._read(cells[here], weight[here])
            found, score = self._best(np.concatenate([found, more]), np.concatenate([score, gain]))
        return found, score

    def vote(self, words: Words) -> tuple[np.ndarray, list[np.ndarray]]:
        """Per text the score and the ids of its nearest examples."""
        text, term, count, hashed = _count_terms(words)
        place = np.minimum(np.searchsorted(self.terms, hashed), max(len(self.terms) - 1, 0))
        known = (self.terms[place] == hashed if len(self.terms) else np.zeros(len(hashed), bool))[term]
        text, term, count = text[known], place[term[known]], count[known]
        cut = np.searchsorted(text, np.arange(len(words.offsets)))
        score, evidence = np.full(len(cut) - 1, self.without_terms), [np.zeros(0, np.int64)] * (len(cut) - 1)
        seen: dict[bytes, tuple] = {}
        for k in np.flatnonzero(np.diff(cut)):
            span = slice(cut[k], cut[k + 1])
            key = term[span].tobytes() + count[span].tobytes()
            if key not in seen:
                found, near = self.nearest(term[span], count[span])
                # half a vote for the base rate keeps scores of few or distant neighbours moderate
                seen[key] = (near @ self.toxic[found] + 0.5 * self.rate) / (near.sum() + 0.5), self.ids[found]
            score[k], evidence[k] = seen[key]
        return np.clip(score, 0, 1), evidence


def learn_examples(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """Index labelled texts (`labels`: doc_id, toxic 0 or 1).

    The examples are at most `max_examples` labelled documents, taken by a hash of their id; term
    statistics come from them as well, so what is learned has a bounded size. A document labelled both
    ways counts as toxic. Of several texts with one doc_id the first in order is taken.
    """
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, term, count, hashed = _count_terms(split(batch["text"]))
            cut = np.searchsorted(text, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "toxic": batch["toxic"],
                "terms": [hashed[term[a:b]].tobytes() for a, b in zip(cut, cut[1:])],
                "counts": [count[a:b].astype(np.int32).tobytes() for a, b in zip(cut, cut[1:])]})

    texts = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")))
    rows = texts.mapInArrow(extract, "doc_id long, toxic int, terms binary, counts binary").toPandas()
    for name, kind in (("terms", np.uint64), ("counts", np.int32)):
        rows[name] = [np.frombuffer(x, kind) for x in rows[name]]
    return ExampleIndex(rows.sort_values("doc_id", ignore_index=True))


def score_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """Per document: doc_id, score, neighbours (ids of the nearest examples, best first).

    Null, empty and other texts without a term of any example get the rate of toxic examples without terms.
    Repeated rows get equal scores. Without any labels all scores are 0.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores, evidence = index.vote(split(batch["text"]))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "score": scores, "neighbours": pa.array(evidence, pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, neighbours array<long>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the whole `documents` table; every fifth document by checksum is held out."""
    docs = read_documents(spark, folder)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    index = learn_examples(docs, read_documents(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, index).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "neighbours")
