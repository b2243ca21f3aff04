"""Quality scores from an ordinal regression on graded ratings.

One weight vector over hashed text features is shared by all grades; ordered thresholds cut its
score into grades (a cumulative-link model with the logistic link). The model gives the expected
grade and the probability that a text reaches a given grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.llm.store import read_documents
from meterloom.llm.words import Words, hash_strings, mix, slices, split

DIMENSIONS = 1 << 15
MAX_EXAMPLES = 8_000


@dataclass
class OrdinalModel:
    """P(grade >= k) = sigmoid(weights . x - thresholds[k - 1]), thresholds ascending."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, score: np.ndarray) -> np.ndarray:
        """Per text, the probability of reaching grade 1, 2, ..."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -60, 60)))

    def tail(self, words: Words, least_grade: int) -> np.ndarray:
        """Per text, the probability of reaching `least_grade`."""
        reach = self.reach(self.score(words))
        return reach[:, min(least_grade, reach.shape[1]) - 1]

    def score(self, words: Words) -> np.ndarray:
        row, column, value = features(words)
        return np.bincount(row, self.weights[column] * value, minlength=len(words.offsets) - 1)


def _shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash of each word's shape: upper- and lower-case runs and digits folded, marks kept."""
    shape = vocabulary
    for pattern, sign in ((r"\p{Lu}+", "A"), (r"\p{L}*\p{Ll}\p{L}*", "a"), (r"\p{N}+", "0")):
        shape = pc.replace_substring_regex(shape, pattern, sign)
    distinct = shape.dictionary_encode()
    return hash_strings(distinct.dictionary)[distinct.indices.to_numpy()]


def features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows (text, feature, value): words, word shapes and words that repeat the last one.

    A value is the square root of the feature's share of the text's words, so length is neutral.
    """
    if not len(words.codes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    text, codes = words.text_of_word(), words.codes
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == codes[:-1]) & (text[1:] == text[:-1])
    half = DIMENSIONS // 2
    word = (hash_strings(pc.ascii_lower(words.vocabulary)) % np.uint64(half)).astype(np.int64)
    shape = half + 2 + (mix(_shapes(words.vocabulary)) % np.uint64(half - 2)).astype(np.int64)
    keys = np.concatenate([text * DIMENSIONS + x for x in (word[codes], shape[codes], half + again)])
    keys, counts = np.unique(keys, return_counts=True)
    row = keys // DIMENSIONS
    return row, keys % DIMENSIONS, np.sqrt(counts / np.diff(words.offsets)[row])


def fit_ordinal(rows, columns, values, grades: np.ndarray, steps: int = 300, rate: float = 0.05,
                penalty: float = 1e-5) -> OrdinalModel:
    """Fit by full-batch Adam on the log-likelihood of the observed grades."""
    top = max(1, int(grades.max(initial=1)))
    share = np.array([(grades >= k).mean() if len(grades) else 0.5 for k in range(1, top + 1)])
    start = -np.log(np.clip(share, 1e-3, 1 - 1e-3) / np.clip(1 - share, 1e-3, 1))
    # thresholds are the first one plus positive gaps, so they stay in order
    x = np.concatenate([np.zeros(DIMENSIONS), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    m, v, n = np.zeros_like(x), np.zeros_like(x), max(1, len(grades))
    for step in range(1, steps + 1):
        thresholds = np.cumsum(np.concatenate([x[DIMENSIONS:DIMENSIONS + 1], np.exp(x[DIMENSIONS + 1:])]))
        score = np.bincount(rows, x[columns] * values, minlength=len(grades))
        p = OrdinalModel(x, thresholds).reach(score)
        p = np.column_stack([np.ones(len(grades)), p, np.zeros(len(grades))])
        at = np.arange(len(grades))
        upper, lower = p[at, grades], p[at, grades + 1]
        likely = np.maximum(upper - lower, 1e-9)
        up, down = upper * (1 - upper) / likely, lower * (1 - lower) / likely
        of_score = (down - up) / n
        of_threshold = np.zeros(top + 2)
        np.add.at(of_threshold, grades, up / n)
        np.add.at(of_threshold, grades + 1, -down / n)
        tail = np.cumsum(of_threshold[1:top + 1][::-1])[::-1]
        gradient = np.concatenate([
            np.bincount(columns, of_score[rows] * values, minlength=DIMENSIONS) + penalty * x[:DIMENSIONS],
            tail[:1], tail[1:] * np.exp(x[DIMENSIONS + 1:])])
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        x = x - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    thresholds = np.cumsum(np.concatenate([x[DIMENSIONS:DIMENSIONS + 1], np.exp(x[DIMENSIONS + 1:])]))
    return OrdinalModel(x[:DIMENSIONS], thresholds)


def train(docs: DataFrame, ratings: DataFrame, max_examples: int = MAX_EXAMPLES) -> OrdinalModel:
    """Fit on at most `max_examples` rated documents, chosen by a hash of their id.

    `ratings` has doc_id and an integer `grade` from 0 up; null grades are left out.
    """
    chosen = (ratings.where(F.col("doc_id").isNotNull() & (F.col("grade") >= 0))
              .select("doc_id", F.col("grade").cast("int").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, column, value = features(split(batch["text"], lower=False))
            cut = np.searchsorted(row, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_pydict({
                "grade": batch["grade"],
                "columns": [column[a:b].astype(np.int32).tobytes() for a, b in zip(cut, cut[1:])],
                "values": [value[a:b].astype(np.float32).tobytes() for a, b in zip(cut, cut[1:])]})

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text")
            .mapInArrow(extract, "grade int, columns binary, values binary").toPandas())
    columns = [np.frombuffer(x, np.int32) for x in rows["columns"]]
    which = np.repeat(np.arange(len(rows)), [len(x) for x in columns])
    gather = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
    return fit_ordinal(which, gather(columns, np.int64), gather([np.frombuffer(x, np.float32) for x in rows["values"]], np.float64),
                       rows["grade"].to_numpy(np.int64))


def score_quality(docs: DataFrame, model: OrdinalModel, least_grade: int = 1, least_probability: float = 0.5) -> DataFrame:
    """Per document: doc_id, expected_grade, tail_probability (of `least_grade` or better), selected.

    Whole texts are scored. Null and empty texts have no features and get the thresholds' own
    probabilities. Repeated rows get equal scores; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            reach = model.reach(model.score(split(batch["text"], lower=False)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "expected_grade": reach.sum(axis=1),
                "tail_probability": reach[:, min(least_grade, reach.shape[1]) - 1]})

    return (docs.select("doc_id", "text")
            .mapInArrow(score, "doc_id long, expected_grade double, tail_probability double")
            .withColumn("selected", F.col("tail_probability") >= least_probability))


def select_documents(docs: DataFrame, model: OrdinalModel, least_grade: int = 1, least_probability: float = 0.5) -> DataFrame:
    """The rows of `docs`, unchanged, whose text reaches `least_grade` with enough probability."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likely = [np.zeros(0)]
            for part in slices([batch.select(["text"])]):
                likely.append(model.tail(split(part["text"], lower=False), least_grade))
            yield batch.filter(pa.array(np.concatenate(likely) >= least_probability))

    return docs.mapInArrow(choose, docs.schema)


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Grade 0: poor text; 1: good but toxic; 2: good. A missing toxicity mark counts as none."""
    clean = F.when(F.coalesce("toxic", F.lit(0)) == 0, 2).otherwise(1)
    return labels.select("doc_id", (F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, clean)).alias("grade"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the whole `documents` table, learned from `labels`."""
    docs = read_documents(spark, folder)
    return score_quality(docs, train(docs, grades_from_labels(read_documents(spark, folder, "labels"))))
