"""Exact search for the vectors with the largest inner products, by an impact-ordered index.

A block of candidates is indexed by dimension and quantised size of the entry: a posting segment lists
the candidates whose entry in a dimension has one quantised value. A block of queries reads the segments
from the largest value down and adds up scores. What is still missing from a candidate's score is at most
the product of two lengths: the query's, and that of the candidate's part not read yet. Reading stops once
that bound rules out nearly all candidates; those left are scored exactly. Blocks of queries and of
candidates meet in pairs, so no task and no broadcast grows with the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterloom.llm.store import keep, read_documents
from meterloom.llm.vectors import as_matrix, whole_vectors

SCALE = 256
ENTRY_LIMIT = 1 << 25  # inner products of up to 8,192 entries stay whole numbers of 64 bits
NEAREST = 5
EVERY = 50
IMPACTS = 16  # quantised sizes of an entry
BLOCK_CANDIDATES, BLOCK_QUERIES = 8192, 2048
TOGETHER = 64  # queries that read a segment at the same time
FEW = 1 / 16  # of the candidates left: score them exactly rather than read on


class ImpactIndex:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        unit = max(np.abs(vectors).max(initial=0) / IMPACTS, 1)
        impact = np.rint(self.vectors / unit).astype(np.int64)
        # segments[k]: (dimension, candidates, their quantised entries) of the k-th largest size
        self.segments, self.unread = [], []
        rest = self.vectors.astype(float)
        self.length = np.sqrt((rest**2).sum(axis=1)).mean()
        for size in range(int(np.abs(impact).max(initial=0)), 0, -1):
            segment = []
            for at in range(vectors.shape[1]):
                found = np.flatnonzero(np.abs(impact[:, at]) == size)
                if len(found):
                    entry = np.sign(impact[found, at]) * size * unit
                    rest[found, at] -= entry
                    segment.append((at, found, entry))
            self.segments.append(segment)
            self.unread.append(np.sqrt((rest**2).sum(axis=1)))

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, candidate, score) of each query's k best candidates in this block."""
        score = np.zeros((len(self.ids), len(ids)))
        length = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
        own = self.ids[:, None] == ids
        possible = ~own
        for segment, unread in zip(self.segments, self.unread):
            for at, found, entry in segment:
                score[found] += entry[:, None] * queries[:, at]
            if unread.mean() > self.length / 2:
                continue  # too much unread to rule out anything
            missing = unread[:, None] * length * (1 + 1e-9) + 1e-6
            possible = score + missing >= self._least(np.where(own, -np.inf, score), queries, k)
            possible &= ~own
            if np.count_nonzero(possible) <= FEW * possible.size:
                break
        candidate, query = np.nonzero(possible)
        exact = np.concatenate([np.zeros(0, np.int64), *[
            (self.vectors[candidate[at:at + 65536]] * queries[query[at:at + 65536]]).sum(axis=1) for at in range(0, len(query), 65536)]])
        order = np.lexsort((candidate, -exact, query))
        query, candidate, exact = query[order], candidate[order], exact[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        return query[best], candidate[best], exact[best]

    def _least(self, score: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Per query a score that k candidates reach for certain: the exact ones of the best so far."""
        if len(score) <= k:
            return np.full(len(queries), -np.inf)
        best = np.argpartition(-score, k - 1, axis=0)[:k]
        exact = np.einsum("kqd,qd->kq", self.vectors[best], queries).astype(float)
        return np.where(np.isfinite(np.take_along_axis(score, best, axis=0)), exact, -np.inf).min(axis=0)


def top_products(candidates: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """Each query's `k` candidates of largest inner product: query_id, rank (from 1), vec_id, score.

    Both tables have vec_id and x, a list of whole numbers; shorter lists count as ending in zeros.
    Ties go to the smaller vec_id. A candidate with the query's own id is the query itself and no
    result. With fewer than k other candidates all are returned. Repeated rows of a query count once.
    """
    queries = queries.dropDuplicates(["vec_id"])
    blocks = max(1, -(-candidates.count() // BLOCK_CANDIDATES))
    groups = max(1, -(-queries.count() // BLOCK_QUERIES))
    block_of = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = candidates.select("vec_id", "x", block_of(blocks).alias("block"), every(groups).alias("part"))
    right = queries.select("vec_id", "x", block_of(groups).alias("part"), every(blocks).alias("block"))

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        if rows.num_rows and asked.num_rows:
            tables = [(t["vec_id"].to_numpy(), as_matrix(t["x"].combine_chunks())) for t in (rows, asked)]
            width = max(x.shape[1] for _, x in tables)
            (ids, x), (query_ids, q) = [(i, np.pad(x, [(0, 0), (0, width - x.shape[1])])) for i, x in tables]
            index = ImpactIndex(ids, x)
            for at in range(0, len(q), TOGETHER):
                query, candidate, score = index.search(query_ids[at:at + TOGETHER], q[at:at + TOGETHER], k)
                found.append(np.stack([query_ids[at + query], index.ids[candidate], score]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), np.concatenate(found, axis=1))))

    met = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (keep(met, "top-products").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every 50th vector of `embeddings` with all other vectors.

    Entries are taken in steps of 1/256, rounded down. Vectors that are null or hold a null or
    non-finite entry take no part.
    """
    vectors = whole_vectors(read_documents(spark, folder, "embeddings"), SCALE, ENTRY_LIMIT)
    return top_products(vectors, vectors.where(F.col("vec_id") % EVERY == 0))
