"""Whitening of embeddings: uncorrelated components of equal variance.

The covariance is summed over all vectors in whole numbers, so it is exact and does not depend on how
rows are dealt to tasks. Its eigenvectors are found in single precision and then corrected by a few
matrix multiplications in extended precision (Ogita and Aishima's iteration), each of which doubles
the number of right digits. Eigenvalues too close together for that are separated by solving the small
problem that their vectors span, shifted so that the differences between them stand out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.llm.store import keep, read_documents
from meterloom.llm.vectors import as_matrix, whole_vectors

SCALE = 64
ENTRY_LIMIT = 1 << 31
COMPONENTS = 32
LEAST_SHARE = 1e-14  # of the largest eigenvalue: below it, a component has no variance
EXACT = 1 << 53
PRECISE = np.longdouble


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors (columns) of a symmetric matrix, in extended precision."""
    a = a.astype(PRECISE)
    largest, unit = np.abs(a).max(), np.eye(len(a), dtype=PRECISE)
    if largest == 0 or len(a) == 1:
        return np.diag(a).copy(), unit
    x = np.linalg.eigh((a / largest).astype(np.float32))[1].astype(PRECISE)
    for _ in range(12):
        lack = unit - x.T @ x
        turned = x.T @ a @ x
        values = np.diag(turned) / (1 - np.diag(lack))
        close = 2 * (np.linalg.norm((turned - np.diag(values)).astype(float)) + np.linalg.norm(a.astype(float)) * np.linalg.norm(lack.astype(float)))
        gap = values - values[:, None]
        apart = np.abs(gap) > close
        step = np.where(apart, (turned + values * lack) / np.where(apart, gap, 1), lack / 2)
        x = x + x @ step
        if np.abs(step).max() < 64 * np.finfo(PRECISE).eps:
            break
    order = np.argsort(-values)
    x, values = x[:, order], values[order]
    for group in np.split(np.arange(len(a)), np.flatnonzero(-np.diff(values) > close) + 1):
        if len(group) > 1:
            part = x[:, group]
            small = part.T @ (a @ part) - values[group].mean() * (part.T @ part)
            if np.abs(small).max() > len(a) * np.finfo(PRECISE).eps * largest:
                x[:, group] = part @ eigenvectors((small + small.T) / 2)[1]
    x = x / np.sqrt((x * x).sum(axis=0))
    values = (x * (a @ x)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


@dataclass
class Whitening:
    """A fitted whitening of `n` vectors. The mean is `centre + rest / n`, per dimension."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    components: np.ndarray  # unit vectors, one column each
    variances: np.ndarray
    explained: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.centre) - self.rest / max(self.n, 1)) @ (self.components / np.sqrt(self.variances))

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Sum over the dimensions of (n * entry - total)^2, exactly."""
        part = x - self.centre
        reach = self.n * int(np.abs(part).max(initial=0)) + int(np.abs(self.rest).max(initial=0))
        if reach * reach * x.shape[1] < 1 << 63:
            return pa.array(((self.n * part - self.rest) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
        return pa.array([sum(int(v) ** 2 for v in row) for row in self.n * part.astype(object) - self.rest], pa.decimal128(38, 0))


def _products(x: np.ndarray) -> np.ndarray:
    """x.T @ x in whole numbers of any size."""
    most = int(np.abs(x).max(initial=0)) ** 2
    if most >= EXACT:
        return x.T.astype(object) @ x.astype(object)
    rows, total = max(1, EXACT // max(most, 1)), np.zeros((x.shape[1], x.shape[1]), object)
    for at in range(0, len(x), rows):
        part = x[at:at + rows].astype(float)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def _summed_products(rows: DataFrame, prepare, kind: str) -> np.ndarray:
    """The sum of prepare(x).T @ prepare(x) over all batches; only its upper half leaves the tasks."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = prepare(as_matrix(batch["x"]))
                part = x.T @ x if x.dtype == float else _products(x)
                total = part if total is None else total + part
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_pydict({"i": i.astype(np.int32), "j": j.astype(np.int32), "total": pa.array(
                total[i, j].tolist(), pa.float64() if kind == "double" else pa.decimal128(38, 0))})

    cells = (rows.select("x").mapInArrow(multiply, f"i int, j int, total {kind}")
             .groupBy("i", "j").agg(F.sum("total").alias("total")).toPandas())
    size = int(cells["j"].max()) + 1 if len(cells) else 0
    out = np.zeros((size, size), float if kind == "double" else object)
    values = cells["total"] if kind == "double" else cells["total"].map(int)
    out[cells["i"], cells["j"]] = out[cells["j"], cells["i"]] = values
    return out


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit to `x`, lists of whole numbers of one length. Components without variance are left out, so
    there are none for fewer than two different vectors."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                total = as_matrix(batch["x"]).sum(axis=0)
                yield pa.RecordBatch.from_pydict({
                    "at": np.arange(len(total), dtype=np.int32), "n": np.full(len(total), batch.num_rows),
                    "total": pa.array(total).cast(pa.decimal128(38, 0))})

    sums = (rows.select("x").mapInArrow(add_up, "at int, n long, total decimal(38,0)").groupBy("at")
            .agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("at").collect())
    n, totals = (sums[0]["n"] if sums else 0), [int(r["total"]) for r in sums]
    centre = np.array([(2 * t + n) // (2 * n) for t in totals], np.int64)
    rest = np.array([t - n * int(c) for t, c in zip(totals, centre)], np.int64)
    if n == 0:
        return Whitening(0, centre, rest, np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    scaled = n * _summed_products(rows, lambda x: x - centre, "decimal(38,0)") - np.outer(rest.astype(object), rest.astype(object))
    covariance = np.array([[PRECISE(v) for v in row] for row in scaled]) / PRECISE(n) ** 2
    values, vectors = eigenvectors(covariance)
    kept = np.flatnonzero(values > LEAST_SHARE * max(values[0], 0))[:components]
    vectors = vectors[:, kept] * np.where(vectors[np.abs(vectors[:, kept]).argmax(axis=0), kept] < 0, -1, 1)
    return Whitening(n, centre, rest, vectors.astype(float), values[kept].astype(float), (values[kept] / np.trace(covariance)).astype(float))


def commonest_length(rows: DataFrame) -> DataFrame:
    """Only the vectors of the commonest length above 0 (of equally common ones the greatest)."""
    sizes = rows.groupBy(F.size("x").alias("size")).count().where("size > 0").orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("x") == (sizes["size"] if sizes else -1))


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """Per vector: vec_id, whitened (one number per component) and deviation (its squared distance from
    the mean, times the squared number of fitted vectors, exact)."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1 << 12):
                part = batch.slice(at, 1 << 12)
                x = as_matrix(part["x"])
                values = model.project(x)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": part["vec_id"], "deviation": model.deviation(x),
                    "whitened": pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * values.shape[1], values.ravel())})

    return rows.select("vec_id", "x").mapInArrow(apply, "vec_id long, deviation decimal(38,0), whitened array<double>")


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    with_one = lambda x: np.hstack([model.project(x), np.ones((len(x), 1))])
    total = _summed_products(rows, with_one, "double") / max(model.n, 1)
    if len(total) < 2:
        return 0.0
    mean = total[-1, :-1]
    return float(np.abs(total[:-1, :-1] - np.outer(mean, mean) - np.eye(len(mean))).max())


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every vector of `embeddings`, one row each.

    Entries are taken in steps of 1/64, rounded down. Vectors that are null, empty or hold a null or
    non-finite entry take no part, and neither do those of another than the commonest length. Equal
    vectors get equal rows. With fewer than two different vectors there is no component and no row.
    """
    rows = commonest_length(keep(whole_vectors(read_documents(spark, folder, "embeddings"), SCALE, ENTRY_LIMIT), "whitening-vectors"))
    model = fit_whitening(rows)
    error = identity_error(rows, model)
    explained = F.array(*[F.lit(float(x)) for x in model.explained]).cast("array<double>")
    return (whiten(rows, model).select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
