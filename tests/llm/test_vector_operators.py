"""Whitening and inner-product search against numpy, on vectors the tests make up."""

from __future__ import annotations

import numpy as np
import pytest

from meterloom.llm import whitening
from meterloom.llm.top_products import ImpactIndex, nearest_embeddings, top_products

ODD = [None, [], [1.0, None, 2.0], [float("nan")] * 3, [1.0, float("inf"), 0.0], [1e30, 0.0, 0.0]]


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, x int")


def stored(spark, scratch, rows):
    table(spark, rows).write.parquet(f"{scratch}/embeddings.parquet")
    return scratch


@pytest.mark.parametrize("values", [
    np.arange(1.0, 31), np.ones(30), np.r_[np.zeros(20), np.ones(10)],
    np.r_[1 + 1e-9 * np.arange(15), np.arange(2, 17)], np.r_[1 + 1e-13 * np.arange(10), np.zeros(20)]])
def test_eigenvectors_hold_to_extended_precision(values):
    exact = np.eye(len(values), dtype=np.longdouble)
    for seed in range(5):  # reflections keep the eigenvalues
        v = np.random.default_rng(seed).integers(-9, 10, len(values)).astype(np.longdouble)
        exact = exact - 2 * np.outer(v, v @ exact) / (v @ v)
    matrix = (exact * values) @ exact.T
    found, vectors = whitening.eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-16 * values.max()
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-16 * values.max()
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-17


def test_whitened_vectors_match_numpy(spark, scratch):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(300, 6)) * [1, 1, 2, 3, 5, 0]).astype(np.float32)  # the last dimension is constant
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(1000 + i, v, 0) for i, v in enumerate(ODD)]
    got = whitening.whitened_embeddings(spark, stored(spark, scratch, rows + rows[:1])).toPandas()
    assert len(got) == 301 * 5  # the repeated vector has its rows twice
    got = got.drop_duplicates(["vec_id", "component"]).sort_values(["vec_id", "component"])
    whole = np.floor(64 * x.astype(float)).astype(np.int64)
    whole = np.vstack([whole[:1], whole])
    centred = whole - whole.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(whole))
    values, vectors = values[::-1][:5], vectors[:, ::-1][:, :5]
    expected = centred[1:] @ vectors / np.sqrt(values)
    result = got["whitened"].to_numpy().reshape(-1, 5)
    sign = np.sign((result * expected).sum(axis=0))
    np.testing.assert_allclose(result, expected * sign, atol=1e-9)
    np.testing.assert_allclose(got["explained"][:5], values / values.sum(), rtol=1e-9)
    assert got["identity_error"].max() < 1e-9 and set(got["n"]) == {301}
    assert got["deviation"].tolist()[::5] == ((301 * whole - whole.sum(axis=0)) ** 2).sum(axis=1).tolist()[1:]


def test_whitening_of_equal_or_no_vectors_has_no_component(spark, scratch):
    equal = stored(spark, f"{scratch}/equal", [(i, [0.5, 0.25], 0) for i in range(4)])
    none = stored(spark, f"{scratch}/none", [(i, v, 0) for i, v in enumerate(ODD[:5])])
    assert whitening.whitened_embeddings(spark, equal).count() == 0
    assert whitening.whitened_embeddings(spark, none).count() == 0


def test_products_of_large_entries_are_exact():
    x = np.array([[2**30, 3], [-(2**30), 5], [2**30 - 1, 7]])
    assert (whitening._products(x) == x.T.astype(object) @ x.astype(object)).all()


def best(ids, x, at, k):
    score = x @ x[at]
    order = [j for j in np.lexsort((ids, -score)) if ids[j] != ids[at]][:k]
    return [(int(ids[at]), r + 1, int(ids[j]), int(score[j])) for r, j in enumerate(order)]


def test_nearest_vectors_match_all_products(spark, scratch, monkeypatch):
    monkeypatch.setattr("meterloom.llm.top_products.BLOCK_CANDIDATES", 100)
    monkeypatch.setattr("meterloom.llm.top_products.BLOCK_QUERIES", 4)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(500, 8)).astype(np.float32)
    x[100:300] = x[100]  # many ties
    x[7] = 0
    ids = rng.permutation(500)
    rows = [(int(i), v.tolist(), 0) for i, v in zip(ids, x)]
    got = nearest_embeddings(spark, stored(spark, scratch, rows + [(1000 + 50 * i, v, 0) for i, v in enumerate(ODD) if v != []]))
    whole = np.floor(256 * x.astype(float)).astype(np.int64)
    expected = [row for at in np.flatnonzero(ids % 50 == 0) for row in best(ids, whole, at, 5)]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_few_and_no_candidates(spark):
    rows = spark.createDataFrame([(1, [3, 4]), (2, [1]), (3, [-1, 0])], "vec_id long, x array<long>")
    got = top_products(rows, rows.where("vec_id = 1").union(rows.where("vec_id = 1")))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 2, 3), (1, 2, 3, -3)]
    assert top_products(rows.where("false"), rows).count() == 0
    assert top_products(rows, rows.where("false")).count() == 0


def test_reading_stops_before_the_last_segment():
    x = np.random.default_rng(5).normal(size=(2000, 32)) * 50
    x = np.rint(x).astype(np.int64)
    index = ImpactIndex(np.arange(2000), x)
    seen = []

    class Counted(list):
        def __iter__(self):
            for segment in list.__iter__(self):
                seen.append(1)
                yield segment

    total, index.segments = len(index.segments), Counted(index.segments)
    query, candidate, score = index.search(np.arange(20), x[:20], 3)
    assert len(seen) < total
    assert list(zip(query, candidate, score)) == [(q, c, s) for q in range(20) for _, _, c, s in best(np.arange(2000), x, q, 3)]
