"""Whitened embeddings against a plain eigendecomposition, and the solver on awkward matrices."""

import math

import numpy as np
import pytest

from strata.llm import whitening

VECTORS = "vec_id long, embedding array<float>, component int"


def spread(seed, rows, columns):
    return np.random.default_rng(seed).normal(size=(rows, columns))


@pytest.mark.parametrize("rows", [
    spread(1, 200, 30),
    spread(2, 200, 30) * np.logspace(0, -6, 30),
    np.hstack([spread(3, 50, 8)] * 2),
    np.vstack([np.eye(6), -np.eye(6)]),
    np.repeat(np.eye(8), 3, axis=0),
    spread(4, 5, 20),
    np.ones((4, 3)),
    spread(5, 9, 1),
], ids=["plain", "graded", "repeated columns", "equal variances", "ties", "few rows", "equal rows", "one column"])
def test_directions_are_exact(rows):
    centred = rows - rows.mean(axis=0)
    triangle = np.linalg.qr(centred, mode="r")
    size = rows.shape[1]
    values, vectors = whitening.principal_directions(np.vstack([triangle, np.zeros((size - len(triangle), size))]))
    want = np.linalg.svd(centred, compute_uv=False) ** 2
    used = int((values > 0).sum())
    assert used == np.linalg.matrix_rank(centred) and (np.diff(values) <= 0).all()
    np.testing.assert_allclose(values[:used], want[:used], rtol=1e-12)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(size), atol=1e-11)
    whitened = centred @ vectors[:, :used] / np.sqrt(values[:used])
    np.testing.assert_allclose(whitened.T @ whitened, np.eye(used), atol=1e-9)


def test_whitened_rows_equal_a_plain_projection(spark):
    vectors = spread(6, 300, 5) @ np.diag([3, 2, 1.5, 1, 0.5])
    vectors[7] = vectors[8]
    rows = [(i, v.tolist(), 9) for i, v in enumerate(vectors)]
    broken = [(900, None, 9), (901, [1.0, None, 1.0, 1.0, 1.0], 9), (902, [math.nan] * 5, 9), (903, [math.inf, 0.0, 0.0, 0.0, 0.0], 9), (904, [1.0], 9), (905, [], 9), (906, [1e30] * 5, 9)]
    got = whitening.whitened(spark.createDataFrame(rows + broken + [(7, rows[7][1], 1)], VECTORS), "vec_id", "embedding", components=3).toPandas()
    x = np.floor(64 * np.vstack([vectors, vectors[7]]).astype(np.float32).astype(float)).astype(int)
    n, ids = len(x), np.append(np.arange(300), 7)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    want = (centred @ directions / np.sqrt(values))[np.argsort(ids, kind="stable"), :3]
    got = got.sort_values(["vec_id", "component"], kind="stable")
    assert len(got) == 3 * n and (got.n == n).all() and set(got.vec_id) == set(range(300))
    deviation = dict(zip(ids.tolist(), ((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()))
    assert (got.deviation == got.vec_id.map(deviation)).all()
    for component in range(3):
        rows = got[got.component == component + 1]
        values_of = rows.whitened.to_numpy()
        np.testing.assert_allclose(values_of * np.sign(values_of @ want[:, component]), want[:, component], atol=1e-9)
        np.testing.assert_allclose(rows.explained, values[component] / values.sum(), rtol=1e-10)
    assert got.identity_error.max() < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, 0)], [(1, [1.0, 2.0], 0)], [(1, [1.0, 2.0], 0)] * 3], ids=["empty", "nulls", "one row", "equal rows"])
def test_tables_without_variance_give_no_rows(spark, rows):
    assert whitening.whitened(spark.createDataFrame(rows, VECTORS), "vec_id", "embedding").collect() == []


def test_deviations_beyond_64_bits_are_null(spark):
    rows = [(1, [1e9], 0), (2, [-1e9], 0), (3, [0.0], 0)]
    got = {r.vec_id: r.deviation for r in whitening.whitened(spark.createDataFrame(rows, VECTORS), "vec_id", "embedding").collect()}
    assert got == {1: None, 2: None, 3: 0}
