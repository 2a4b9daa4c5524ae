"""Singular vectors and tiled products against NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tessera.operators import matrix as mx
from tessera.operators.spectral import singular_vectors

SCHEMA = "i BIGINT, j BIGINT, v DOUBLE"


def cells(a, drop=0.0, seed=1):
    keep = np.random.default_rng(seed).random(a.shape) >= drop
    return [(int(i), int(j), float(a[i, j])) for i, j in zip(*np.nonzero(keep))]


@pytest.mark.parametrize("shape", [(60, 25), (12, 90), (4, 3)])
def test_singular_vectors_are_those_of_the_matrix(spark, shape):
    rng = np.random.default_rng(2)
    a = rng.standard_normal(shape) + 3 * np.outer(rng.standard_normal(shape[0]), rng.standard_normal(shape[1]))
    nan, inf = float("nan"), float("inf")
    rows = [(i, j, v / 2) for i, j, v in cells(a)] * 2 + [(0, 0, None), (1, 1, nan), (0, 1, inf)]  # repeats add up
    got = singular_vectors(spark.createDataFrame(rows, SCHEMA), 5).collect()
    k, want = min(5, *shape), np.linalg.svd(a, compute_uv=False)
    u, w, sigma = np.zeros((shape[0], k)), np.zeros((shape[1], k)), np.zeros(k)
    for r in got:
        (u if r["side"] == "i" else w)[r["idx"], r["component"] - 1] = r["weight"]
        sigma[r["component"] - 1] = r["sigma"]
    assert len(got) == k * sum(shape)
    assert np.allclose(sigma, want[:k], rtol=0.002)
    assert np.abs(u.T @ u - np.eye(k)).max() < 1e-6 and np.abs(w.T @ w - np.eye(k)).max() < 1e-6
    assert np.linalg.norm(a @ w - u * sigma, axis=0).max() < 0.005 * want[0]
    assert np.linalg.norm(a.T @ u - w * sigma, axis=0).max() < 0.005 * want[0]


def test_few_ranks_and_empty_matrices(spark):
    one = singular_vectors(spark.createDataFrame([(i, j, 1.0) for i in range(4) for j in range(9)], SCHEMA)).collect()
    assert len(one) == 13 and math.isclose(one[0]["sigma"], 6.0, rel_tol=1e-6)
    for rows in ([], [(1, 1, 0.0)]):
        assert singular_vectors(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_tiled_product_has_the_same_cells(spark):
    rng = np.random.default_rng(3)
    m, n = cells(rng.integers(-3, 4, (40, 33)).astype(float), 0.4), cells(rng.integers(-3, 4, (33, 50)).astype(float), 0.4, 2)
    m += [(-5, 2, 1.5), (7, 2, 1.0), (900, 32, float("inf"))]
    a, b = (spark.createDataFrame(x, SCHEMA) for x in (m, n))
    rows = lambda df: sorted((r["i"], r["j"], str(r["v"] + 0.0)) for r in df.collect())
    want = rows(mx.matrix_multiply(a, b))
    assert rows(mx.matrix_multiply_tiled(a, b, side=8)) == want == rows(mx.matrix_multiply_tiled(a, b, piece_rows=1))
