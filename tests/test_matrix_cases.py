"""Sparse matrix operators: hand-worked cells, NumPy, and algebraic identities."""

from __future__ import annotations

import numpy as np

from tessera.operators import matrix as mx
from tessera.plans import matrices
from tests.tables import write_tables

M = [(0, 0, 1.0), (0, 1, 2.0), (1, 1, 3.0)]
N = [(0, 0, 4.0), (1, 0, 5.0), (1, 1, 6.0)]


def _cells(spark, rows):
    return spark.createDataFrame(rows, "i BIGINT, j BIGINT, v DOUBLE")


def _set(df):
    return sorted((r["i"], r["j"], round(r["v"], 9)) for r in df.collect())


def test_hand_worked_cells(spark):
    m, n = _cells(spark, M), _cells(spark, N)
    assert _set(mx.matrix_multiply(m, n)) == [(0, 0, 14.0), (0, 1, 12.0), (1, 0, 15.0), (1, 1, 18.0)]
    assert _set(mx.matrix_add(m, n)) == [(0, 0, 5.0), (0, 1, 2.0), (1, 0, 5.0), (1, 1, 9.0)]
    assert _set(mx.matrix_add_transposed(m, n)) == [(0, 0, 5.0), (0, 1, 7.0), (1, 1, 9.0)]
    assert _set(mx.matrix_add(m, n, how="inner")) == [(0, 0, 5.0), (1, 1, 9.0)]
    assert _set(mx.matrix_add_transposed(m, n, how="inner")) == [(0, 0, 5.0), (0, 1, 7.0), (1, 1, 9.0)]


def _random_cells(rng, rows, cols, nnz, dense_cols=()):
    cells = [(int(rng.integers(rows)), int(rng.integers(cols)), float(rng.integers(-5, 6))) for _ in range(nnz)]
    for c in dense_cols:
        cells += [(r, c, float(rng.integers(1, 4))) for r in range(rows)]
    return cells


def _dense(cells, shape):
    a = np.zeros(shape)
    for i, j, v in cells:
        a[i, j] += v
    return a


def test_product_matches_numpy_with_split_dense_index(spark):
    rng = np.random.default_rng(5)
    m_cells = _random_cells(rng, 30, 12, 80, dense_cols=(0, 1))
    n_cells = _random_cells(rng, 12, 25, 60) + [(0, j, 1.0) for j in range(25)]
    m, n = _cells(spark, m_cells), _cells(spark, n_cells)
    want = _dense(m_cells, (30, 12)) @ _dense(n_cells, (12, 25))
    for piece_rows in (None, 1, 3):
        got = np.zeros((30, 25))
        for i, j, v in _set(mx.matrix_multiply(m, n, piece_rows=piece_rows)):
            got[i, j] = v
        assert np.allclose(got, want)


def test_transpose_of_product(spark):
    rng = np.random.default_rng(9)
    m = _cells(spark, _random_cells(rng, 8, 6, 25))
    n = _cells(spark, _random_cells(rng, 6, 7, 25))
    left = mx.matrix_transpose(mx.matrix_multiply(m, n))
    right = mx.matrix_multiply(mx.matrix_transpose(n), mx.matrix_transpose(m))
    assert _set(left) == _set(right)


def test_jobs_over_tables(spark, tmp_path):
    # Made-up cells: repeats, a null value, a zero result and a lower-case name.
    cells = ([("M", i, j, v) for i, j, v in M] + [("M", 0, 0, 1.0)] + [("N", i, j, v) for i, j, v in N]
             + [("N", 1, 1, None), ("P", 0, 0, -2.0), ("m", 0, 0, 100.0)])
    d = write_tables(spark, str(tmp_path / "t"), matrix_cells=cells)
    assert _set(matrices.matrix_add_job(spark, d)) == [(0, 0, 0.0), (0, 1, 2.0), (1, 1, 3.0)]
    assert [(r["i"], r["j"]) for r in matrices.matrix_add_job(spark, d).collect()] == [(0, 0), (0, 1), (1, 1)]
    out = str(tmp_path / "prod")
    prod = _set(matrices.matrix_multiply_job(spark, d, out_dir=out))
    assert prod == [(0, 0, 18.0), (0, 1, 12.0), (1, 0, 15.0), (1, 1, 18.0)]
    text = sorted(r[0] for r in spark.read.text(out).collect())
    assert text == ["0,0,18.0", "0,1,12.0", "1,0,15.0", "1,1,18.0"]
    assert matrices.matrix_transpose(spark, d).count() == 4
    assert matrices.matrix_partial_products(spark, d).count() == 6


def test_partial_products_with_split_indexes(spark):
    rng = np.random.default_rng(11)
    m_cells = _random_cells(rng, 20, 6, 40, dense_cols=(0,))
    n_cells = _random_cells(rng, 6, 15, 30) + [(0, j, 2.0) for j in range(15)] + [(0, 3, 2.0)]
    m, n = _cells(spark, m_cells), _cells(spark, n_cells)
    want = sorted((i, k, j, round(a * b, 9)) for i, k, a in m_cells for k2, j, b in n_cells if k == k2)
    for piece_rows in (None, 1, 4):
        got = sorted((r["i"], r["k"], r["j"], round(r["v"], 9))
                     for r in mx.matrix_partial_products(m, n, piece_rows=piece_rows).collect())
        assert got == want
