"""Leading singular values and vectors of a sparse matrix, by randomized subspace iteration.

A few random vectors are multiplied by the matrix and its transpose in turn,
which turns them towards the strongest patterns.  The vectors are tables with
one row for each index, and are kept orthonormal through their Gram matrix:
a table of sums no wider than the number of vectors, the only thing that
reaches the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import broadcast_if_small
from tessera.sources.snapshot import materialize

#: Vectors carried beside the wanted ones, to make the wanted ones converge sooner.
SPARE = 10
#: Singular values below this share of the largest are left out.
NEGLIGIBLE = 1e-6


def _columns(n: int) -> list[str]:
    return [f"c{k}" for k in range(n)]


def _multiply(cells: DataFrame, row: str, col: str, block: DataFrame, width: int) -> DataFrame:
    """(idx, c0, c1, ...): the matrix times a block of vectors; summed within each task before the shuffle."""
    joined = cells.join(broadcast_if_small(block.withColumnRenamed("idx", col)), col)
    return joined.groupBy(F.col(row).alias("idx")).agg(*(F.sum(F.col("v") * F.col(c)).alias(c) for c in _columns(width)))


def _gram(block: DataFrame, width: int) -> np.ndarray:
    """Inner products of all pairs of a block's vectors."""
    pairs = [(a, b) for a in range(width) for b in range(a, width)]
    sums = block.agg(*(F.sum(F.col(f"c{a}") * F.col(f"c{b}")) for a, b in pairs)).first()
    out = np.zeros((width, width))
    for (a, b), s in zip(pairs, sums):
        out[a, b] = out[b, a] = s or 0.0
    return out


def _combine(block: DataFrame, weights: np.ndarray) -> DataFrame:
    """The block's vectors times a small matrix."""
    return block.select("idx", *(sum((F.col(f"c{a}") * float(w) for a, w in enumerate(column)), F.lit(0.0)).alias(f"c{k}")
                                 for k, column in enumerate(weights.T)))


def singular_vectors(m: DataFrame, k: int = 5, tolerance: float = 0.003, most_rounds: int = 100) -> DataFrame:
    """(component, side, idx, sigma, weight) of the ``k`` largest singular values of the cells (i, j, v).

    Side ``i`` holds the left vectors, side ``j`` the right ones, each with
    every index that has a cell.  Repeated cells add up; null, NaN and
    infinite values are ignored.  Iterates until the transposed matrix takes
    every left vector to its right one within ``tolerance`` of the largest
    singular value.  A matrix without cells, or of zeros, gives no rows.
    """
    finite = F.col("v").isNotNull() & ~F.isnan("v") & (F.abs("v") < float("inf"))
    cells = materialize(m.where(finite).groupBy("i", "j").agg(F.sum("v").alias("v")), "matrix")
    width = k + SPARE
    # Any start will do that is no pattern of the matrix; hashes give the same one every time.
    start = [(F.pmod(F.xxhash64("j", F.lit(c)), F.lit(2_000_003)) / 1_000_001.5 - 1).alias(f"c{c}") for c in range(width)]
    right = cells.select("j").distinct().select(F.col("j").alias("idx"), *start)
    for _ in range(most_rounds):
        right = materialize(right, "right-vectors")
        values, turn = np.linalg.eigh(_gram(right, width))  # orthonormal right vectors
        kept = values > max(values.max(initial=0), 0) * NEGLIGIBLE ** 2
        if not kept.any():
            return _rows(right, right, np.empty(0))
        width = int(kept.sum())
        right = _combine(right, turn[:, kept] / np.sqrt(values[kept]))
        left = materialize(_multiply(cells, "i", "j", right, width), "left-vectors")
        values, turn = np.linalg.eigh(_gram(left, width))  # their images, turned to be orthogonal: u times sigma
        order = np.argsort(-values)
        values, turn = np.maximum(values[order], 0), turn[:, order]
        sigma = np.sqrt(values[values > values.max(initial=0) * NEGLIGIBLE ** 2])
        if not len(sigma):
            return _rows(left, right, sigma)
        right, left = _combine(right, turn[:, :len(sigma)]), _combine(left, turn[:, :len(sigma)] / sigma)
        width = len(sigma)
        back = materialize(_multiply(cells, "j", "i", left, width), "right-vectors")
        lengths = np.diag(_gram(back, width))
        # For these vectors |M'u - sigma w|^2 is |M'u|^2 - sigma^2.
        off = np.sqrt(np.maximum(lengths - sigma ** 2, 0))[:k]
        if off.max() <= tolerance * sigma[0]:
            return _rows(left, right, sigma[:k])
        right = back
    raise ArithmeticError(f"singular vectors still off by {off.max() / sigma[0]:.2g} of the largest value after {most_rounds} rounds")


def _rows(left: DataFrame, right: DataFrame, sigma: np.ndarray) -> DataFrame:
    def side(block: DataFrame, name: str) -> DataFrame:
        each = [F.struct(F.lit(c + 1).alias("component"), F.lit(float(s)).alias("sigma"), F.col(f"c{c}").alias("weight")) for c, s in enumerate(sigma)]
        none = F.array().cast("array<struct<component:int,sigma:double,weight:double>>")
        return (block.select("idx", F.inline(F.array(*each) if each else none))
                .select("component", F.lit(name).alias("side"), "idx", "sigma", "weight"))
    return side(left, "i").unionByName(side(right, "j"))
