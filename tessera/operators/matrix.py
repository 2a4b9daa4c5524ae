"""Sparse matrix operators on coordinate cells (i, j, v).

A missing cell is zero.  Repeated coordinates add up, computed zeros are
kept and dimensions are not checked.

Multiplication joins M's column index to N's row index.  The join output is
``sum_k nnz(M[:, k]) * nnz(N[k, :])`` rows, so a dense shared index is the
hot spot.  The plan therefore first sums repeated coordinates on each side
(a partial aggregate, shrinking both inputs), and for the heavy shared
indexes splits the N side into pieces and copies the matching M cells once
per piece, so no single task multiplies a whole dense row by a whole dense
column.  Products are summed per (i, j) with a partial aggregate before the
final shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import BROADCAST_ROW_LIMIT
from tessera.sources.snapshot import materialize


def combine_repeats(m: DataFrame) -> DataFrame:
    """Sum cells that share a coordinate."""
    return m.groupBy("i", "j").agg(F.sum("v").alias("v"))


def matrix_transpose(m: DataFrame) -> DataFrame:
    """Swap row and column indexes; cells are otherwise unchanged."""
    return m.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def _heavy_indexes(cells: DataFrame, key: str, piece_rows: int) -> DataFrame:
    """Shared indexes with more than ``piece_rows`` cells and their piece count."""
    cnt = cells.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    return (cnt.where(F.col("n") > piece_rows)
            .select("k", F.ceil(F.col("n") / F.lit(piece_rows)).cast("int").alias("pieces")))


def _pair_on_shared_index(a: DataFrame, b: DataFrame, piece_rows: int | None) -> DataFrame:
    """Join a (i, k, a) with b (k, j, b) on k, splitting heavy k into pieces.

    The b cells of a heavy index are spread over its pieces by a hash of j
    and each a cell of that index is copied once per piece, so the pairs of
    one dense index are produced by several tasks.  The heavy indexes number
    at most ``|b| / piece_rows`` and are broadcast only when counted small.
    """
    spark = a.sparkSession
    if piece_rows is None:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        piece_rows = max(1000, math.ceil(b.count() / (4 * parts)))
    heavy = materialize(_heavy_indexes(b, "k", piece_rows), "heavy-indexes")
    if heavy.count() <= BROADCAST_ROW_LIMIT:
        heavy = F.broadcast(heavy)
    b_p = (b.join(heavy, "k", "left")
           .select("k", "j", "b", F.pmod(F.xxhash64("j"), F.coalesce("pieces", F.lit(1))).cast("int")
                   .alias("piece")))
    a_p = (a.join(heavy, "k", "left")
           .select("i", "k", "a", F.explode(F.sequence(F.lit(0), F.coalesce("pieces", F.lit(1)) - 1))
                   .alias("piece")))
    return a_p.join(b_p, ["k", "piece"])


def matrix_partial_products(m: DataFrame, n: DataFrame, piece_rows: int | None = None) -> DataFrame:
    """(i, k, j, v): every product of an M cell (i, k) and an N cell (k, j).

    Repeated cells each pair, so this is the raw join the product sums.
    Dense shared indexes are split as in :func:`matrix_multiply`.
    """
    a = m.select(F.col("i"), F.col("j").alias("k"), F.col("v").alias("a"))
    b = materialize(n.select(F.col("i").alias("k"), F.col("j"), F.col("v").alias("b")), "product-right")
    pairs = _pair_on_shared_index(a, b, piece_rows)
    return pairs.select("i", "k", "j", (F.col("a") * F.col("b")).alias("v"))


def matrix_multiply(m: DataFrame, n: DataFrame, piece_rows: int | None = None) -> DataFrame:
    """C[i, j] = sum over k of M[i, k] * N[k, j], as (i, j, v).

    Only (i, j) reached by at least one cell pair appear.  Repeated
    coordinates are summed on each side first.  ``piece_rows`` bounds how
    many N cells of one shared index go to one task; by default it is
    derived from the size of N and the shuffle partition count.
    """
    a = combine_repeats(m).select("i", F.col("j").alias("k"), F.col("v").alias("a"))
    b = materialize(combine_repeats(n).select(F.col("i").alias("k"), "j", F.col("v").alias("b")),
                    "product-right")
    prod = _pair_on_shared_index(a, b, piece_rows).select("i", "j", (F.col("a") * F.col("b")).alias("v"))
    return prod.groupBy("i", "j").agg(F.sum("v").alias("v"))


#: Rows and columns of a tile.
TILE_SIDE = 256


def matrix_multiply_tiled(m: DataFrame, n: DataFrame, side: int = TILE_SIDE, piece_rows: int | None = None) -> DataFrame:
    """The same cells as :func:`matrix_multiply`, for matrices that are dense in places.

    Both matrices are cut into square tiles, one row each, and two tiles that
    meet are multiplied as a whole.  Products are so summed over a tile's
    side before they are shuffled: a dense pair sends one cell on where the
    cell-by-cell product sends ``side``.
    """
    def tiles(cells: DataFrame, row: str, col: str, name: str) -> DataFrame:
        within = F.struct(F.pmod("i", F.lit(side)).cast("int").alias("i"), F.pmod("j", F.lit(side)).cast("int").alias("j"), "v")
        return (combine_repeats(cells).groupBy(F.floor(F.col("i") / side).alias(row), F.floor(F.col("j") / side).alias(col))
                .agg(F.collect_list(within).alias(name)))

    def dense(tile: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
        i, j, v = (tile.values.field(f).to_numpy() for f in ("i", "j", "v"))
        values, there = np.zeros((side, side)), np.zeros((side, side))
        values[i, j], there[i, j] = v, 1
        return values, there

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, col, a, b in zip(*(batch.column(c) for c in ("i", "j", "a", "b"))):
                (x, x_there), (y, y_there) = dense(a), dense(b)
                i, j = np.nonzero(x_there @ y_there)  # a sum of zeros is a cell, a place that no pair reaches isn't
                if np.isfinite(x).all() and np.isfinite(y).all():
                    v = (x @ y)[i, j]
                else:  # a missing cell times infinity is still missing
                    v = np.array([np.dot(x[r][both], y[:, c][both]) for r, c in zip(i, j) for both in [(x_there[r] * y_there[:, c]) > 0]])
                yield pa.RecordBatch.from_pydict({"i": i + row.as_py() * side, "j": j + col.as_py() * side, "v": v})

    b = materialize(tiles(n, "k", "j", "b"), "product-right")
    pairs = _pair_on_shared_index(tiles(m, "i", "k", "a"), b, piece_rows)
    return pairs.select("i", "j", "a", "b").mapInArrow(multiply, "i BIGINT, j BIGINT, v DOUBLE").groupBy("i", "j").agg(F.sum("v").alias("v"))


def matrix_add(m: DataFrame, n: DataFrame, how: str = "outer") -> DataFrame:
    """Cell-by-cell sum of two matrices, as (i, j, v).

    ``how="outer"`` treats a missing cell as zero (a union and one
    aggregate, no join); ``how="inner"`` keeps only coordinates present in
    both, each side's repeats summed first.
    """
    if how == "outer":
        return m.select("i", "j", "v").unionByName(n.select("i", "j", "v")).groupBy("i", "j").agg(
            F.sum("v").alias("v"))
    if how == "inner":
        a = combine_repeats(m).withColumnRenamed("v", "a")
        b = combine_repeats(n).withColumnRenamed("v", "b")
        return a.join(b, ["i", "j"]).select("i", "j", (F.col("a") + F.col("b")).alias("v"))
    raise ValueError(f"unknown join kind {how!r}")


def matrix_add_transposed(m: DataFrame, n: DataFrame, how: str = "outer") -> DataFrame:
    """M + N transposed."""
    return matrix_add(m, matrix_transpose(n), how)


def sum_named_matrices(cells: DataFrame, names: list[str], transposed: tuple[str, ...] = ()) -> DataFrame:
    """Cell-by-cell sum of several matrices stored in one cell table.

    One scan reads the cells of all ``names``; the matrices in
    ``transposed`` have their indexes swapped in the same projection, and
    one aggregate (partial within each task) adds the cells per coordinate.
    """
    swap = F.col("matrix").isin(list(transposed)) if transposed else F.lit(False)
    picked = cells.where(F.col("matrix").isin(list(names)) & F.col("v").isNotNull())
    return (picked.select(F.when(swap, F.col("j")).otherwise(F.col("i")).alias("i"),
                          F.when(swap, F.col("i")).otherwise(F.col("j")).alias("j"), "v")
            .groupBy("i", "j").agg(F.sum("v").alias("v")))


def matrix_row_sums(cells: DataFrame) -> DataFrame:
    """(matrix, i, total): sum of the stored values of each row of each matrix."""
    return (cells.where(F.col("v").isNotNull()).groupBy("matrix", "i")
            .agg(F.sum("v").alias("total")))
