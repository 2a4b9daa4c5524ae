"""Reads of sparse matrices stored as coordinate cells (matrix, i, j, v)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scan_matrix_cells(cells: DataFrame) -> DataFrame:
    """Usable cells: those with a value.  Repeated cells stay."""
    return cells.where(F.col("v").isNotNull()).select("matrix", "i", "j", "v")


def matrix(cells: DataFrame, name: str, keep_null_values: bool = False) -> DataFrame:
    """The (i, j, v) cells of one named matrix (exact, case-sensitive name)."""
    m = cells.where(F.col("matrix") == F.lit(name))
    if not keep_null_values:
        m = m.where(F.col("v").isNotNull())
    return m.select("i", "j", "v")
