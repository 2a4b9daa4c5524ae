"""Sparse matrix queries and jobs over the ``matrix_cells`` table.

Matrices are named by the ``matrix`` column (``M``, ``N``, ``P``); cells
with a NULL value are ignored unless a query says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import matrix as mx
from tessera.operators.spectral import singular_vectors
from tessera.session import new_run_dir
from tessera.sources.delimited import read_text, typed_fields
from tessera.sources.matrix import matrix, scan_matrix_cells as _scan
from tessera.sources.tables import matrix_cells, read_table
from tessera.sources.text import read_lines, require_new, write_delimited

CELL_SCHEMA = "i BIGINT, j BIGINT, v DOUBLE"


def _m(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return matrix(matrix_cells(spark, data_dir), name)


def scan_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scan(matrix_cells(spark, data_dir))


def matrix_multiply_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """M x N, written as ``i,j,v`` lines; returns the product read back."""
    out = out_dir or new_run_dir(spark, "matrix-product")
    prod = mx.matrix_multiply(_m(spark, data_dir, "M"), _m(spark, data_dir, "N"))
    prod.write.mode("errorifexists").parquet(out + "-cells")
    cells = spark.read.parquet(out + "-cells")
    write_delimited(cells, ["i", "j", "v"], out)
    return cells


def matrix_add_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """M + P, a missing cell counting as zero, in (i, j) order (one scan)."""
    return mx.sum_named_matrices(matrix_cells(spark, data_dir), ["M", "P"]).orderBy("i", "j")


def matrix_add_transposed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """M + N transposed, in (i, j) order (one scan)."""
    return mx.sum_named_matrices(matrix_cells(spark, data_dir), ["M", "N"], transposed=("N",)).orderBy("i", "j")


def matrix_add_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """M + N transposed only where both have a cell."""
    return mx.matrix_add_transposed(_m(spark, data_dir, "M"), _m(spark, data_dir, "N"), how="inner")


def matrix_partial_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.matrix_partial_products(_m(spark, data_dir, "M"), _m(spark, data_dir, "N"))


def matrix_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """N transposed, cells with NULL values included."""
    n = matrix(matrix_cells(spark, data_dir), "N", keep_null_values=True)
    return mx.matrix_transpose(n)


def matrix_row_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.matrix_row_sums(matrix_cells(spark, data_dir))


def combine_text_folders(spark: SparkSession, m_dir: str, n_dir: str, out_dir: str, operation: str = "add") -> DataFrame:
    """M + N transposed (``add``) or M x N (``multiply``) of two folders of ``i,j,v`` text files.

    The result is written to the new folder ``out_dir`` as ``i,j,v`` lines
    sorted by i, then j, and returned read back.  Lines that can't be read go
    to ``<out_dir>-quarantine`` with the file they stand in.
    """
    combine = {"add": mx.matrix_add_transposed, "multiply": mx.matrix_multiply}[operation]
    require_new(spark, out_dir, out_dir + "-quarantine")
    m, n = (typed_fields(read_lines(spark, path), CELL_SCHEMA, keep=("file_name", "line")) for path in (m_dir, n_dir))
    m.unionByName(n).where("NOT valid").select("file_name", "line").write.parquet(out_dir + "-quarantine")
    result = combine(*(side.where("valid").select("i", "j", "v") for side in (m, n)))
    write_delimited(result.orderBy("i", "j"), ["i", "j", "v"], out_dir)
    return read_text(spark, out_dir, CELL_SCHEMA)


def matrix_singular_vectors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The strongest patterns in M: its ``k`` largest singular values with their row and column vectors."""
    return singular_vectors(_m(spark, data_dir, "M"), k)


def matrix_shape_check_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether the declared shapes fit each product and sum, and how many cells lie outside their matrix's shape.

    A matrix may be declared several times; its greatest indexes hold, and
    one never declared sets no limit.  The stray cells are written to
    ``<out_dir>-stray`` and the report to ``out_dir``, both new folders.
    """
    out = out_dir or new_run_dir(spark, "matrix-shapes")
    require_new(spark, out, out + "-stray")
    shapes = (read_table(spark, data_dir, "matrix_shapes").groupBy("matrix")
              .agg(F.max("last_i").alias("last_i"), F.max("last_j").alias("last_j")))
    # One row for each matrix name that is ever declared.
    cells = matrix_cells(spark, data_dir).select("matrix", "i", "j", "v").join(F.broadcast(shapes), "matrix", "left")
    outside = (F.least("i", "j") < 0) | F.coalesce(F.col("i") > F.col("last_i"), F.lit(False)) | F.coalesce(F.col("j") > F.col("last_j"), F.lit(False))
    cells.where(outside).select("matrix", "i", "j", "v").write.parquet(out + "-stray")
    stray = spark.read.schema("matrix STRING, i BIGINT, j BIGINT, v DOUBLE").parquet(out + "-stray").groupBy("matrix").agg(F.count(F.lit(1)).alias("n"))
    last = {r["matrix"]: (r["last_i"], r["last_j"]) for r in shapes.where(F.col("matrix").isin("M", "N", "P")).collect()}
    n_stray = {r["matrix"]: r["n"] for r in stray.where(F.col("matrix").isin("M", "N", "P")).collect()}
    (mi, mj), (ni, nj), (pi, pj) = (last.get(x, (None, None)) for x in "MNP")
    compared = {"M*N": ("N", [(mj, ni)]), "M+P": ("P", [(mi, pi), (mj, pj)]), "M+Nt": ("N", [(mi, nj), (mj, ni)])}
    rows = [(name, None if any(None in p for p in pairs) else all(a == b for a, b in pairs), n_stray.get("M", 0) + n_stray.get(other, 0))
            for name, (other, pairs) in compared.items()]
    spark.createDataFrame(rows, "operation STRING, fits BOOLEAN, stray_cells BIGINT").write.parquet(out)
    return spark.read.parquet(out)
