"""Readers for the Parquet tables the jobs start from.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data
folder.  Readers only select columns; Catalyst pushes the projection and
any later filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def pixel_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw pixel file lines: file_name, line_no, line, captured_at, loaded_at."""
    return read_table(spark, data_dir, "pixel_lines")


def adjacency_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw graph file lines: file_name, line_no, line."""
    return read_table(spark, data_dir, "adjacency_lines")


def matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse matrix cells: matrix, i, j, v."""
    return read_table(spark, data_dir, "matrix_cells")


def xy_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "xy_readings")


def staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff")


def depts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "depts")
