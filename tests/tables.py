"""Build small input tables in a scratch folder, laid out like the real ones."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

SCHEMAS = {
    "pixel_lines": "file_name STRING, line_no BIGINT, line STRING, captured_at TIMESTAMP, loaded_at TIMESTAMP",
    "adjacency_lines": "file_name STRING, line_no BIGINT, line STRING",
    "matrix_cells": "matrix STRING, i BIGINT, j BIGINT, v DOUBLE",
    "matrix_shapes": "matrix STRING, last_i BIGINT, last_j BIGINT",
    "xy_readings": "x INT, y DOUBLE",
    "staff": "ename STRING, dno INT, address STRING",
    "depts": "dname STRING, dno INT",
}

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)


def write_tables(spark: SparkSession, folder: str, **tables) -> str:
    """Write each keyword's rows as ``<folder>/<name>.parquet``; return the folder."""
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder


def pixel_rows(lines: list[str | None], file_name: str = "f.csv") -> list[tuple]:
    return [(file_name, n + 1, line, T0, T0 + dt.timedelta(seconds=n)) for n, line in enumerate(lines)]


def adjacency_rows(lines: list[str | None], file_name: str = "g.txt") -> list[tuple]:
    return [(file_name, n + 1, line) for n, line in enumerate(lines)]
