"""Text sinks and sources: ``key<TAB>value`` files, comma tuples, raw lines.

Writers refuse to touch an existing folder (``errorifexists``), as a batch
job that must not clobber earlier output should.  Each partition becomes one
file; Spark writes them in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.encoding import comma_text, key_value_text
from tessera.session import HadoopFS


def require_new(spark: SparkSession, *paths: str) -> None:
    """Fail before any work is done if an output folder already exists."""
    for path in paths:
        if HadoopFS(spark).exists(path):
            raise FileExistsError(f"output folder already exists: {path}")


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-string-column DataFrame as text lines."""
    lines.write.mode(mode).text(path)


def write_key_value(df: DataFrame, key: Column, value: Column, path: str,
                    mode: str = "errorifexists") -> None:
    """Write one ``key<TAB>value`` line per row."""
    write_lines(df.select(key_value_text(key, value).alias("value")), path, mode)


def write_delimited(df: DataFrame, cols: list[Column | str], path: str,
                    mode: str = "errorifexists") -> None:
    """Write one comma-separated line per row; NULL is written as empty text."""
    write_lines(df.select(comma_text(*cols).alias("value")), path, mode)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (file_name, line); one row per line."""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"),
                                        F.col("value").alias("line"))


def read_key_value(spark: SparkSession, path: str, key_type: str, value_type: str,
                   key_parts: int = 1) -> DataFrame:
    """Read ``k1 [k2 ...]<TAB>value`` lines back into typed columns k1.., value."""
    raw = spark.read.text(path)
    kv = F.split(F.col("value"), "\t", 2)
    keys = F.split(F.get(kv, 0), " ")
    cols = [F.get(keys, n).cast(key_type).alias(f"k{n + 1}") for n in range(key_parts)]
    return raw.select(*cols, F.get(kv, 1).cast(value_type).alias("value"))
