"""Typed reads of headerless comma-separated lines with a fixed schema.

The schema is always given, never inferred.  Field k of a line fills column
k; extra fields are ignored.  Two modes:

* lenient - a missing or unreadable field becomes NULL;
* strict  - any line with a missing or unreadable field fails the read.
  The check is a filter over every line, so column pruning cannot skip it.

Spark's CSV reader is not used: its FAILFAST mode rejects extra fields,
accepts empty ones, skips blank lines and does not check pruned columns.
Integers follow :mod:`tessera.functions.parsing`; decimals accept an
optional sign, digits with an optional point, and an optional exponent;
text fields are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DataType, DoubleType, FloatType, IntegerType, LongType,
                               ShortType, StringType, StructType, _parse_datatype_string)

from tessera.functions.parsing import parse_integer, trim_blanks

# A decimal number: sign, digits with an optional point (or a point and
# digits), optional exponent; or NaN / Infinity.
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z|^[+-]?(?:NaN|Infinity)\z"

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def _schema(schema: StructType | str) -> StructType:
    return schema if isinstance(schema, StructType) else _parse_datatype_string(schema)


def parse_field(field: Column, dtype: DataType) -> Column:
    """One text field as ``dtype``; NULL when it cannot be read."""
    if isinstance(dtype, _INTEGRAL):
        v = parse_integer(field)
        return v if isinstance(dtype, LongType) else v.try_cast(dtype.simpleString())
    if isinstance(dtype, (DoubleType, FloatType)):
        t = trim_blanks(field)
        return F.when(F.regexp_like(t, F.lit(DECIMAL_PATTERN)), t.try_cast(dtype.simpleString()))
    if isinstance(dtype, StringType):
        return field
    raise TypeError(f"unsupported column type {dtype.simpleString()}")


def typed_fields(lines: DataFrame, schema: StructType | str, line_col: str = "line",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns of ``schema`` read leniently from ``line_col``, plus ``valid``.

    ``valid`` is true when the line is present and every column could be read.
    """
    st = _schema(schema)
    parts = F.split(F.col(line_col), ",", len(st.fields) + 1)
    cols = [parse_field(F.get(parts, k), f.dataType).alias(f.name) for k, f in enumerate(st.fields)]
    valid = F.col(line_col).isNotNull()
    for c in cols:
        valid = valid & c.isNotNull()
    return lines.select(*keep, *cols, F.coalesce(valid, F.lit(False)).alias("valid"))


def scan_lenient(lines: DataFrame, schema: StructType | str, line_col: str = "line",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per line; unreadable or missing fields are NULL."""
    return typed_fields(lines, schema, line_col, keep).drop("valid")


def scan_strict(lines: DataFrame, schema: StructType | str, line_col: str = "line",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per line; evaluating it fails on the first unreadable line."""
    typed = typed_fields(lines, schema, line_col, keep)
    guard = F.when(F.col("valid"), F.lit(True)).otherwise(
        F.raise_error(F.lit("malformed line for schema " + _schema(schema).simpleString())))
    return typed.where(guard).drop("valid")


def read_text(spark: SparkSession, path: str, schema: StructType | str, strict: bool = False) -> DataFrame:
    """Read comma-separated text files at ``path`` with a fixed schema."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return scan_strict(lines, schema) if strict else scan_lenient(lines, schema)
