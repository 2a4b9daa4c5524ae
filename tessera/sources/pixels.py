"""Typed reads of pixel lines (``red,green,blue`` text).

Three reading modes share one set of parsing rules
(:mod:`tessera.functions.parsing`):

* lenient - every row is kept and a bad field becomes NULL;
* validated - malformed rows are set aside (see :func:`pixel_quarantine`)
  and the rest are typed;
* strict - any malformed row fails the read.

Each is a projection over the scan, so it pipelines with whatever follows
inside one whole-stage-codegen span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parsing import is_valid_pixel, pixel_channels, valid_pixel_values


class MalformedInputError(RuntimeError):
    """Raised when a strict read meets a line that does not parse."""


def scan_pixels_lenient(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One row per line: ``keep`` columns, then nullable red, green, blue."""
    ch = pixel_channels("line")
    return lines.select(*keep, ch["red"].alias("red"), ch["green"].alias("green"),
                        ch["blue"].alias("blue"))


def valid_pixels(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose first three fields are integers, typed as red, green, blue.

    ``keep`` names extra input columns to carry along (file_name, ...).
    """
    red, green, blue = valid_pixel_values("line")
    return (lines.where(is_valid_pixel("line"))
            .select(*keep, red.alias("red"), green.alias("green"), blue.alias("blue")))


def pixel_quarantine(lines: DataFrame) -> DataFrame:
    """Rows that fail validation, with file_name, line_no, line and loaded_at unchanged."""
    return lines.where(~is_valid_pixel("line")).select("file_name", "line_no", "line", "loaded_at")


def scan_pixels_strict(lines: DataFrame) -> DataFrame:
    """red, green, blue of every line; evaluating it fails on a malformed line.

    The check sits in a filter, not in a projected column, so column pruning
    cannot drop it even when no channel is used downstream.
    """
    ch = pixel_channels("line")
    guard = F.when(is_valid_pixel("line"), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("malformed pixel line: "),
                               F.coalesce(F.col("line"), F.lit("<null>")))))
    return lines.where(guard).select(ch["red"].alias("red"), ch["green"].alias("green"),
                                     ch["blue"].alias("blue"))


def count_malformed(lines: DataFrame) -> int:
    """Number of lines that fail validation (one pass over the line column)."""
    return lines.where(~is_valid_pixel("line")).count()
