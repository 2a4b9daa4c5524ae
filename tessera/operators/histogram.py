"""Histogram operators over typed pixel rows.

The plan for a channel histogram is one scan, one ``Generate`` (three rows
per pixel), a partial hash aggregate inside the scan's stage, one shuffle
of at most (tasks x bins) rows and a final aggregate.  The number of bins is
bounded by the value domain, so the shuffle stays small however large the
input grows, and a hot intensity (0 and 255 are spikes) costs nothing extra
because each task pre-counts it before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.encoding import CHANNELS

COLOR_COLUMNS = ("red", "green", "blue")


def unpivot_channels(df: DataFrame, cols: Sequence[str] = COLOR_COLUMNS,
                     keep: Sequence[str] = (), channel_col: str = "channel",
                     value_col: str = "intensity") -> DataFrame:
    """One row per input row and column: (``keep``..., channel k, value of column k).

    Channels are numbered from 1 in the order of ``cols``.  A single
    ``stack`` generator reads each row once, unlike a union of projections
    which would scan the input once per channel.
    """
    args = ", ".join(f"{k + 1}, `{c}`" for k, c in enumerate(cols))
    keep_sql = [f"`{c}`" for c in keep]
    return df.selectExpr(*keep_sql, f"stack({len(cols)}, {args}) AS (`{channel_col}`, `{value_col}`)")


def channel_histogram(df: DataFrame, cols: Sequence[str] = COLOR_COLUMNS,
                      by: Sequence[str] = ()) -> DataFrame:
    """Count each value of each column: (``by``..., channel, intensity, count).

    Empty bins are absent.  ``by`` adds grouping columns, e.g. a file name
    or a day, to get one histogram per group.
    """
    return (unpivot_channels(df, cols, keep=by)
            .groupBy(*by, "channel", "intensity")
            .agg(F.count(F.lit(1)).alias("count")))


def column_histogram(df: DataFrame, col: str, channel: int | None = None) -> DataFrame:
    """Histogram of one column, tagged with its channel number."""
    ch = CHANNELS[col] if channel is None else channel
    return (df.groupBy(F.col(col).alias("intensity")).agg(F.count(F.lit(1)).alias("count"))
            .select(F.lit(ch).cast("int").alias("channel"), "intensity", "count"))


def merge_histograms(*parts: DataFrame, keys: Sequence[str] = ("channel", "intensity")) -> DataFrame:
    """Add partial histograms: counts of equal bins are summed."""
    if not parts:
        raise ValueError("merge_histograms needs at least one histogram")
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return allp.groupBy(*keys).agg(F.sum("count").cast("bigint").alias("count"))
