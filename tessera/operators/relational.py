"""General relational operators: grouping, bags, sorting, top-n, unions, joins.

They are thin on purpose: each is the DataFrame call a Spark user would
write, with the choice that matters at scale made explicit (pre-aggregation
before a shuffle, a size-checked broadcast, a top-n that prunes before the
shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Largest size and row count of a join side that may be broadcast to every executor.
BROADCAST_BYTE_LIMIT, BROADCAST_ROW_LIMIT = 64 * 2**20, 2_000_000


def group_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_sum(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(col).alias(name or col))


def group_average(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Mean per key: a double sum over a long count (NaN in a group gives NaN)."""
    return df.groupBy(*keys).agg(F.avg(col).alias(name or f"avg_{col}"))


def group_min(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    return df.groupBy(*keys).agg(F.min(col).alias(name or col))


def group_to_bag(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                 bag: str = "bag", pieces: int = 1) -> DataFrame:
    """Collect each group's rows (``cols``) into an unordered bag.

    With ``pieces > 1`` a group's bag is split into up to that many parts
    at random, with a fixed seed, so no single row has to hold a very large
    group, nor all copies of one row.
    Flattening the parts gives exactly the rows of the whole bag.
    """
    item = F.struct(*cols) if len(cols) > 1 else F.col(cols[0])
    grouped_keys = [F.col(k) for k in keys]
    if pieces > 1:
        grouped_keys.append(F.floor(F.rand(7) * pieces).alias("_piece"))
    out = df.groupBy(*grouped_keys).agg(F.collect_list(item).alias(bag))
    return out.drop("_piece") if pieces > 1 else out


def flatten_bag(df: DataFrame, bag: str = "bag") -> DataFrame:
    """One row per bag element, repeating the other columns."""
    others = [c for c in df.columns if c != bag]
    return df.select(*others, F.inline(bag))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove duplicate rows; NULLs compare equal."""
    return df.distinct()


def sort_rows(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Global ascending sort (range-partitioned, so it scales)."""
    return df.orderBy(*keys)


def sort_within_files(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Spread rows over ``n`` partitions by ranges of the key, each sorted by key.

    Written out, every key lands in exactly one file and each file is
    ordered.  Ranges are cut by the keys themselves, so that ``n`` files
    come out where there are clearly more keys than that.
    """
    return df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order``, numbered from 1.

    Spark plans a per-task group limit before the shuffle, so only ``n``
    rows per group and task cross the network, however hot a group is.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows under ``order``, numbered from 1.

    ``limit`` after ``orderBy`` is a take-ordered: each task keeps its own
    top ``n`` and only those are merged.  The ranking window then runs on
    ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate by column position, keeping duplicates; the first names the columns."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.union(d)
    return out


def nest_columns(df: DataFrame, name: str, cols: Sequence[Column | str]) -> DataFrame:
    """Pack columns into one struct column, read back as ``name.field``."""
    return df.select(F.struct(*cols).alias(name))


def emit_when(df: DataFrame, branches: Sequence[tuple[Column, Column]], name: str,
              keep: Sequence[str] = ()) -> DataFrame:
    """Value of the first true branch; rows matching no branch are dropped."""
    any_true = F.lit(False)
    value = None
    for cond, val in branches:
        any_true = any_true | F.coalesce(cond, F.lit(False))
        value = F.when(cond, val) if value is None else value.when(cond, val)
    return df.where(any_true).select(*keep, value.alias(name))


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Rows and about how many bytes they take in memory: eight for each column and the length of texts and nested values."""
    long = [F.octet_length(F.col(f"`{f.name}`") if isinstance(f.dataType, (StringType, BinaryType)) else F.to_json(F.struct(F.col(f"`{f.name}`"))))
            for f in df.schema if isinstance(f.dataType, (StringType, BinaryType, ArrayType, MapType, StructType))]
    width = sum((F.coalesce(c, F.lit(0)) for c in long), F.lit(8 * (len(df.columns) + 1)))
    rows, size = df.agg(F.count(F.lit(1)), F.sum(width.cast("long"))).first()
    return rows, size or 0


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, bytes_limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after measuring it; otherwise leave it as is.

    That is one cheap job over the small side.  Past either limit the
    planner falls back to a shuffled join, where adaptive execution splits
    skewed partitions.
    """
    rows, size = measured_size(df)
    return F.broadcast(df) if rows <= limit and size <= bytes_limit else df


def equi_join(left: DataFrame, right: DataFrame, on: str | Sequence[str],
              how: str = "inner", broadcast_right: bool = True) -> DataFrame:
    """Inner (by default) equi-join keeping duplicates on both sides.

    The right side is broadcast when its measured size is under the limits:
    the large side is then never shuffled, and a hot key on it costs no
    more than any other.
    """
    r = broadcast_if_small(right) if broadcast_right else right
    return left.join(r, on=on, how=how)
