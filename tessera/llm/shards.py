"""A reproducible shuffle of a corpus into shards, with a place for every row that can be computed.

Rows are numbered from 0 in a given order.  A keyed permutation of the row
numbers then gives each row its place in the shuffled corpus; places are
dealt to the shards in turn, so that their row counts differ by one at most.
The permutation is a Feistel network over the next power of four; a result
beyond the last row number is permuted again until it falls within (cycle
walking).  Nothing is drawn at random: the same rows and seed give the same
shards, whatever the partitioning, and :func:`row_number_at` tells which row
stands at a shard's slot without a look at the data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.snapshot import materialize

ROUNDS = 6
#: Spark's running ids hold the partition above this bit and the row within it below.
PARTITION_BIT = 33


def _scramble(half: np.ndarray, key: int) -> np.ndarray:
    """A well-mixed 64-bit number for each half and key (the finalizer of SplitMix64)."""
    x = half + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, n: int, seed: int, inverse: bool = False) -> np.ndarray:
    """Where the permutation of 0 to ``n - 1`` that ``seed`` chooses sends each of ``numbers``, or whence (``inverse``)."""
    width = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << width) - np.uint64(1)
    keys = [(seed * ROUNDS + r + 1) * 0x9E3779B97F4A7C15 % 2**64 for r in range(ROUNDS)]
    out = np.asarray(numbers, np.uint64).copy()
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> width, out[walking] & mask
        for key in reversed(keys) if inverse else keys:
            if inverse:
                left, right = right ^ (_scramble(left, key) & mask), left
            else:
                left, right = right, left ^ (_scramble(right, key) & mask)
        out[walking] = left << width | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def row_number_at(shard: int, slot: int, n: int, shards: int = 16, seed: int = 7) -> int:
    """The number of the row that stands at ``slot`` of ``shard`` when ``n`` rows are shuffled."""
    return int(permute(np.array([slot * shards + shard]), n, seed, inverse=True)[0])


def number_rows(rows: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """All rows as ``row`` (a struct) with their ``number`` from 0 in the order of some columns, and how many there are.

    Ranges of the order are sorted on their own and stored; only the count of
    each range is then needed to number them through.  A very frequent value
    is spread over several ranges.  Rows equal in all the columns are
    numbered in any order.
    """
    keys = [F.col(f"row.`{c}`") for c in order_by]
    sorted_rows = (rows.select(F.struct("*").alias("row"), F.rand(1).alias("tie"))
                   .repartitionByRange(*keys, "tie").sortWithinPartitions(*keys)
                   .select("row", F.monotonically_increasing_id().alias("place")))
    stored = materialize(sorted_rows, "sorted-rows")
    part = F.shiftright("place", PARTITION_BIT)
    counts = materialize(stored.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")), "range-sizes")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = F.col("place").bitwiseAND(F.lit((1 << PARTITION_BIT) - 1))
    # One row for each partition of one shuffle: always few enough to broadcast.
    numbered = stored.withColumn("part", part).join(F.broadcast(starts), "part").select("row", (F.col("start") + within).alias("number"))
    return numbered, counts.agg(F.sum("n")).first()[0] or 0


def shuffle_into_shards(rows: DataFrame, order_by: Sequence[str], shards: int = 16, seed: int = 7) -> DataFrame:
    """All rows and columns with their ``shard`` (from 0) and their ``slot`` in it (from 0, without gaps).

    ``order_by`` names the columns that number the rows; rows equal in all
    of them can change places.  Nulls come first, repeated rows each get a
    place of their own, and an empty table gives no rows.  Columns of the
    table named ``shard`` or ``slot`` are replaced.
    """
    numbered, n = number_rows(rows, order_by)

    @F.pandas_udf("bigint")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), n, seed))

    kept = [F.col(f"row.`{c}`").alias(c) for c in rows.columns if c.lower() not in ("shard", "slot")]
    # The place is a column of its own first: a Python function named twice would run twice.
    return (numbered.select("row", place("number").alias("place"))
            .select(*kept, (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).alias("slot")))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write the rows of :func:`shuffle_into_shards` to the new folder ``path``: a folder for each shard, its files in order of the slots."""
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
