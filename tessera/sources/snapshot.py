"""Save a round's state to its own folder and read it back.

Iterative jobs write each completed round under ``<dir>/round=<n>`` and read
the next round's input from there.  That cuts the query lineage (so plans
stay small however many rounds run), survives the loss of any executor,
and lets a stopped job resume from the last completed round.  A ``_SUCCESS``
file marks a round as complete; a folder without it is ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.session import HadoopFS, new_run_dir


def round_path(base: str, rnd: int) -> str:
    return f"{base.rstrip('/')}/round={rnd}"


def _writable_round_path(spark: SparkSession, base: str, rnd: int) -> str:
    """``round=<n>``, or a fresh retry folder when a stopped run left that one half-written.

    The half-written folder (no ``_SUCCESS``) is left alone; readers skip it.
    """
    path = round_path(base, rnd)
    if HadoopFS(spark).exists(path):
        return f"{path}.retry-{uuid.uuid4().hex[:8]}"
    return path


def _complete_round_folders(spark: SparkSession, base: str) -> dict[int, str]:
    """Round number -> folder, for every round whose snapshot finished writing."""
    fs = HadoopFS(spark)
    out: dict[int, str] = {}
    for name in fs.list_dirs(base):
        if not name.startswith("round="):
            continue
        number = name.split("=", 1)[1].split(".", 1)[0]
        if number.isdigit() and fs.exists(f"{base.rstrip('/')}/{name}/_SUCCESS"):
            out.setdefault(int(number), f"{base.rstrip('/')}/{name}")
    return out


def snapshot_state(df: DataFrame, base: str, rnd: int) -> DataFrame:
    """Write ``df`` as round ``rnd`` under ``base`` and return it read back.

    The schema is passed to the reader, so reading back needs no job to
    infer it from the files.
    """
    path = _writable_round_path(df.sparkSession, base, rnd)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed_snapshot(df: DataFrame, base: str, rnd: int, key: str, buckets: int,
                      table: str) -> DataFrame:
    """Write ``df`` as round ``rnd`` under ``base``, bucketed by ``key``.

    The files are ordinary Parquet in the round's folder (so resuming and
    reading snapshots work as for :func:`snapshot_state`), registered as
    table ``table`` with ``buckets`` buckets.  A later join or aggregate on
    ``key`` with the same partition count reads the round in place instead
    of shuffling it.
    """
    path = _writable_round_path(df.sparkSession, base, rnd)
    (df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key)
     .option("path", path).saveAsTable(table))
    return df.sparkSession.table(table)


def completed_rounds(spark: SparkSession, base: str) -> list[int]:
    """Rounds under ``base`` whose snapshot finished writing, ascending."""
    return sorted(_complete_round_folders(spark, base))


def read_snapshot(spark: SparkSession, base: str, rnd: int, schema: str | None = None) -> DataFrame:
    """Read the completed snapshot of round ``rnd``."""
    path = _complete_round_folders(spark, base)[rnd]
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, store it in a fresh folder of the shared work
    folder, and return it read back.

    Use it where a result is read more than once (a count and a join, a
    check and a write).  Unlike an eager ``checkpoint()`` of an unpersisted
    plan, which computes the plan once to count it and again to save it,
    this computes it exactly once; like a checkpoint it cuts the lineage
    and survives the loss of executors.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
