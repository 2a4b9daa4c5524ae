"""Delivery sessions of pixel files, kept current while lines arrive in any order.

Each batch appends the parts of sessions that its rows make up, one for each
file and stretch of time as long as the pause.  Reading merges all parts, so
a late row lengthens a session or joins two as if it had come in time;
nothing written is changed.  Now and then the parts are merged into one
folder that stands for all batches up to its own.  A batch replayed after a
failure writes its folder anew, and only the newest complete one counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.temporal import merge_sessions, session_parts
from tessera.session import new_run_dir
from tessera.sources.tables import table_path
from tessera.streaming.histogram import completed_versions, read_pixel_stream

PARTS_SCHEMA = "file_name STRING, started TIMESTAMP, ended TIMESTAMP, rows BIGINT"
PAUSE_SECONDS = 30 * 60
#: Batches whose parts are merged into one folder.
MERGE_EVERY = 50


def current_sessions(spark: SparkSession, out_dir: str, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """(file_name, started, ended, rows) of all sessions seen so far."""
    merged = dict(completed_versions(spark, f"{out_dir}/merged"))
    upto = max(merged, default=-1)
    folders = {n: path for n, path in completed_versions(spark, f"{out_dir}/parts") if n > upto}
    paths = [*folders.values(), *([merged[upto]] if merged else [])]
    parts = spark.read.schema(PARTS_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], PARTS_SCHEMA)
    return merge_sessions(parts, "file_name", pause_seconds)


def run_session_stream(spark: SparkSession, source: str, out_dir: str, pause_seconds: int = PAUSE_SECONDS,
                       files_per_batch: int | None = None, merge_every: int = MERGE_EVERY) -> DataFrame:
    """Take in all pixel lines that have landed under ``source`` since the last run; returns all sessions.

    A stopped run goes on where its progress under ``out_dir`` ends.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        session_parts(batch, "file_name", "loaded_at", pause_seconds).write.parquet(f"{out_dir}/parts/batch={batch_id}-{uuid.uuid4().hex[:8]}")
        if batch_id % merge_every == merge_every - 1:
            current_sessions(batch.sparkSession, out_dir, pause_seconds).write.parquet(f"{out_dir}/merged/batch={batch_id}-{uuid.uuid4().hex[:8]}")

    query = (read_pixel_stream(spark, source, files_per_batch).writeStream
             .option("checkpointLocation", f"{out_dir}/_checkpoint").foreachBatch(append).trigger(availableNow=True).start())
    query.awaitTermination()
    return current_sessions(spark, out_dir, pause_seconds)


def pixel_delivery_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delivery sessions of every file in ``pixel_lines``: a pause of over half an hour begins a new one."""
    return run_session_stream(spark, table_path(data_dir, "pixel_lines"), out_dir or new_run_dir(spark, "delivery-sessions"))
