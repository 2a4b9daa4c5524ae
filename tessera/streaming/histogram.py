"""Incremental pixel histograms with Structured Streaming.

Pixel lines are read as a stream of Parquet files (in the order they land).
The histogram is a streaming aggregation: Spark keeps the running counts in
its fault-tolerant state store under the checkpoint folder, so a stopped
query restarts from its last committed batch without losing or
double-counting rows.  After every batch the complete (small) histogram is
written over the output table.  Malformed lines go to a quarantine folder
through a second, append-only query with its own checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tessera.functions.parsing import is_valid_pixel, utc_day
from tessera.operators.histogram import channel_histogram
from tessera.session import HadoopFS, new_run_dir, stream_source
from tessera.sources import pixels as px
from tessera.sources.tables import table_path

PIXEL_LINES_SCHEMA = StructType([
    StructField("file_name", StringType()), StructField("line_no", LongType()),
    StructField("line", StringType()), StructField("captured_at", TimestampType()),
    StructField("loaded_at", TimestampType())])


def read_pixel_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of pixel lines from Parquet files under ``source`` (folder or glob)."""
    reader = spark.readStream.schema(PIXEL_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_source(spark, source))


def _write_version(table_dir: str):
    """foreachBatch writer: the complete histogram as a new version folder.

    Each attempt at a batch writes ``batch=<id>-<token>``; a batch replayed
    after a failure writes another folder with the same id and the same
    rows, and a half-written folder is never read (it lacks ``_SUCCESS``).
    Nothing is overwritten or deleted.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{table_dir}/batch={batch_id}-{uuid.uuid4().hex[:8]}")
    return write


def completed_versions(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    """(batch id, folder) of every complete version under ``table_dir``, ascending."""
    fs = HadoopFS(spark)
    out = []
    for name in fs.list_dirs(table_dir):
        if name.startswith("batch=") and fs.exists(f"{table_dir}/{name}/_SUCCESS"):
            out.append((int(name.split("=", 1)[1].split("-", 1)[0]), f"{table_dir}/{name}"))
    return sorted(out)


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest complete version under ``table_dir``, if any."""
    done = completed_versions(spark, table_dir)
    return done[-1][1] if done else None


def run_histogram_stream(spark: SparkSession, source: str, out_dir: str,
                         by_capture_day: bool = False, files_per_batch: int | None = None) -> DataFrame:
    """Process everything available under ``source`` and stop; return the histogram.

    ``out_dir`` holds the histogram table (``hist``, one complete version per
    batch), the quarantined lines (``quarantine``) and the two checkpoints.
    Running again with the same ``out_dir`` after more files land continues
    where the last run stopped.
    """
    lines = read_pixel_stream(spark, source, files_per_batch)
    valid = px.valid_pixels(lines, keep=("captured_at",))
    if by_capture_day:
        valid = valid.where(F.col("captured_at").isNotNull()).withColumn("day", utc_day("captured_at"))
        hist = channel_histogram(valid, by=("day",))
    else:
        hist = channel_histogram(valid)
    agg = (hist.writeStream.outputMode("complete")
           .option("checkpointLocation", f"{out_dir}/_checkpoint_hist")
           .foreachBatch(_write_version(f"{out_dir}/hist"))
           .trigger(availableNow=True).start())
    bad = (lines.where(~is_valid_pixel("line")).select("file_name", "line_no", "line", "loaded_at")
           .writeStream.format("parquet").option("path", f"{out_dir}/quarantine")
           .option("checkpointLocation", f"{out_dir}/_checkpoint_quarantine")
           .trigger(availableNow=True).start())
    agg.awaitTermination()
    bad.awaitTermination()
    latest = latest_version(spark, f"{out_dir}/hist")
    schema = hist.schema
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(latest)


def pixel_histogram_streaming(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming channel histogram over the ``pixel_lines`` table."""
    out = out_dir or new_run_dir(spark, "pixel-histogram-stream")
    return run_histogram_stream(spark, table_path(data_dir, "pixel_lines"), out)


def pixel_histogram_by_capture_day(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming daily histograms keyed by the UTC capture day; late lines still count.

    No watermark drops late rows: the state holds one count per
    (day, channel, intensity), which stays small.
    """
    out = out_dir or new_run_dir(spark, "pixel-histogram-days")
    hist = run_histogram_stream(spark, table_path(data_dir, "pixel_lines"), out, by_capture_day=True)
    return hist.select("day", "channel", "intensity", "count")
