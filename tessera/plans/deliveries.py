"""When pixel files were delivered: calibrations in force and overlapping deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.temporal import as_of_join, overlapping_pairs
from tessera.sources.tables import pixel_lines

CALIBRATION_FILE = "capture/shared/calibration_panorama.csv"


def pixel_calibration_in_force(spark: SparkSession, data_dir: str, calibration_file: str = CALIBRATION_FILE) -> DataFrame:
    """Every line of the other files with the calibration line last delivered when its file was captured.

    Of calibration lines delivered at once, the one with the greatest number
    counts.  The last three columns are NULL where the capture time is
    unknown or before the first calibration.
    """
    lines = pixel_lines(spark, data_dir)
    calibrations = lines.where(F.col("file_name") == calibration_file).select("line_no", "line", "loaded_at")
    others = lines.where(F.col("file_name") != calibration_file).select("file_name", "line_no", "line", "captured_at")
    return as_of_join(others, calibrations, "captured_at", "loaded_at", ["line_no", "line", "loaded_at"]).select(
        *others.columns, F.col("match.line_no").alias("calibration_line_no"), F.col("match.line").alias("calibration_line"),
        F.col("match.loaded_at").alias("calibrated_at"))


def overlapping_file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of files whose delivery periods, from first to last line loaded, overlap: where lines may have been mixed up."""
    periods = pixel_lines(spark, data_dir).groupBy("file_name").agg(F.min("loaded_at").alias("started"), F.max("loaded_at").alias("ended"))
    return overlapping_pairs(periods, "file_name", "started", "ended").withColumnsRenamed({"a": "file_a", "b": "file_b"})
