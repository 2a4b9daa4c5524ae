"""Pixel histogram queries and jobs over the ``pixel_lines`` table.

Every function takes the session and the folder holding the tables and
returns a DataFrame.  Jobs that write files take an output folder; when it
is omitted they make a fresh one under the shared work folder
(``spark.checkpoint.dir``).

Three ways to treat malformed lines recur:

* validated - malformed lines are set aside (and listed by
  :func:`pixel_quarantine`); the rest count;
* strict - any malformed line fails the job with ``MalformedInputError``
  before it writes anything (the ``..._if_clean`` forms log that and return
  no rows instead);
* lenient - bad fields read as NULL (the table and script jobs).
"""

from __future__ import annotations

import logging
import math
import sys
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, IntegerType, StructField, StructType

from tessera.functions.encoding import offset_decode, offset_encode, tuple_text
from tessera.functions.parsing import is_valid_pixel, pixel_channels, utc_day, valid_pixel_values
from tessera.operators.histogram import (COLOR_COLUMNS, channel_histogram, column_histogram,
                                         merge_histograms, unpivot_channels)
from tessera.operators.relational import (broadcast_if_small, nest_columns, sort_rows, sort_within_files, top_n,
                                          top_n_per_group, union_all)
from tessera.operators.tables import create_table_as, rewrite_table
from tessera.session import new_run_dir
from tessera.sources import pixels as px
from tessera.sources.tables import pixel_lines
from tessera.sources.text import read_key_value, read_lines, require_new, write_lines
from tessera.sources.snapshot import materialize

log = logging.getLogger(__name__)

# Intensity range a pixel value is expected to lie in (inclusive).
INTENSITY_MIN, INTENSITY_MAX = 0, 255

HISTOGRAM_SCHEMA = StructType([StructField("channel", IntegerType()),
                               StructField("intensity", LongType()),
                               StructField("count", LongType())])


def _valid(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return px.valid_pixels(pixel_lines(spark, data_dir), keep)


def _histogram_text(hist: DataFrame) -> DataFrame:
    """``channel intensity<TAB>count`` lines."""
    return hist.select(F.format_string("%d %d\t%d", "channel", "intensity", "count").alias("value"))


def _read_histogram_text(spark: SparkSession, path: str) -> DataFrame:
    kv = read_key_value(spark, path, "bigint", "bigint", key_parts=2)
    return kv.select(F.col("k1").cast("int").alias("channel"), F.col("k2").alias("intensity"),
                     F.col("value").alias("count"))


# --------------------------------------------------------------- histograms

def channel_histogram_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of every channel over the valid pixel lines."""
    return channel_histogram(_valid(spark, data_dir))


def green_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of the green column alone, tagged as channel 2."""
    return column_histogram(_valid(spark, data_dir), "green")


def color_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows per full colour (red, green, blue)."""
    return _valid(spark, data_dir).groupBy("red", "green", "blue").agg(F.count(F.lit(1)).alias("count"))


def sorted_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel histogram in ascending (channel, intensity) order."""
    return sort_rows(channel_histogram_of(spark, data_dir), ["channel", "intensity"])


def merge_monthly_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms per UTC load month, then merged into one.

    The monthly partials come out of one aggregate keyed by month; merging
    sums them.  The result equals the histogram of the whole table.
    """
    lines = pixel_lines(spark, data_dir)
    valid = px.valid_pixels(lines, keep=("loaded_at",))
    month = F.trunc(utc_day("loaded_at"), "month")
    monthly = channel_histogram(valid.withColumn("month", month), by=("month",))
    return merge_histograms(monthly.drop("month"))


def pixel_histogram_per_camera_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms per camera and UTC capture day, for spotting a faulty sensor.

    The camera is the start of the file's name, like ``cam12`` in
    ``capture/cam12_0004.csv``; other files, and files without a capture
    time, count under NULL.
    """
    camera = F.nullif(F.regexp_extract("file_name", r"(?:^|/)(cam[0-9]+)_[^/]*\z", 1), F.lit(""))
    valid = _valid(spark, data_dir, keep=("file_name", "captured_at"))
    return channel_histogram(valid.withColumns({"camera": camera, "day": utc_day("captured_at")}), by=("camera", "day"))


def camera_day_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike each camera's day is to its other days: (camera, day, channel, pixels, overlap).

    ``overlap`` adds up, over all intensities, the smaller of the share that
    an intensity has on that day and the share that it has on the camera's
    other days: 1 for equal histograms, near 0 for a sensor that went wrong,
    NULL without other days.  Only counts per bin are compared, never pixels.
    """
    bins = materialize(pixel_histogram_per_camera_day(spark, data_dir).where("camera IS NOT NULL AND day IS NOT NULL"), "camera-days")
    days = bins.groupBy("camera", "day", "channel").agg(F.sum("count").alias("pixels"))
    days = days.withColumn("elsewhere", F.sum("pixels").over(Window.partitionBy("camera", "channel")) - F.col("pixels"))
    same = F.sum("count").over(Window.partitionBy("camera", "channel", "intensity")) - F.col("count")
    shares = F.least(F.col("count") / F.col("pixels"), F.try_divide("same", "elsewhere"))
    return (bins.withColumn("same", same).join(days, ["camera", "day", "channel"])
            .groupBy("camera", "day", "channel", "pixels")
            .agg(F.sum(F.when(F.col("elsewhere") > 0, shares)).alias("overlap")))


def pixel_histogram_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """One histogram per pixel file: (file_name, channel, intensity, count)."""
    return channel_histogram(_valid(spark, data_dir, keep=("file_name",)), by=("file_name",))


def histogram_sorted_files(spark: SparkSession, data_dir: str, n: int = 4,
                           out_dir: str | None = None) -> DataFrame:
    """Write the histogram into ``n`` files, each sorted by (channel, intensity).

    Returns the bins read back from the written files.
    """
    out = out_dir or new_run_dir(spark, "histogram-files")
    require_new(spark, out)
    hist = sort_within_files(channel_histogram_of(spark, data_dir), ["channel", "intensity"], n)
    write_lines(_histogram_text(hist), out)
    return _read_histogram_text(spark, out)


def top_intensities_per_channel(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most frequent intensities of each channel; ties to the smaller intensity."""
    hist = channel_histogram_of(spark, data_dir)
    ranked = top_n_per_group(hist, ["channel"], [F.desc("count"), F.asc("intensity")], n)
    return ranked.select("channel", F.col("rank").cast("int"), "intensity", "count")


def top_colors(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent colours; ties to the smaller (red, green, blue)."""
    counts = color_counts(spark, data_dir)
    order = [F.desc("count"), F.asc("red"), F.asc("green"), F.asc("blue")]
    return top_n(counts, order, n).select(F.col("rank").cast("int"), "red", "green", "blue", "count")


# ----------------------------------------------------- deliveries and audits

def latest_deliveries(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): the latest delivery of that line.

    Latest is the greatest loaded_at; ties go to the greatest line in
    binary order, NULL lowest; remaining ties (copies that differ only in
    captured_at) keep the greatest captured_at, NULL lowest.  ``max`` over
    a struct compares field by field with NULL lowest, which is exactly
    that rule, and it is computed as a partial aggregate per key.
    """
    best = F.max(F.struct("loaded_at", "line", "captured_at")).alias("best")
    return (lines.groupBy("file_name", "line_no").agg(best)
            .select("file_name", "line_no", "best.line", "best.captured_at", "best.loaded_at"))


def upsert_latest(spark: SparkSession, target: str, updates: DataFrame, location: str) -> DataFrame:
    """Merge ``updates`` into table ``target`` keyed by (file_name, line_no).

    A key's row is replaced only by a later delivery, so merging the same
    rows again changes nothing.  The table is created on first use.
    """
    cols = ["file_name", "line_no", "line", "captured_at", "loaded_at"]
    updates = updates.select(*cols)
    if not spark.catalog.tableExists(target):
        return create_table_as(spark, target, latest_deliveries(updates), location)
    rewrite_table(spark, target, lambda t: latest_deliveries(t.select(*cols).unionByName(updates)))
    return spark.table(target)


def pixel_latest_delivery(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One current row per file line, upserted into a (fresh by default) table."""
    name = target or f"pixel_latest_{uuid.uuid4().hex[:10]}"
    location = new_run_dir(spark, name)
    return upsert_latest(spark, name, pixel_lines(spark, data_dir), location)


def pixel_histogram_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram counting each file line once, in its latest delivered form."""
    latest = latest_deliveries(pixel_lines(spark, data_dir).select(
        "file_name", "line_no", "line", "captured_at", "loaded_at"))
    return channel_histogram(px.valid_pixels(latest))


# Files whose intensity tables (768 numbers each) may be sent to every executor.
BROADCAST_FILES = 5_000
# Pixel lines that a task of the load audit counts: at most, and at least where there are tasks to spare.
AUDITED_ROWS, LEAST_AUDITED_ROWS = 1_000_000, 20_000


def equalize_pixel_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread each file's intensities over 0-255 by its histogram: (file_name, line_no, red, green, blue).

    Works on the latest delivery of each line, with all three fields in
    0-255.  Each file's histogram becomes one table of new values, channel
    after channel; the pixels look theirs up, so a very large file is never
    sorted or gathered.  Pixels and tables are stored before they are joined:
    adaptive execution can then split a large file.
    """
    latest = latest_deliveries(pixel_lines(spark, data_dir))
    in_range = " AND ".join(f"{c} BETWEEN {INTENSITY_MIN} AND {INTENSITY_MAX}" for c in COLOR_COLUMNS)
    pixels = materialize(px.valid_pixels(latest, keep=("file_name", "line_no")).where(in_range), "pixels-in-range")
    channel = Window.partitionBy("file_name", "channel")
    up_to = F.sum("count").over(channel.orderBy("intensity"))
    least = F.min_by("count", "intensity").over(channel)
    spread = channel_histogram(pixels, by=("file_name",)).select(
        "file_name", "channel", "intensity", up_to.alias("c"), least.alias("m"), F.sum("count").over(channel).alias("n"))
    new = F.when(F.col("n") == F.col("m"), F.col("intensity")).otherwise(F.expr(f"{INTENSITY_MAX} * (c - m) div (n - m)"))
    levels = INTENSITY_MAX + 1
    entry = F.struct(((F.col("channel") - 1) * levels + F.col("intensity")).alias("at"), new.alias("new"))
    table = F.transform(F.sequence(F.lit(0), F.lit(3 * levels - 1)), lambda at: F.try_element_at("known", at.cast("bigint")))
    tables = (spread.groupBy("file_name").agg(F.map_from_entries(F.collect_list(entry)).alias("known"))
              .select("file_name", table.alias("table")))
    tables = broadcast_if_small(materialize(tables, "intensity-tables"), BROADCAST_FILES)
    return pixels.join(tables, "file_name").select("file_name", "line_no", *(
        F.get("table", (F.col(c) + k * levels).cast("int")).alias(c) for k, c in enumerate(COLOR_COLUMNS)))


def pixel_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: rows, valid rows, distinct line numbers, first and last arrival.

    Hardly any two rows share a line number, so a task that counts while it
    scans holds nearly all rows of its part of the file.  They are dealt by
    line number first, at most ``AUDITED_ROWS`` or so to a task.
    """
    lines = pixel_lines(spark, data_dir)
    rows = lines.count()
    tasks = max(1, math.ceil(rows / AUDITED_ROWS), min(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // LEAST_AUDITED_ROWS))
    dealt = (lines.select("file_name", "line_no", "loaded_at", is_valid_pixel("line").cast("bigint").alias("valid"))
             .repartition(tasks, "file_name", "line_no"))
    return dealt.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("valid").alias("valid_rows"),
        F.count_distinct("line_no").alias("distinct_lines"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"))


def pixel_out_of_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file with any: valid lines whose intensities leave the 0-255 range.

    Columns: file_name, lines (valid lines with at least one out-of-range
    field), red, green, blue (how many of those lines have that field out of
    range), lowest and highest out-of-range value.  Validation keeps such
    values, so this report is where they surface.
    """
    valid = px.valid_pixels(pixel_lines(spark, data_dir), keep=("file_name",))
    out = {c: (F.col(c) < INTENSITY_MIN) | (F.col(c) > INTENSITY_MAX) for c in ("red", "green", "blue")}
    bad_values = [F.when(out[c], F.col(c)) for c in out]
    flagged = valid.where(out["red"] | out["green"] | out["blue"])
    return flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.sum(out[c].cast("bigint")).alias(c) for c in out],
        F.least(*[F.min(v) for v in bad_values]).alias("lowest"),
        F.greatest(*[F.max(v) for v in bad_values]).alias("highest"))


def pixel_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixel lines that fail validation, unchanged, repeats included."""
    return px.pixel_quarantine(pixel_lines(spark, data_dir))


# -------------------------------------------------------------- statistics

def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel over the lenient read: present, missing, min, max, mean."""
    lenient = px.scan_pixels_lenient(pixel_lines(spark, data_dir), keep=())
    long = unpivot_channels(lenient)
    return long.groupBy("channel").agg(
        F.count("intensity").alias("present"),
        (F.count(F.lit(1)) - F.count("intensity")).alias("missing"),
        F.min("intensity").alias("min_intensity"),
        F.max("intensity").alias("max_intensity"),
        F.avg("intensity").alias("mean_intensity"))


def approx_intensity_quantiles(spark: SparkSession, data_dir: str,
                               accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each channel.

    ``percentile_approx`` merges per-task sketches, so no channel's values
    are gathered in one place; ``accuracy`` 10000 bounds the rank error at
    0.01% of the rows.
    """
    long = unpivot_channels(_valid(spark, data_dir))
    q = F.percentile_approx("intensity", [0.5, 0.9], accuracy)
    return (long.groupBy("channel").agg(q.alias("q"))
            .select("channel", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_distinct_colors_per_file(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate count of distinct colours in each file (HyperLogLog++)."""
    valid = _valid(spark, data_dir, keep=("file_name",))
    colour = F.xxhash64("red", "green", "blue")
    return valid.groupBy("file_name").agg(F.approx_count_distinct(colour, rsd).alias("colors"))


def sampled_histogram(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                      seed: int = 42) -> DataFrame:
    """Estimate the histogram from a Bernoulli sample of the lines.

    ``sampled`` is the count in the sample and ``estimate`` that count
    scaled by ``1 / fraction``.  Sampling is done per task before the
    shuffle, so the cost falls with the fraction.
    """
    lines = pixel_lines(spark, data_dir).select("line").sample(fraction=fraction, seed=seed)
    hist = channel_histogram(px.valid_pixels(lines))
    return hist.select("channel", "intensity", F.col("count").alias("sampled"),
                       F.round(F.col("count") / F.lit(fraction)).cast("bigint").alias("estimate"))


# ----------------------------------------------------------- text outputs

def format_histogram_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bin rendered as ``(channel,intensity,count)``."""
    hist = channel_histogram_of(spark, data_dir)
    return hist.select(tuple_text("channel", "intensity", "count").alias("value"))


def write_histogram_tab_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``channel intensity<TAB>count`` lines to a new folder; return them."""
    out = out_dir or new_run_dir(spark, "histogram-text")
    require_new(spark, out)
    write_lines(_histogram_text(channel_histogram_of(spark, data_dir)), out)
    return spark.read.text(out)


def decoded_histogram(lines: DataFrame) -> DataFrame:
    """Histogram of offset-encoded then decoded channel values (lenient read).

    NULL fields of all three channels fall into one (NULL, NULL) bin.
    """
    enc = offset_encoded(lines)
    long = unpivot_channels(enc, keep=(), value_col="encoded")
    ch, it = offset_decode("encoded")
    return (long.select(ch.alias("channel"), it.alias("intensity"))
            .groupBy("channel", "intensity").agg(F.count(F.lit(1)).alias("count")))


def write_histogram_comma_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``(channel,intensity),count`` lines of the decoded histogram; return them."""
    out = out_dir or new_run_dir(spark, "histogram-comma")
    require_new(spark, out)
    hist = decoded_histogram(pixel_lines(spark, data_dir))
    text = hist.select(F.concat(tuple_text("channel", "intensity"), F.lit(","),
                                F.col("count").cast("string")).alias("value"))
    write_lines(text, out)
    return spark.read.text(out)


# ---------------------------------------------------------- offset codes

def offset_encoded(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    ch = pixel_channels("line")
    return lines.select(*keep, offset_encode(ch["red"], 1).alias("red"),
                        offset_encode(ch["green"], 2).alias("green"),
                        offset_encode(ch["blue"], 3).alias("blue"))


def offset_encode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """file_name, line_no and the channel-offset red, green, blue."""
    return offset_encoded(pixel_lines(spark, data_dir), keep=("file_name", "line_no"))


def offset_decode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three rows per line: the decoded (channel, intensity) of each field."""
    enc = offset_encoded(pixel_lines(spark, data_dir), keep=("file_name", "line_no"))
    long = unpivot_channels(enc, keep=("file_name", "line_no"), value_col="encoded")
    ch, it = offset_decode("encoded")
    return long.select("file_name", "line_no", ch.alias("channel"), it.alias("intensity"))


def nest_pixel_tuple(spark: SparkSession, data_dir: str) -> DataFrame:
    """One struct column ``px`` holding the encoded red, green and blue."""
    enc = offset_encoded(pixel_lines(spark, data_dir))
    return nest_columns(enc, "px", ["red", "green", "blue"])


def union_channels_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three per-channel tables (k, field k) concatenated by position."""
    lenient = px.scan_pixels_lenient(pixel_lines(spark, data_dir), keep=())
    parts = [lenient.select(F.lit(k + 1).cast("int").alias(f"c{k}"), F.col(c).alias(c))
             for k, c in enumerate(("red", "green", "blue"))]
    out = union_all(*parts)
    return out.toDF("channel", "intensity")


# -------------------------------------------------------------- typed reads

def scan_pixels_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.scan_pixels_lenient(pixel_lines(spark, data_dir))


def unpivot_pixel_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file_name, line_no, channel, intensity): three rows per line, NULLs kept."""
    lenient = px.scan_pixels_lenient(pixel_lines(spark, data_dir))
    return unpivot_channels(lenient, keep=("file_name", "line_no"))


def scan_pixels_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """red, green, blue of every line; raises ``MalformedInputError`` if any line is malformed.

    The whole table is validated first (a scan of the line column only).
    """
    lines = pixel_lines(spark, data_dir)
    _require_clean(px.count_malformed(lines))
    return px.scan_pixels_strict(lines)


def _require_clean(malformed: int | None) -> None:
    if malformed:
        raise px.MalformedInputError(f"{malformed} malformed pixel lines")


def _rows_if_clean(spark: SparkSession, strict: Callable[[SparkSession, str], DataFrame], data_dir: str,
                   schema: StructType | str) -> DataFrame:
    """Rows of a strict read or job, or none (and a logged error) when it meets a malformed line."""
    try:
        return strict(spark, data_dir)
    except px.MalformedInputError as error:
        log.error("strict read failed: %s; returning no rows", error)
        return spark.createDataFrame([], schema)


def pixels_if_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`scan_pixels_strict`, with no rows in place of an error."""
    return _rows_if_clean(spark, scan_pixels_strict, data_dir, "red BIGINT, green BIGINT, blue BIGINT")


def histogram_if_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`pixel_histogram_strict_job`, with no rows in place of an error."""
    return _rows_if_clean(spark, pixel_histogram_strict_job, data_dir, HISTOGRAM_SCHEMA)


def console_histogram_if_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`pixel_histogram_console_job`, with no rows in place of an error."""
    return _rows_if_clean(spark, pixel_histogram_console_job, data_dir, HISTOGRAM_SCHEMA)


# --------------------------------------------------------------------- jobs

def _strict_histogram(lines: DataFrame) -> DataFrame:
    """Histogram over all lines in one pass; malformed lines form a NULL bin.

    The bin count (not the rows) tells whether the input was clean, so a
    strict job needs no second scan to validate.
    """
    valid = is_valid_pixel("line")
    values = valid_pixel_values("line")
    typed = lines.select(*(F.when(valid, v).alias(c) for c, v in zip(("red", "green", "blue"), values)),
                         valid.alias("valid"))
    long = unpivot_channels(typed, keep=("valid",))
    return (long.groupBy("valid", "channel", "intensity").agg(F.count(F.lit(1)).alias("count")))


def pixel_histogram_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Histogram job: validate, quarantine, write the bins twice as text.

    Writes ``channel intensity<TAB>count`` lines to ``out_dir`` and an
    identical copy to ``out_dir + "2"``, and the malformed lines (file_name,
    line_no, line, loaded_at) as Parquet to ``out_dir + "-quarantine"``.
    Fails if any of these folders exists.  Returns the bins read back.
    """
    out = out_dir or new_run_dir(spark, "pixel-histogram")
    require_new(spark, out, out + "2", out + "-quarantine")
    lines = pixel_lines(spark, data_dir)
    px.pixel_quarantine(lines).write.mode("errorifexists").parquet(out + "-quarantine")
    write_lines(_histogram_text(channel_histogram(px.valid_pixels(lines))), out)
    # The copy is made from the written bins, not by scanning the input again.
    write_lines(spark.read.text(out), out + "2")
    return _read_histogram_text(spark, out)


def histogram_of_text_folder(spark: SparkSession, in_dir: str, out_dir: str) -> DataFrame:
    """Histogram of the pixel text files in ``in_dir``, as ``channel intensity<TAB>count`` lines in ``out_dir``.

    Malformed lines go to ``<out_dir>-quarantine`` with the file they stand
    in.  Fails if either output folder exists.  Returns the bins read back.
    """
    require_new(spark, out_dir, out_dir + "-quarantine")
    lines = read_lines(spark, in_dir)
    lines.where(~is_valid_pixel("line")).write.parquet(out_dir + "-quarantine")
    write_lines(_histogram_text(channel_histogram(px.valid_pixels(lines))), out_dir)
    return _read_histogram_text(spark, out_dir)


def pixel_histogram_strict_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Histogram job for clean input only.

    One pass computes the bins and counts malformed lines.  If there are any,
    nothing is written and ``MalformedInputError`` is raised.
    """
    out = out_dir or new_run_dir(spark, "pixel-histogram-strict")
    require_new(spark, out)
    bins = materialize(_strict_histogram(pixel_lines(spark, data_dir)), "strict-bins")
    # A malformed line leaves a NULL in each of the three channels.
    _require_clean(bins.where("NOT valid AND channel = 1").agg(F.sum("count")).first()[0])
    write_lines(_histogram_text(bins.drop("valid")), out)
    return _read_histogram_text(spark, out)


def pixel_histogram_console_job(spark: SparkSession, data_dir: str, stream=None) -> DataFrame:
    """Strict histogram printed as ``(channel,intensity,count)`` lines.

    Bins are streamed to the console one partition at a time
    (``toLocalIterator``), so the driver never holds more than one
    partition.  Returns the bins.
    """
    bins = materialize(_strict_histogram(pixel_lines(spark, data_dir)), "strict-bins")
    # A malformed line leaves a NULL in each of the three channels.
    _require_clean(bins.where("NOT valid AND channel = 1").agg(F.sum("count")).first()[0])
    hist = bins.drop("valid")
    _print_lines(hist.select(tuple_text("channel", "intensity", "count").alias("v")), stream)
    return hist


def _print_lines(df: DataFrame, stream=None) -> None:
    out = stream or sys.stdout
    for row in df.toLocalIterator():
        print(row[0], file=out)


def pixel_histogram_bag_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            stream=None) -> DataFrame:
    """Script histogram over offset-decoded channels, stored as comma text.

    The script's group-into-bags, keep-one-tuple and distinct steps amount
    to counting each decoded bin; that count is planned as a partial
    aggregate instead of materialising the bags.  Prints each bin and
    stores ``(channel,intensity),count`` lines (NULL as empty text).
    """
    out = out_dir or new_run_dir(spark, "pixel-histogram-bags")
    require_new(spark, out)
    hist = materialize(decoded_histogram(pixel_lines(spark, data_dir)), "decoded-bins")
    text = hist.select(F.concat(tuple_text("channel", "intensity"), F.lit(","),
                                F.col("count").cast("string")).alias("value"))
    _print_lines(text, stream)
    write_lines(text, out)
    return hist
