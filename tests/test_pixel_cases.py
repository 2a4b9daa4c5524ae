"""Pixel parsing, offset codes, strict and lenient reads, text outputs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tessera.__main__ import main
from tessera.operators.histogram import channel_histogram, merge_histograms
from tessera.plans import pixels
from tessera.sources import pixels as px
from tessera.sources.tables import pixel_lines
from tests.tables import T0, pixel_rows, write_tables

# Made-up pixel lines: (line, valid?, lenient (red, green, blue)).
LINES = [
    ("1,2,3", True, (1, 2, 3)),
    ("1,2,3,4", True, (1, 2, 3)),
    (" 1 , 2 ,3\r", True, (1, 2, 3)),
    ("+1,-2,0003", True, (1, -2, 3)),
    ("0000000000000000000001,2,3", True, (1, 2, 3)),
    ("9223372036854775807,0,0", True, (9223372036854775807, 0, 0)),
    ("99999999999999999999,1,1", False, (None, 1, 1)),
    ("1,2", False, (1, 2, None)),
    ("1,x,3", False, (1, None, 3)),
    ("1,,3", False, (1, None, 3)),
    ("", False, (None, None, None)),
    (None, False, (None, None, None)),
    ("red,green,blue", False, (None, None, None)),
    ("1.5,2,3", False, (None, 2, 3)),
    ("１,2,3", False, (None, 2, 3)),
    ("1,2,3\n", False, (1, 2, None)),
    ("1,2 3,4", False, (1, None, 4)),
    ("0x1F,1,1", False, (None, 1, 1)),
    ("7,8,9," + ",".join(["5"] * 3000), True, (7, 8, 9)),
]


@pytest.fixture()
def odd_pixels(spark, tmp_path):
    return write_tables(spark, str(tmp_path / "t"), pixel_lines=pixel_rows([x[0] for x in LINES]))


def test_validation_and_lenient_fields(spark, odd_pixels):
    lines = pixel_lines(spark, odd_pixels)
    lenient = {r["line_no"]: (r["red"], r["green"], r["blue"]) for r in px.scan_pixels_lenient(lines).collect()}
    bad = {r["line_no"] for r in px.pixel_quarantine(lines).collect()}
    for n, (_, valid, fields) in enumerate(LINES, start=1):
        assert lenient[n] == fields, LINES[n - 1]
        assert (n not in bad) == valid, LINES[n - 1]


def test_strict_read_returns_nothing_or_raises(spark, odd_pixels):
    assert pixels.pixels_if_clean(spark, odd_pixels).count() == 0
    with pytest.raises(px.MalformedInputError):
        pixels.scan_pixels_strict(spark, odd_pixels)


def test_strict_guard_survives_column_pruning(spark, odd_pixels):
    strict = px.scan_pixels_strict(pixel_lines(spark, odd_pixels))
    with pytest.raises(Exception):
        strict.select().count()


def test_strict_jobs_on_clean_input(spark, tmp_path):
    d = write_tables(spark, str(tmp_path / "t"), pixel_lines=pixel_rows(["1,2,3", "1,5,3", " 4,2,3 "]))
    out = str(tmp_path / "out")
    got = sorted(tuple(r) for r in pixels.pixel_histogram_strict_job(spark, d, out_dir=out).collect())
    assert got == [(1, 1, 2), (1, 4, 1), (2, 2, 2), (2, 5, 1), (3, 3, 3)]
    assert os.path.isdir(out)
    assert sorted(tuple(r) for r in pixels.scan_pixels_strict(spark, d).collect()) == [
        (1, 2, 3), (1, 5, 3), (4, 2, 3)]


def test_strict_job_writes_nothing_on_bad_input(spark, odd_pixels, tmp_path):
    out = str(tmp_path / "never")
    with pytest.raises(px.MalformedInputError):
        pixels.pixel_histogram_strict_job(spark, odd_pixels, out_dir=out)
    assert not os.path.exists(out)
    assert pixels.histogram_if_clean(spark, odd_pixels).count() == 0
    assert pixels.console_histogram_if_clean(spark, odd_pixels).count() == 0


def test_histogram_of_a_text_folder_from_the_command_line(spark, tmp_path):
    folder, out = tmp_path / "in", str(tmp_path / "out")
    folder.mkdir()
    (folder / "a.csv").write_text("1,2,3\n1,2,300,9\nred,green,blue\n")
    (folder / "b.csv").write_text(" 1 ,5,3\n\n")
    main(["pixels.histogram_of_text_folder", str(folder), out])
    assert sorted(r[0] for r in spark.read.text(out).collect()) == ["1 1\t3", "2 2\t2", "2 5\t1", "3 3\t2", "3 300\t1"]
    bad = {(os.path.basename(r["file_name"]), r["line"]) for r in spark.read.parquet(out + "-quarantine").collect()}
    assert bad == {("a.csv", "red,green,blue"), ("b.csv", "")}
    with pytest.raises(FileExistsError):
        pixels.histogram_of_text_folder(spark, str(folder), out)


def test_equalized_pixels_spread_over_the_whole_range(spark, tmp_path):
    lines = ["10,7,0", "10,7,255", "20,7,0", "30,7,9", "256,7,0", "x,7,0"]
    d = write_tables(spark, str(tmp_path), pixel_lines=pixel_rows(lines))
    got = [tuple(r)[1:] for r in pixels.equalize_pixel_files(spark, d).orderBy("line_no").collect()]
    assert got == [(1, 0, 7, 0), (2, 0, 7, 255), (3, 127, 7, 0), (4, 255, 7, 127)]


def test_drift_of_a_camera_that_went_dark(spark, tmp_path):
    day = [T0 + dt.timedelta(days=n) for n in range(3)]
    rows = [("capture/cam7_01.csv", n, line, day[d], T0) for n, (d, line) in enumerate(
        [(0, "5,5,5"), (0, "6,6,6"), (1, "5,5,5"), (1, "6,6,6"), (2, "0,5,5")])] + [("cam8_1", 1, "1,1,1", day[0], T0), ("other", 1, "1,1,1", day[0], T0)]
    d = write_tables(spark, str(tmp_path), pixel_lines=rows)
    red = {(r["camera"], r["day"].day - T0.day): r["overlap"] for r in pixels.camera_day_drift(spark, d).where("channel = 1").collect()}
    assert red == {("cam7", 0): pytest.approx(2 / 3), ("cam7", 1): pytest.approx(2 / 3), ("cam7", 2): 0, ("cam8", 0): None}


@pytest.mark.parametrize("red,expected", [(255, (1, 255)), (999, (1, 999)), (1000, (1, 0)),
                                          (10000, (2, 0)), (-1, (0, 999)), (None, (None, None))])
def test_offset_encode_then_decode(spark, tmp_path, red, expected):
    line = f"{red},7,7" if red is not None else "x,7,7"
    d = write_tables(spark, str(tmp_path / "t"), pixel_lines=pixel_rows([line]))
    rows = sorted(((r["channel"], r["intensity"]) for r in pixels.offset_decode_rows(spark, d).collect()), key=repr)
    assert rows == sorted([expected, (2, 7), (3, 7)], key=repr)


def test_channel_counts_sum_to_valid_rows(spark, data_root):
    d = f"{data_root}/sf0.001"
    valid = px.valid_pixels(pixel_lines(spark, d)).count()
    sums = {r["channel"]: r["s"] for r in pixels.channel_histogram_of(spark, d)
            .groupBy("channel").agg({"count": "sum"}).withColumnRenamed("sum(count)", "s").collect()}
    assert sums == {1: valid, 2: valid, 3: valid}


def test_merged_partials_equal_whole(spark, data_root):
    d = f"{data_root}/sf0.001"
    valid = px.valid_pixels(pixel_lines(spark, d))
    a, b, c = valid.randomSplit([0.3, 0.3, 0.4], seed=3)
    merged = merge_histograms(channel_histogram(a), channel_histogram(b), channel_histogram(c))
    assert sorted(merged.collect()) == sorted(channel_histogram(valid).collect())


def test_histogram_does_not_depend_on_partitioning(spark, data_root):
    lines = pixel_lines(spark, f"{data_root}/sf0.001")
    base = sorted(channel_histogram(px.valid_pixels(lines)).collect())
    for n in (1, 3, 17):
        assert sorted(channel_histogram(px.valid_pixels(lines.repartition(n))).collect()) == base


def test_histogram_job_outputs(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    out = str(tmp_path / "hist")
    got = pixels.pixel_histogram_job(spark, d, out_dir=out)
    first = sorted(r[0] for r in spark.read.text(out).collect())
    second = sorted(r[0] for r in spark.read.text(out + "2").collect())
    assert first == second and len(first) == got.count()
    c, rest = first[0].split(" ", 1)
    assert c in {"1", "2", "3"} and "\t" in rest
    quarantined = spark.read.parquet(out + "-quarantine")
    assert quarantined.count() == pixels.pixel_quarantine(spark, d).count()
    with pytest.raises(FileExistsError):
        pixels.pixel_histogram_job(spark, d, out_dir=out)


def test_sorted_outputs(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    keys = [(r["channel"], r["intensity"]) for r in pixels.sorted_histogram(spark, d).collect()]
    assert keys == sorted(keys)
    out = str(tmp_path / "files")
    pixels.histogram_sorted_files(spark, d, n=4, out_dir=out)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 4
    for f in parts:
        rows = [tuple(int(x) for x in ln.replace("\t", " ").split()) for ln in open(os.path.join(out, f))]
        assert rows == sorted(rows)


def test_console_and_bag_jobs_print_every_bin(spark, tmp_path):
    import io
    d = write_tables(spark, str(tmp_path / "t"), pixel_lines=pixel_rows(["1,2,3", "1,2,1000"]))
    buf = io.StringIO()
    hist = pixels.pixel_histogram_console_job(spark, d, stream=buf)
    assert sorted(buf.getvalue().split()) == sorted(
        f"({r['channel']},{r['intensity']},{r['count']})" for r in hist.collect())
    buf = io.StringIO()
    pixels.pixel_histogram_bag_job(spark, d, out_dir=str(tmp_path / "bags"), stream=buf)
    assert "(3,0),1" in buf.getvalue().split()
    written = sorted(r[0] for r in spark.read.text(str(tmp_path / "bags")).collect())
    assert written == sorted(buf.getvalue().split())


def test_latest_delivery_merge_is_idempotent(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    name = "latest_idempotence_check"
    once = pixels.pixel_latest_delivery(spark, d, target=name)
    first = sorted(once.collect())
    again = pixels.upsert_latest(spark, name, pixel_lines(spark, d), str(tmp_path / "latest"))
    assert sorted(again.collect()) == first


def test_load_audit_deals_lines_before_it_counts_them(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pixels, "AUDITED_ROWS", 10)
    d = write_tables(spark, str(tmp_path / "t"), pixel_lines=pixel_rows(["1,2,3"] * 40 + ["1,x,3"] * 5))
    audit = pixels.pixel_load_audit(spark, d)
    assert [(r["rows"], r["valid_rows"], r["distinct_lines"]) for r in audit.collect()] == [(45, 40, 45)]
    below = audit._jdf.queryExecution().sparkPlan().toString().rsplit("Exchange hashpartitioning(file_name", 1)
    assert len(below) == 2 and "5), REPARTITION_BY_NUM" in below[1] and "Aggregate" not in below[1]
