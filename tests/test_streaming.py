"""Streaming jobs: results after files land in batches, with a restart in between."""

from __future__ import annotations

import datetime as dt

from tessera.operators.histogram import channel_histogram
from tessera.operators import graph as g
from tessera.sources import pixels as px
from tessera.sources.adjacency import scan_adjacency
from tessera.streaming.components import run_components_stream
from tessera.streaming.histogram import PIXEL_LINES_SCHEMA, run_histogram_stream
from tessera.streaming.components import ADJACENCY_LINES_SCHEMA


def _land(spark, rows, schema, folder, n_files):
    """Write ``rows`` as ``n_files`` Parquet files, one after another."""
    size = max(1, len(rows) // n_files)
    for k in range(n_files):
        chunk = rows[k * size:] if k == n_files - 1 else rows[k * size:(k + 1) * size]
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(folder)


def test_histogram_stream_restart(spark, data_root, tmp_path):
    rows = (spark.read.parquet(f"{data_root}/sf0.001/pixel_lines.parquet")
            .orderBy("loaded_at").collect())
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(spark, rows[: len(rows) // 2], PIXEL_LINES_SCHEMA, landing, 3)
    run_histogram_stream(spark, landing, out, files_per_batch=1)
    _land(spark, rows[len(rows) // 2:], PIXEL_LINES_SCHEMA, landing, 2)
    got = sorted(tuple(r) for r in run_histogram_stream(spark, landing, out, files_per_batch=1).collect())
    whole = spark.createDataFrame(rows, PIXEL_LINES_SCHEMA)
    want = sorted(tuple(r) for r in channel_histogram(px.valid_pixels(whole)).collect())
    assert got == want
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined == px.pixel_quarantine(whole).count()


def test_capture_day_stream_counts_late_rows(spark, tmp_path):
    # Made-up lines: one captured on day 1 but loaded a week later, one with no capture time.
    t = dt.datetime(2026, 3, 1, 23, 30)
    rows = [("a", 1, "1,2,3", t, t), ("a", 2, "1,2,3", t, t + dt.timedelta(days=7)),
            ("b", 1, "4,5,6", None, t), ("c", 1, "x", t, t)]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(spark, rows, PIXEL_LINES_SCHEMA, landing, 2)
    got = sorted(tuple(r) for r in run_histogram_stream(spark, landing, out, by_capture_day=True)
                 .select("day", "channel", "intensity", "count").collect())
    day = dt.date(2026, 3, 1)
    assert got == [(day, 1, 1, 2), (day, 2, 2, 2), (day, 3, 3, 2)]


def test_components_stream_restart(spark, tmp_path):
    # Made-up adjacency lines: a chain split across batches joins two groups late.
    lines = ["1,2", "3,4", "10,11", "5", "2,3", "12,x", "4,10"]
    rows = [("g", n + 1, ln) for n, ln in enumerate(lines)]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(spark, rows[:3], ADJACENCY_LINES_SCHEMA, landing, 3)
    run_components_stream(spark, landing, out, files_per_batch=1)
    _land(spark, rows[3:], ADJACENCY_LINES_SCHEMA, landing, 2)
    got = {r["id"]: r["label"] for r in run_components_stream(spark, landing, out).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 10: 1, 11: 1, 5: 5}
    whole = spark.createDataFrame(rows, ADJACENCY_LINES_SCHEMA)
    adj = scan_adjacency(whole)
    arcs = g.adjacency_to_edges(adj)
    verts = g.distinct_heads(adj).unionByName(arcs.selectExpr("dst AS id"))
    assert {r["id"]: r["label"] for r in g.connected_components(verts, arcs).collect()} == got


def test_components_stream_in_many_batches_equals_batch_components(spark, data_root, tmp_path):
    from tessera.plans import graphs
    d = f"{data_root}/sf0.001"
    rows = spark.read.parquet(f"{d}/adjacency_lines.parquet").collect()
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(spark, rows, ADJACENCY_LINES_SCHEMA, landing, 4)
    got = sorted(tuple(r) for r in run_components_stream(spark, landing, out, files_per_batch=1).collect())
    assert got == sorted(tuple(r) for r in graphs.graph_components_converged(spark, d).collect())
