"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tessera.plans import graphs, matrices, pixels, staff


def plan(df, mode: str = "simple") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_histogram_is_one_scan_one_shuffle_and_reads_only_line(spark, data_root):
    df = pixels.channel_histogram_of(spark, f"{data_root}/sf0.001")
    p = plan(df)
    assert p.count("FileScan parquet") == 1
    assert len(re.findall(r"Exchange hashpartitioning", p)) == 1
    assert "ReadSchema: struct<line:string>" in plan(df, "formatted")
    # The partial aggregate sits below (before) the shuffle.
    lines = p.splitlines()
    exchange = next(i for i, ln in enumerate(lines) if "Exchange hashpartitioning" in ln)
    assert any("partial_count" in ln for ln in lines[exchange + 1:])


def test_quarantine_reads_only_needed_columns(spark, data_root):
    p = plan(pixels.pixel_quarantine(spark, f"{data_root}/sf0.001"), "formatted")
    assert "captured_at" not in p.split("ReadSchema:")[1].splitlines()[0]


QUERIES = [pixels.green_histogram, pixels.color_counts, pixels.top_colors, pixels.pixel_load_audit,
           pixels.top_intensities_per_channel, pixels.pixel_histogram_deduplicated,
           pixels.approx_intensity_quantiles, graphs.vertex_degrees, graphs.min_neighbour_label,
           graphs.edge_triplets, matrices.matrix_add_transposed_job, matrices.matrix_partial_products,
           staff.staff_per_department, staff.staff_bags_flatten]


@pytest.mark.parametrize("fn", QUERIES, ids=lambda f: f.__name__)
def test_no_python_udf_or_cartesian_product(spark, data_root, fn):
    p = plan(fn(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p


def test_small_department_side_is_broadcast(spark, data_root):
    from tessera.operators.relational import equi_join
    from tessera.sources.tables import depts, staff as staff_table
    d = f"{data_root}/sf0.001"
    p = plan(equi_join(staff_table(spark, d), depts(spark, d), "dno"))
    assert "BroadcastHashJoin" in p
    assert "Exchange hashpartitioning" not in p


def test_top_colors_takes_ordered_top_before_merging(spark, data_root):
    p = plan(pixels.top_colors(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in p


def test_top_per_channel_limits_before_the_shuffle(spark, data_root):
    p = plan(pixels.top_intensities_per_channel(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in p
