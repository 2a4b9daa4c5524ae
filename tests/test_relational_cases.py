"""Joins, bags, distinct, averages and tagged reads on small made-up tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tessera.operators import relational as rel
from tessera.operators.relational import top_n_per_group
from tessera.plans import staff
from tests.tables import write_tables

# Made-up staff and departments: repeats, NULL numbers, unknown numbers,
# a department number with two names, and odd blanks and case.
STAFF = [("Ana Lee", 1, "1 Main St"), ("Ana Lee", 1, "1 Main St"), ("Bo  Chu", 1, None),
         ("bo chu", 2, "2, Side Rd"), ("Cy", None, "3 Elm"), ("Di", 9, "4 Oak")]
DEPTS = [("Sales", 1), (" ADMIN ", 2), ("Admin Two", 2), ("Empty", 5), ("Nowhere", None)]
XY = [(1, 2.0), (1, 4.0), (1, 4.0), (2, None), (None, 3.0), (3, float("nan")), (3, 1.0), (4, 999999999.0)]


def _data(spark, tmp_path):
    return write_tables(spark, str(tmp_path / "t"), staff=STAFF, depts=DEPTS, xy_readings=XY)


def test_join_pairs_and_text(spark, tmp_path):
    d = _data(spark, tmp_path)
    out = str(tmp_path / "join")
    pairs = sorted(tuple(r) for r in staff.staff_dept_join_job(spark, d, out_dir=out).collect())
    assert pairs == sorted([(1, "Ana Lee", "Sales"), (1, "Ana Lee", "Sales"), (1, "Bo  Chu", "Sales"),
                            (2, "bo chu", " ADMIN "), (2, "bo chu", "Admin Two")])
    text = sorted(r[0] for r in spark.read.text(out).collect())
    assert "2\tbo chu  ADMIN " in text and len(text) == 5


def test_join_of_text_folders(spark, tmp_path):
    for name, text in {"staff": "Ana Lee, 1 ,1 Main St\nBo,Chu,2\nCy,,3 Elm\n,2\nDi,3000000000\n", "depts": "Sales,1\n ADMIN ,2\nNowhere,\n"}.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.txt").write_text(text)
    out = str(tmp_path / "out")
    pairs = staff.join_text_folders(spark, str(tmp_path / "staff"), str(tmp_path / "depts"), out)
    assert sorted(map(tuple, pairs.collect())) == [(1, "Ana Lee", "Sales"), (2, "", " ADMIN ")]
    assert sorted(r[0] for r in spark.read.text(out).collect()) == ["1\tAna Lee Sales", "2\t  ADMIN "]
    assert sorted(r["line"] for r in spark.read.parquet(out + "-quarantine").collect()) == [
        "Bo,Chu,2", "Cy,,3 Elm", "Di,3000000000", "Nowhere,"]


def test_headcount_per_department(spark, tmp_path):
    d = _data(spark, tmp_path)
    got = sorted((r["dname"], r["dno"], r["headcount"]) for r in staff.staff_per_department(spark, d).collect())
    assert got == sorted([("Sales", 1, 3), (" ADMIN ", 2, 1), ("Admin Two", 2, 1), ("Empty", 5, 0),
                          ("Nowhere", None, 0)])


def test_bags_and_flatten(spark, tmp_path):
    d = _data(spark, tmp_path)
    bags = {r["dno"]: sorted(r["names"]) for r in staff.staff_bags(spark, d).collect()}
    assert bags == {1: ["Ana Lee", "Ana Lee", "Bo  Chu"], 2: ["bo chu"], None: ["Cy"], 9: ["Di"]}
    flat = sorted(map(repr, (tuple(r) for r in staff.staff_bags_flatten(spark, d).collect())))
    assert flat == sorted(map(repr, ((dno, e, a) for e, dno, a in STAFF)))


def test_distinct_and_tagged(spark, tmp_path):
    d = _data(spark, tmp_path)
    assert staff.staff_distinct(spark, d).count() == 5
    tagged = staff.staff_dept_tagged(spark, d).collect()
    assert sum(1 for r in tagged if r["tag"] == 0) == 6 and sum(1 for r in tagged if r["tag"] == 1) == 5
    assert all(r["dname"] is None for r in tagged if r["tag"] == 0)


def test_average_skips_nulls_and_keeps_nan(spark, tmp_path):
    d = _data(spark, tmp_path)
    out = str(tmp_path / "avg")
    got = {r["x"]: r["avg_y"] for r in staff.xy_average_job(spark, d, out_dir=out).collect()}
    assert got[1] == 10.0 / 3 and math.isnan(got[3]) and got[4] == 999999999.0 and set(got) == {1, 3, 4}
    lines = sorted(r[0] for r in spark.read.text(out).collect())
    assert lines[0].startswith("1\t3.333")


def test_top_n_per_group_breaks_ties(spark):
    df = spark.createDataFrame([(1, 5, 10), (1, 3, 10), (1, 4, 7), (2, 1, 1)], "g INT, k INT, c INT")
    got = sorted(tuple(r) for r in top_n_per_group(df, ["g"], [F.desc("c"), F.asc("k")], 2).collect())
    assert got == [(1, 3, 10, 1), (1, 5, 10, 2), (2, 1, 1, 1)]


def test_group_helpers(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 3.0), (2, 5.0), (None, 1.0)], "k INT, v DOUBLE")
    assert sorted(map(tuple, rel.group_count(df, ["k"]).collect()), key=repr) == sorted(
        [(1, 2), (2, 1), (None, 1)], key=repr)
    assert dict(map(tuple, rel.group_sum(df, ["k"], "v").collect())) == {1: 5.0, 2: 5.0, None: 1.0}
    assert dict(map(tuple, rel.group_min(df, ["k"], "v").collect())) == {1: 2.0, 2: 5.0, None: 1.0}
    assert dict(map(tuple, rel.group_average(df, ["k"], "v").collect())) == {1: 2.5, 2: 5.0, None: 1.0}
    branches = [(F.col("v") > 4, F.lit("big")), (F.col("v") > 2, F.lit("mid"))]
    assert sorted(r[0] for r in rel.emit_when(df, branches, "size").collect()) == ["big", "mid"]


def test_union_by_position_and_nesting(spark):
    a = spark.createDataFrame([(1, 10)], "r INT, red BIGINT")
    b = spark.createDataFrame([(2, 20)], "g INT, green BIGINT")
    u = rel.union_all(a, b)
    assert u.columns == ["r", "red"] and sorted(map(tuple, u.collect())) == [(1, 10), (2, 20)]
    nested = rel.nest_columns(a, "px", ["r", "red"])
    assert nested.select("px.red").collect()[0][0] == 10
    bags = rel.group_to_bag(spark.createDataFrame([(1, "x", "a"), (1, "y", "b"), (2, "z", None)],
                                                  "k INT, e STRING, f STRING"), ["k"], ["e", "f"], pieces=3)
    flat = sorted(map(tuple, rel.flatten_bag(bags).collect()), key=repr)
    assert flat == sorted([(1, "x", "a"), (1, "y", "b"), (2, "z", None)], key=repr)
    assert rel.sort_rows(u, ["red"]).collect()[0]["red"] == 10


def test_wide_rows_are_not_broadcast(spark):
    wide = spark.range(100).select("id", F.repeat(F.lit("x"), 1000).alias("text"))
    hinted = lambda df, **limits: "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()
    assert hinted(rel.broadcast_if_small(wide))
    assert not hinted(rel.broadcast_if_small(wide, bytes_limit=90_000))
    assert not hinted(rel.broadcast_if_small(wide, limit=99))
    rows, size = rel.measured_size(wide.select("id", F.array("text", "text").alias("texts")))
    assert rows == 100 and size > 200_000
    assert rel.measured_size(wide.limit(0)) == (0, 0)
