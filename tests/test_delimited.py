"""Generic typed reads of comma-separated text, and text writers' round trips."""

from __future__ import annotations

import math

import pytest

from tessera.sources import delimited
from tessera.sources.text import read_key_value, write_delimited, write_key_value

SCHEMA = "a BIGINT, b BIGINT, c BIGINT"


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line STRING")


def test_malformed_line_table(spark):
    # Made-up lines: the strict and lenient readings of each.
    cases = [("1,2,3,4", (1, 2, 3), True), ("1,2", (1, 2, None), False), ("1,x,3", (1, None, 3), False),
             ("1,,3", (1, None, 3), False), ("", (None, None, None), False)]
    lenient = [tuple(r) for r in delimited.scan_lenient(_lines(spark, [c[0] for c in cases]), SCHEMA).collect()]
    assert lenient == [c[1] for c in cases]
    for line, fields, ok in cases:
        df = delimited.scan_strict(_lines(spark, [line]), SCHEMA)
        if ok:
            assert [tuple(r) for r in df.collect()] == [fields]
        else:
            with pytest.raises(Exception):
                df.collect()


def test_strict_check_is_not_pruned(spark):
    df = delimited.scan_strict(_lines(spark, ["1,2,3", "1,x,3"]), SCHEMA).select("a")
    with pytest.raises(Exception):
        df.count()


def test_mixed_types(spark):
    # Made-up records in the shape of employee, point and cell files.
    emp = delimited.scan_lenient(_lines(spark, ["Ann Lee,3,12 Main St", "Bo,x,"]),
                                 "ename STRING, dno INT, address STRING").collect()
    assert [tuple(r) for r in emp] == [("Ann Lee", 3, "12 Main St"), ("Bo", None, "")]
    pts = delimited.scan_lenient(_lines(spark, ["1,2.5", "2,-1e3", "3,NaN", "4,1.2.3", "99999999999,1"]),
                                 "x INT, y DOUBLE").collect()
    assert pts[0] == (1, 2.5) and pts[1] == (2, -1000.0) and math.isnan(pts[2][1])
    assert pts[3] == (4, None) and pts[4] == (None, 1.0)


def test_text_round_trips(spark, tmp_path):
    rows = [(1, 2, 3), (-4, 0, 65535), (7, None, 9)]
    df = spark.createDataFrame(rows, SCHEMA)
    path = str(tmp_path / "csv")
    write_delimited(df, ["a", "b", "c"], path)
    back = sorted((tuple(r) for r in delimited.read_text(spark, path, SCHEMA).collect()), key=repr)
    assert back == sorted(rows, key=repr)
    kv = str(tmp_path / "kv")
    write_key_value(df.where("b IS NOT NULL"), df["a"], df["c"], kv)
    got = sorted(tuple(r) for r in read_key_value(spark, kv, "bigint", "bigint").collect())
    assert got == [(-4, 65535), (1, 3)]
    with pytest.raises(Exception):
        write_delimited(df, ["a"], path)
