"""Joins over time and delivery sessions, against comparing every row with every other."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tessera.operators.temporal import as_of_join, merge_sessions, overlapping_pairs, session_parts
from tessera.plans.deliveries import pixel_calibration_in_force
from tessera.streaming import sessions
from tessera.streaming.histogram import PIXEL_LINES_SCHEMA
from tests.tables import T0, write_tables


def at(seconds: int | None) -> dt.datetime | None:
    return None if seconds is None else T0 + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("by", [(), ("k",)])
def test_as_of_join_carries_matches_over_ranges(spark, by):
    rng = random.Random(5)
    # Most rows have key "hot"; some keys and times are missing; times repeat.
    key = lambda: rng.choice(["hot"] * 6 + ["a", "b", None])
    left = [(n, key(), at(rng.choice([None, *range(0, 4000, 7)]))) for n in range(900)] + [(1, "hot", at(500))] * 3
    right = [(rng.randint(0, 9), rng.choice([None, "x", "y"]), key(), at(rng.choice([None, *range(300, 3900, 90)]))) for _ in range(60)]
    ld = spark.createDataFrame(left, "n INT, k STRING, seen TIMESTAMP")
    rd = spark.createDataFrame(right, "v INT, w STRING, k STRING, made TIMESTAMP")
    got = as_of_join(ld, rd, "seen", "made", ["v", "w"], by)
    assert got.columns == ["n", "k", "seen", "match"]

    def best(k, t):
        fits = [(m, v, w is not None, w or "") for v, w, rk, m in right
                if t and m and m <= t and (not by or (k is not None and rk == k))]
        if fits:
            _, v, there, w = max(fits)
            return v, w if there else None

    want = [(n, k, t, best(k, t)) for n, k, t in left]
    assert sorted(((*r[:3], r[3] and tuple(r[3])) for r in got.collect()), key=repr) == sorted(want, key=repr)


def test_no_calibration_gives_nulls(spark, tmp_path):
    d = write_tables(spark, str(tmp_path), pixel_lines=[("f", 1, "1,2,3", T0, T0), ("f", 1, "1,2,3", T0, T0)])
    assert [tuple(r)[4:] for r in pixel_calibration_in_force(spark, d).collect()] == [(None, None, None)] * 2
    with_one = pixel_calibration_in_force(spark, d, "f")
    assert with_one.count() == 0


def test_overlaps_with_one_very_long_period(spark):
    rng = random.Random(3)
    periods = [("all", 0, 10**7), ("none", None, None)]
    for n in range(120):
        start = rng.randrange(0, 10**6)
        periods.append((f"p{n}", start, start + rng.choice([0, 0, 10, 1000, 50_000])))
    periods += [("q1", 77, 77), ("q2", 77, 77)]
    df = spark.createDataFrame([(n, at(s), at(e)) for n, s, e in periods], "name STRING, s TIMESTAMP, e TIMESTAMP")
    known = [p for p in periods if p[1] is not None]
    want = [(a, b, at(max(s, t)), at(min(e, f))) for a, s, e in known for b, t, f in known if a < b and s <= f and t <= e]
    got = [tuple(r) for r in overlapping_pairs(df, "name", "s", "e").collect()]
    assert sorted(got) == sorted(want)
    assert overlapping_pairs(df.limit(0), "name", "s", "e").count() == 0


def test_sessions_from_parts_equal_sessions_of_all_rows(spark):
    rng = random.Random(8)
    rows = [(rng.choice("aab"), rng.randrange(0, 4000)) for _ in range(150)] + [("c", 5)]
    want = {}
    for f, t in sorted(rows):
        known = want.setdefault(f, [])
        if known and t - known[-1][1] <= 20:
            known[-1] = (known[-1][0], t, known[-1][2] + 1)
        else:
            known.append((t, t, 1))
    df = spark.createDataFrame([(f, at(t)) for f, t in rows], "f STRING, t TIMESTAMP")
    halves = [session_parts(df.where(c), "f", "t", 20) for c in ("second(t) % 2 = 0", "second(t) % 2 = 1")]
    got = merge_sessions(halves[0].unionByName(halves[1]), "f", 20).collect()
    assert sorted(map(tuple, got)) == sorted((f, at(a), at(b), n) for f, x in want.items() for a, b, n in x)


def test_late_rows_and_a_restart(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")

    def land(*minutes):
        rows = [("f", m, "1,2,3", None, at(60 * m)) for m in minutes]
        spark.createDataFrame(rows, PIXEL_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    def run():
        found = sessions.run_session_stream(spark, landing, out, files_per_batch=1, merge_every=2).collect()
        return sorted(((r["started"] - T0).seconds // 60, (r["ended"] - T0).seconds // 60, r["rows"]) for r in found)

    land(0, 10)
    land(100)
    assert run() == [(0, 10, 2), (100, 100, 1)]
    assert run() == [(0, 10, 2), (100, 100, 1)]  # nothing new
    land(40, 40)
    land(70)  # late: joins both sessions
    assert run() == [(0, 100, 6)]
    land(131)
    assert run() == [(0, 100, 6), (131, 131, 1)]
