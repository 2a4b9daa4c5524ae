"""Queries whose output is an estimate, checked against exact brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tessera.plans import pixels
from tessera.sources import pixels as px
from tessera.sources.tables import pixel_lines


def _valid(spark, d):
    return px.valid_pixels(pixel_lines(spark, d), keep=("file_name",))


def test_quantiles_meet_the_rank_bound(spark, data_root):
    d = f"{data_root}/sf0.01"
    values = {1: [], 2: [], 3: []}
    for r in _valid(spark, d).collect():
        values[1].append(r["red"]); values[2].append(r["green"]); values[3].append(r["blue"])
    for row in pixels.approx_intensity_quantiles(spark, d).collect():
        v = np.array(values[row["channel"]])
        n = len(v)
        for q, x in ((0.5, row["p50"]), (0.9, row["p90"])):
            assert (v <= x).sum() >= (q - 0.01) * n
            assert (v < x).sum() <= (q + 0.01) * n


def test_distinct_colours_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    exact = {r["file_name"]: r["n"] for r in _valid(spark, d).groupBy("file_name")
             .agg(F.count_distinct("red", "green", "blue").alias("n")).collect()}
    got = {r["file_name"]: r["colors"] for r in pixels.approx_distinct_colors_per_file(spark, d).collect()}
    assert set(got) == set(exact)
    for f, n in exact.items():
        assert abs(got[f] - n) <= max(1, round(0.05 * n)), f


def test_full_sample_is_the_exact_histogram(spark, data_root):
    d = f"{data_root}/sf0.001"
    full = sorted((r["channel"], r["intensity"], r["estimate"])
                  for r in pixels.sampled_histogram(spark, d, fraction=1.0).collect())
    assert full == sorted(tuple(r) for r in pixels.channel_histogram_of(spark, d).collect())


def test_sample_estimates_large_bins(spark, data_root):
    d = f"{data_root}/sf0.1"
    exact = {(r["channel"], r["intensity"]): r["count"] for r in pixels.channel_histogram_of(spark, d).collect()}
    est = {(r["channel"], r["intensity"]): r["estimate"]
           for r in pixels.sampled_histogram(spark, d, fraction=0.2, seed=1).collect()}
    big = [k for k, n in exact.items() if n >= 20000]
    assert big
    for k in big:
        assert abs(est[k] - exact[k]) <= 0.05 * exact[k]
