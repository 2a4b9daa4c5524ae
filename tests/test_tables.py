"""Recreating, creating and loading catalog tables more than once."""

from __future__ import annotations

import os
from tessera.plans import graphs
from tests.tables import adjacency_rows, write_tables


def test_half_written_quarantine_is_completed(spark, tmp_path):
    d = write_tables(spark, str(tmp_path / "in"), adjacency_lines=adjacency_rows(["1,2", "bad,x", "2,1", "bad,x"]))
    quarantine = tmp_path / "state-quarantine"
    os.makedirs(quarantine / "_temporary" / "0")
    graphs.graph_sizes_adopt_job(spark, d, state_dir=str(tmp_path / "state"))
    found = spark.read.parquet(str(quarantine))
    assert [r["line"] for r in found.collect()] == ["bad,x", "bad,x"]
