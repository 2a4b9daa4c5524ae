"""Jobs that read folders of text files, run as from the command line."""

from __future__ import annotations

import pytest

from tessera.__main__ import main
from tessera.plans import graphs, matrices, staff


def folder(tmp_path, name, *files):
    (tmp_path / name).mkdir()
    for k, text in enumerate(files):
        (tmp_path / name / f"{k}.txt").write_text(text)
    return str(tmp_path / name)


def lines(path):
    return [line for part in sorted(path.glob("part-*")) for line in part.read_text().splitlines()]


def test_group_sizes(spark, tmp_path):
    graph = folder(tmp_path, "graph", "5,1\n1\n2,x\n", "7, 8,\n\n")
    main(["graphs.sizes_of_text_folder", graph, str(tmp_path / "state"), str(tmp_path / "sizes")])
    assert lines(tmp_path / "sizes") == ["1\t1", "5\t1", "7\t2"]
    assert sorted(r["line"] for r in spark.read.parquet(str(tmp_path / "state-quarantine")).collect()) == ["", "2,x"]
    assert (tmp_path / "state" / "round=5" / "_SUCCESS").exists()
    ends = graphs.sizes_of_text_folder(spark, graph, str(tmp_path / "state2"), str(tmp_path / "sizes2"), "endpoints")
    assert [tuple(r) for r in ends.collect()] == [(1, 1), (5, 1), (7, 2)]
    with pytest.raises(FileExistsError):
        graphs.sizes_of_text_folder(spark, graph, str(tmp_path / "state3"), str(tmp_path / "sizes"))


def test_matrices(spark, tmp_path):
    m, n = folder(tmp_path, "m", "0,1,2\n0,1,0.5\n3,0,NaN\n", "1,1,-1e0,extra\n"), folder(tmp_path, "n", "1,0,4\n1,1,1\n0,x,1\n1,2,\n")
    added = matrices.combine_text_folders(spark, m, n, str(tmp_path / "sum"))
    assert lines(tmp_path / "sum") == ["0,1,6.5", "1,1,0.0", "3,0,NaN"]
    assert sorted(tuple(r)[:2] for r in added.collect()) == [(0, 1), (1, 1), (3, 0)]
    assert sorted(r["line"] for r in spark.read.parquet(str(tmp_path / "sum-quarantine")).collect()) == ["0,x,1", "1,2,"]
    main(["matrices.combine_text_folders", m, n, str(tmp_path / "product"), "multiply"])
    assert lines(tmp_path / "product") == ["0,0,10.0", "0,1,2.5", "1,0,-4.0", "1,1,-1.0"]
    with pytest.raises(FileExistsError):
        matrices.combine_text_folders(spark, m, n, str(tmp_path / "sum"))


def test_averages(spark, tmp_path):
    readings = folder(tmp_path, "xy", "1,2\n1,4\n1,4\n 2 ,NaN\n", "2,1\n3,\n99999999999,1\n")
    got = dict(map(tuple, staff.average_text_folder(spark, readings, str(tmp_path / "out")).collect()))
    assert got[1] == 10 / 3 and got[2] != got[2] and len(got) == 2
    assert spark.read.parquet(str(tmp_path / "out-quarantine")).count() == 2
