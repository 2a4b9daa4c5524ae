"""Hand-worked graph cases for the three vertex policies, and loop properties."""

from __future__ import annotations

import glob
from collections import deque

import pytest

from tessera.operators import graph as g
from tessera.plans import graphs
from tessera.sources.snapshot import snapshot_state
from tests.tables import adjacency_rows, write_tables

# Expected {label: size} after five rounds: (lines, adopt, declared, endpoints).
CASES = {
    "round cap": (["0,1", "1,0,2", "2,1,3", "3,2,4", "4,3,5", "5,4,6", "6,5,7", "7,6"],
                  {0: 6, 1: 1, 2: 1}, {0: 6, 1: 1, 2: 1}, {0: 6, 1: 1, 2: 1}),
    "direction": (["5,1", "1"], {1: 1, 5: 1}, {1: 1, 5: 1}, {1: 1, 5: 1}),
    "neighbour without line": (["5,1"], {5: 2}, {5: 1}, {1: 1, 5: 1}),
    "isolated vertex": (["1,2", "2,1", "9"], {1: 2, 9: 1}, {1: 2, 9: 1}, {1: 2}),
    "repeated line": (["1,2", "1,2", "2,1"], {1: 2}, {1: 3}, {1: 2}),
}


def _sizes(df) -> dict[int, int]:
    return {r["label"]: r["size"] for r in df.collect()}


@pytest.mark.parametrize("case", sorted(CASES))
def test_policies(spark, tmp_path, case):
    lines, adopt, declared, endpoints = CASES[case]
    d = write_tables(spark, str(tmp_path), adjacency_lines=adjacency_rows(lines))
    assert _sizes(graphs.graph_sizes_adopt_job(spark, d, out_dir=str(tmp_path / "out"))) == adopt
    assert _sizes(graphs.graph_sizes_declared_job(spark, d)) == declared
    assert _sizes(graphs.graph_sizes_endpoints_job(spark, d)) == endpoints


def test_sizes_text_in_label_order(spark, tmp_path):
    d = write_tables(spark, str(tmp_path), adjacency_lines=adjacency_rows(["1,2", "2,1", "9", "30,31"]))
    out = str(tmp_path / "sizes")
    graphs.graph_sizes_adopt_job(spark, d, out_dir=out)
    assert _written(out) == ["1\t2", "9\t1", "30\t2"]


def _written(folder: str) -> list[str]:
    """Lines of the text files in ``folder``, in the order of their names."""
    return [line for part in sorted(glob.glob(f"{folder}/part-*")) for line in open(part).read().splitlines()]


def test_split_sources_give_the_same_labels(spark, tmp_path):
    # A star whose centre lists every other vertex, plus a chain: with a
    # tiny hot threshold the centre's arcs are split into many pieces.
    lines = ["100," + ",".join(str(i) for i in range(101, 160))] + [f"{i},{i + 1}" for i in range(1, 12)]
    d = write_tables(spark, str(tmp_path), adjacency_lines=adjacency_rows(lines))
    adj = graphs.parsed(spark, d)
    for policy in (g.ADOPT, g.DECLARED, g.ENDPOINTS):
        plain = sorted(g.spread_labels(adj, policy, 5).collect())
        split = sorted(g.spread_labels(adj, policy, 5, hot_degree=2).collect())
        assert plain == split


def test_labels_never_rise_between_rounds(spark, data_root):
    snaps = graphs.snapshot_round_state(spark, f"{data_root}/sf0.001")
    by_round = {}
    for r in snaps.collect():
        by_round.setdefault(r["round"], {})[r["id"]] = r["label"]
    for rnd in range(2, 6):
        for vid, label in by_round[rnd - 1].items():
            assert by_round[rnd][vid] <= label


def test_resume_after_stop_matches_unbroken_run(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    adj = graphs.parsed(spark, d)
    whole = sorted(g.spread_labels(adj, g.ADOPT, 5).collect())
    state = str(tmp_path / "state")
    for stop in (0, 2, 4):
        g.spread_labels(adj, g.ADOPT, 5, state_dir=f"{state}-{stop}", stop_after=stop)
        resumed = sorted(g.spread_labels(adj, g.ADOPT, 5, state_dir=f"{state}-{stop}").collect())
        assert resumed == whole


def test_resume_starts_from_the_saved_labels(spark, tmp_path):
    # The saved second round has a label that no run from the start could give.
    d = write_tables(spark, str(tmp_path / "t"), adjacency_lines=adjacency_rows(["1,2", "2,3", "3,4"]))
    state, out = str(tmp_path / "state"), str(tmp_path / "out")
    snapshot_state(spark.createDataFrame([(1, -7, True), (2, 1, False), (3, 1, False)], g.STATE_SCHEMA), state, 2)
    assert _sizes(graphs.resume_sizes_job(spark, d, state, out_dir=out)) == {-7: 4}
    assert _written(out) == ["-7\t4"]


def test_components_job_writes_sizes_and_quarantine(spark, tmp_path):
    d = write_tables(spark, str(tmp_path / "t"), adjacency_lines=adjacency_rows(["3,2", "9", "x,1", "10,11,12"]))
    out = str(tmp_path / "out")
    graphs.graph_components_converged_job(spark, d, out)
    assert _written(out) == ["2\t2", "9\t1", "10\t3"]
    assert [tuple(r) for r in spark.read.parquet(out + "-quarantine").collect()] == [("g.txt", 3, "x,1")]
    with pytest.raises(FileExistsError):
        graphs.graph_components_converged_job(spark, d, out)


def test_hop_distances_match_a_breadth_first_search(spark, tmp_path):
    # A hub, a long chain, a cycle, a one-way arc into the source, and vertices out of reach.
    lines = (["5," + ",".join(map(str, range(100, 140))), "5,200", "7,5", "300,301", "400", "139,5,139"]
             + [f"{i},{i + 1}" for i in range(200, 212)] + ["212,200"])
    d = write_tables(spark, str(tmp_path), adjacency_lines=adjacency_rows(lines))
    out: dict[int, set[int]] = {}
    for head, *tail in (map(int, line.split(",")) for line in lines):
        out.setdefault(head, set()).update(tail)
    vertices = set(out).union(*out.values())
    hops, queue = {5: 0}, deque([5])
    while queue:
        u = queue.popleft()
        for v in out.get(u, set()) - set(hops):
            hops[v] = hops[u] + 1
            queue.append(v)
    assert {r["id"]: r["hops"] for r in graphs.graph_hop_distances(spark, d).collect()} == {v: hops.get(v) for v in vertices}
    from_chain = {r["id"]: r["hops"] for r in graphs.graph_hop_distances(spark, d, source=211).collect()}
    assert (from_chain[211], from_chain[200], from_chain[210], from_chain[5]) == (0, 2, 12, None)


def test_few_changed_vertices_move_alone(spark, monkeypatch):
    # A chain that takes many rounds, with a branch that joins it late and vertices out of reach.
    arcs = [(i, i + 1) for i in range(1, 21)] + [(3, 100), (100, 101), (101, 16)]
    hops = {i: i - 1 if i < 16 else i - 11 for i in range(1, 22)} | {100: 3, 101: 4} | dict.fromkeys(range(200, 260))
    alone, few = [], g._round_of_few
    monkeypatch.setattr(g, "MANY_VERTICES", 1)
    monkeypatch.setattr(g, "_round_of_few", lambda *a: alone.append(1) or few(*a))
    vertices = spark.createDataFrame([(v,) for v in hops], "id BIGINT")
    assert dict(map(tuple, g.hop_distances(vertices, spark.createDataFrame(arcs, "src BIGINT, dst BIGINT"), 1).collect())) == hops
    assert alone


def test_page_ranks_of_a_hub_take_no_more_rounds(spark, monkeypatch):
    rounds, step, n = [], g._next_scores, 50_000
    monkeypatch.setattr(g, "_next_scores", lambda *a: rounds.append(1) or step(*a))
    arcs = spark.range(2, n).selectExpr("id AS src", "1L AS dst").union(spark.createDataFrame([(1, 2)], "src BIGINT, dst BIGINT"))
    ranks = dict(map(tuple, g.page_ranks(spark.range(1, n), arcs).where("id < 4").collect()))
    # Scores: 1 for all but the hub and vertex 2, which hand 0.85 of theirs to each other.
    hub = (1 + 0.85 * (n - 3) + 0.85) / (1 - 0.85 ** 2)
    total = hub + (1 + 0.85 * hub) + n - 3
    assert ranks == pytest.approx({1: hub / total, 2: (1 + 0.85 * hub) / total, 3: 1 / total}, rel=0.01)
    assert len(rounds) < 50


def test_page_ranks_are_within_one_percent(spark, tmp_path):
    # Vertex 4 has no neighbours, 5 links to itself, and one arc is repeated.
    lines = ["1,2,3", "1,2", "2,3", "3,1,4", "5,5,1", "6,1", "7,1", "8"]
    d = write_tables(spark, str(tmp_path), adjacency_lines=adjacency_rows(lines))
    out = {1: {2, 3}, 2: {3}, 3: {1, 4}, 4: set(), 5: {5, 1}, 6: {1}, 7: {1}, 8: set()}
    rank = dict.fromkeys(out, 1 / 8)
    for _ in range(300):
        idle = sum(rank[u] for u in out if not out[u])
        rank = {v: 0.15 / 8 + 0.85 * (sum(rank[u] / len(out[u]) for u in out if v in out[u]) + idle / 8) for v in out}
    got = {r["id"]: r["rank"] for r in graphs.graph_page_ranks(spark, d).collect()}
    assert got == pytest.approx(rank, rel=0.01)
    assert sum(got.values()) == pytest.approx(1)


def test_vertex_program_with_split_hubs_gives_the_same_values(spark, tmp_path):
    lines = ["50," + ",".join(map(str, range(51, 90)))] + [f"{i},50,3" for i in range(60, 90)] + ["3,2", "2,60"]
    d = write_tables(spark, str(tmp_path), adjacency_lines=adjacency_rows(lines))
    arcs = g.adjacency_to_edges(graphs.parsed(spark, d))
    vertices = g.graph_from_edges(arcs).toDF("id", "value")
    runs = [sorted(g.pregel(vertices, arcs, g.min_id_or_label_rule, max_rounds=5, hot_degree=h).collect()) for h in (None, 3)]
    assert runs[0] == runs[1]


def test_graph_jobs_on_an_empty_table(spark, tmp_path):
    d = write_tables(spark, str(tmp_path), adjacency_lines=[])
    for query in (graphs.graph_hop_distances, graphs.graph_page_ranks, graphs.graph_five_round_check,
                  graphs.graph_components_converged_job):
        assert query(spark, d).count() == 0


def test_pregel_with_id_or_label_rule_equals_endpoint_policy(spark, data_root):
    d = f"{data_root}/sf0.001"
    assert sorted(graphs.pregel_min_label(spark, d).collect()) == sorted(
        graphs.graph_labels_endpoints(spark, d).collect())


def test_components_match_union_find(spark, tmp_path):
    # Two long chains (far more than five hops), a cycle, a self loop and an
    # isolated vertex.
    lines = [f"{i},{i + 1}" for i in range(1, 40)] + [f"{i + 1},{i}" for i in range(200, 260)]
    lines += ["500,501", "501,502", "502,500", "700,700", "900"]
    d = write_tables(spark, str(tmp_path), adjacency_lines=adjacency_rows(lines))
    got = {r["id"]: r["label"] for r in graphs.graph_components_converged(spark, d).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for ln in lines:
        nums = [int(x) for x in ln.split(",")]
        find(nums[0])
        for n in nums[1:]:
            a, b = find(nums[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    want = {v: find(v) for v in list(parent)}
    assert got == want


def test_largest_components_ranked(spark, tmp_path):
    lines = ["1,2", "2,3", "10,11", "20"]
    d = write_tables(spark, str(tmp_path), adjacency_lines=adjacency_rows(lines))
    rows = [tuple(r) for r in graphs.graph_largest_components(spark, d).orderBy("rank").collect()]
    assert rows == [(1, 1, 3), (2, 10, 2), (3, 20, 1)]


def test_malformed_adjacency_lines(spark, tmp_path):
    # Made-up lines covering each way a line can be malformed.
    lines = ["1,2,", "3, 4 ,5\r", "6,n/a", "", None, ",,", "7,8,,", "9,+10,-11", "12,1.5",
             "13,99999999999999999999", "14\n,15", "16, ,17"]
    d = write_tables(spark, str(tmp_path), adjacency_lines=adjacency_rows(lines))
    parsed = sorted((r["id"], tuple(r["neighbors"])) for r in graphs.scan_adjacency(spark, d).collect())
    assert parsed == [(1, (2,)), (3, (4, 5)), (7, (8,)), (9, (10, -11))]
    bad = sorted(r["line_no"] for r in graphs.graph_quarantine(spark, d).collect())
    assert bad == [3, 4, 5, 6, 9, 10, 11, 12]


def test_endpoint_sizes_printed_in_label_order(spark, tmp_path):
    import io
    lines = ["40,41", "2,3", "15,16", "7,8", "30,31,32"]
    d = write_tables(spark, str(tmp_path), adjacency_lines=adjacency_rows(lines))
    buf = io.StringIO()
    graphs.graph_sizes_endpoints_job(spark, d, stream=buf)
    printed = buf.getvalue().split("\n")[:-1]
    assert printed == ["2 2", "7 2", "15 2", "30 3", "40 2"]


def test_sizes_job_attempts_supersede_without_deleting(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    state = str(tmp_path / "state")
    first = sorted(map(tuple, graphs.graph_sizes_adopt_job(spark, d, state_dir=state).collect()))
    again = sorted(map(tuple, graphs.resume_sizes_job(spark, d, state_dir=state).collect()))
    assert first == again
    assert graphs.latest_sizes(spark, state).endswith("attempt=2")
    assert (tmp_path / "state" / "sizes" / "attempt=1").is_dir()


def test_resume_skips_a_half_written_round(spark, data_root, tmp_path):
    import os
    d = f"{data_root}/sf0.001"
    adj = graphs.parsed(spark, d)
    whole = sorted(g.spread_labels(adj, g.ADOPT, 5).collect())
    state = str(tmp_path / "state")
    g.spread_labels(adj, g.ADOPT, 5, state_dir=state, stop_after=2)
    # A stop while round 3 was being written leaves a folder without _SUCCESS.
    os.makedirs(os.path.join(state, "round=3"))
    open(os.path.join(state, "round=3", "part-00000.parquet"), "wb").close()
    assert sorted(g.spread_labels(adj, g.ADOPT, 5, state_dir=state).collect()) == whole


def test_components_with_hubs_of_small_and_large_id(spark, tmp_path):
    # Vertex 1 and vertex 9000 are each listed by many others; a long chain stands apart.
    lines = ([f"{i},1" for i in range(2, 80)] + [f"{i},9000" for i in range(5000, 5080)]
             + [f"{i},{i + 1}" for i in range(100, 130)] + ["1,500"])
    d = write_tables(spark, str(tmp_path), adjacency_lines=adjacency_rows(lines))
    adj = graphs.parsed(spark, d)
    arcs = g.adjacency_to_edges(adj)
    verts = g.distinct_heads(adj).unionByName(arcs.selectExpr("dst AS id"))
    got = {r["id"]: r["label"] for r in g.connected_components(verts, arcs).collect()}
    want = {i: 1 for i in [*range(1, 80), 500]} | {i: 5000 for i in [*range(5000, 5080), 9000]}
    assert got == want | {i: 100 for i in range(100, 131)}
