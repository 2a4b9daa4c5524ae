"""Strong components, triangles, cores, spanning forests and communities on made-up graphs, by plain algorithms."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.operators import graph as g
from tessera.operators import structure


def graph(seed: int) -> tuple[set[int], list[tuple[int, int]]]:
    """A dense part, one-way cycles of different lengths that arcs join, a long chain, a star, loops and repeats."""
    rng = random.Random(seed)
    arcs = [(rng.randrange(20), rng.randrange(20)) for _ in range(60)]
    for first, length in ((100, 3), (110, 9), (130, 2)):
        arcs += [(first + i, first + (i + 1) % length) for i in range(length)]
    arcs += [(102, 110), (115, 130), (131, 5), (5, 200), (300, 301), (301, 302), (302, 100)]
    arcs += [(200 + i, 201 + i) for i in range(15)] + [(400, 401 + i) for i in range(30)] + [(401, 402), (402, 400)]
    arcs += [(7, 7)] + arcs[:10]
    return {v for a in arcs for v in a} | {999}, arcs


def frames(spark, vertices, arcs):
    return (spark.createDataFrame([(v,) for v in sorted(vertices)], "id BIGINT").repartition(3),
            spark.createDataFrame(arcs, "src BIGINT, dst BIGINT").repartition(3))


def neighbours(arcs):
    out = defaultdict(set)
    for a, b in arcs:
        if a != b:
            out[a].add(b)
            out[b].add(a)
    return out


def reach(arcs, start):
    out, todo = {start}, [start]
    while todo:
        v = todo.pop()
        for a, b in arcs:
            if a == v and b not in out:
                out.add(b)
                todo.append(b)
    return out


def test_strong_components(spark):
    vertices, arcs = graph(1)
    to = {v: reach(arcs, v) for v in vertices}
    want = {v: min(w for w in to[v] if v in to[w]) for v in vertices}
    assert dict(map(tuple, structure.strong_components(*frames(spark, vertices, arcs)).collect())) == want


def test_triangle_counts(spark):
    vertices, arcs = graph(2)
    near = neighbours(arcs)
    want = {v: sum(b in near[a] for a, b in itertools.combinations(near[v], 2)) for v in vertices}
    assert any(want.values())
    assert dict(map(tuple, structure.triangle_counts(*frames(spark, vertices, arcs)).collect())) == want


@pytest.mark.parametrize("many", [None, 1])
def test_core_numbers(spark, monkeypatch, many):
    if many:  # from the second job on, only vertices whose neighbours' values fell are looked at
        monkeypatch.setattr(structure, "MANY_VERTICES", many)
        monkeypatch.setattr(structure, "FEW", 1)
    vertices, arcs = graph(3)
    near, want = neighbours(arcs), {}
    left, k = set(vertices), 0
    while left:  # peel the vertices off by their number of links
        low = [v for v in left if len(near[v] & left) <= k]
        want |= {v: k for v in low}
        left -= set(low)
        k += not low
    assert dict(map(tuple, structure.core_numbers(*frames(spark, vertices, arcs)).collect())) == want


@pytest.mark.parametrize("hot_degree", [None, 3])
def test_rounds_read_arcs_in_place(spark, hot_degree):
    arcs = [(i, (i + k) % 40) for i in range(40) for k in range(1, 3 + 3 * (i == 0))]
    prepared = g.prepare_arcs(frames(spark, [1], arcs)[1], hot_degree or 10, partitions=4)
    try:
        assert (prepared.hot is None) == (hot_degree is None)
        got = g.values_at_targets(spark.range(40).select("id", F.col("id").alias("value")), prepared)
        assert "Bucketed: true" in got._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, got.collect())) == sorted((b, a) for a, b in arcs)
    finally:
        prepared.release()


def test_spanning_forest(spark):
    _, arcs = graph(4)
    weights = Counter((min(a), max(a)) for a in arcs if a[0] != a[1])
    tree, want = {}, []

    def root(v):
        while tree.get(v, v) != v:
            v = tree[v]
        return v

    for w, low, high in sorted((w, *e) for e, w in weights.items()):
        if root(low) != root(high):
            tree[root(low)] = root(high)
            want.append((low, high, w))
    assert sorted(map(tuple, structure.spanning_forest(frames(spark, [1], arcs)[1]).collect())) == sorted(want)


def test_communities_find_planted_groups(spark):
    rng = random.Random(6)
    arcs = [(8 * k + i, 8 * k + j) for k in range(6) for i, j in itertools.combinations(range(8), 2) if rng.random() < 0.9]
    arcs += [(8 * k, (8 * k + 8) % 48) for k in range(6)]
    vertices, links = frames(spark, {*range(48), 999}, arcs)
    found = structure.communities(vertices, links)
    got = dict(map(tuple, found.collect()))
    planted = spark.createDataFrame([(v, v // 8 * 8) for v in range(48)], "id BIGINT, label BIGINT")
    assert got[999] == 999 and all(got[label] == label for label in got.values())
    assert structure.modularity(found, links) >= 0.95 * structure.modularity(planted, links) > 0.5


@pytest.mark.parametrize("arcs", [[], [(3, 3)]])
def test_graphs_without_links(spark, arcs):
    vertices, empty = frames(spark, {3, 4}, arcs) if arcs else (frames(spark, {3, 4}, [(1, 1)])[0], spark.createDataFrame([], "src BIGINT, dst BIGINT"))
    assert sorted(map(tuple, structure.strong_components(vertices, empty).collect())) == [(3, 3), (4, 4)]
    assert sorted(map(tuple, structure.core_numbers(vertices, empty).collect())) == [(3, 0), (4, 0)]
    assert sorted(map(tuple, structure.triangle_counts(vertices, empty).collect())) == [(3, 0), (4, 0)]
    assert sorted(map(tuple, structure.communities(vertices, empty).collect())) == [(3, 3), (4, 4)]
    assert structure.spanning_forest(empty).count() == 0 and structure.modularity(g.initial_labels(vertices), empty) == 0
