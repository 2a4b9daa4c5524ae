import math

import numpy as np

from tessera.llm import vector_forest


def plain(rows, k):
    """Cosine and id of the nearest for each vector, by comparing all."""
    out = {}
    for q, a in rows:
        near = [(-np.dot(a, b) / math.sqrt(np.dot(a, a) * np.dot(b, b)), i) for i, b in rows if i != q]
        out[q] = sorted(near)[:k]
    return out


def test_recall_over_several_shards(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v) for i, v in enumerate(rng.standard_normal((900, 32)))]
    rows += [(900 + i, rows[3][1]) for i in range(40)]  # copies
    df = spark.createDataFrame([(i, v.tolist()) for i, v in rows], "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    got = vector_forest.nearest_neighbours(df, df.where("vec_id % 10 = 0 OR vec_id = 3"), shard_rows=300).collect()
    want = plain(rows, 5)
    found = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert all(len(x) == 5 for x in found.values()) and len(found) == 95
    hits = sum(len({i for i, _ in x} & {i for _, i in want[q]}) for q, x in found.items())
    assert hits >= 0.9 * 5 * len(found)
    assert [i for i, _ in found[3]] == [900, 901, 902, 903, 904]  # equal scores: smaller ids first


def test_odd_vectors_take_no_part(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [None, 1.0]), (6, [float("nan"), 1.0]),
            (7, [float("inf"), 1.0]), (8, [1.0, 2.0, 3.0]), (None, [1.0, 0.5]), (2, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    got = sorted(map(tuple, vector_forest.nearest_neighbours(df, df).collect()))
    assert [(q, r, v) for q, r, v, _ in got] == [(1, 1, 2), (2, 1, 1)] and math.isclose(got[0][3], math.sqrt(0.5))
    assert vector_forest.nearest_neighbours(df.limit(0), df.limit(0)).count() == 0
