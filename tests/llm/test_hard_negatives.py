import math

import numpy as np

from tessera.llm import hard_negatives

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, score STRING, matches INT"


def plain(rows, anchors, positives=5, negatives=10):
    """The same by comparing all pairs one after the other."""
    rows = [(i, [math.floor(256 * x) for x in v], c) for i, v, c in rows]
    out = []
    for a, v, c in (r for r in rows if r[0] in anchors):
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, d) for i, w, d in rows if i != a)
        for p, pid, _ in [s for s in scored if s[2] == c][:positives]:
            fits = [s for s in scored if s[2] != c and 30 * -p <= 100 * -s[0] <= 90 * -p]
            out += [(a, pid, k + 1, i, -p, -s) for k, (s, i, _) in enumerate(fits[:negatives])]
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame([(i, v, c, "x", 1) for i, v, c in rows], SCHEMA)


def vectors(seed, n, labels, width=6):
    rng = np.random.default_rng(seed)
    return [(i, [float(np.float32(x)) for x in rng.standard_normal(width)], int(rng.integers(labels))) for i in range(n)]


def test_equals_comparing_all_pairs_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 70)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 9)
    monkeypatch.setattr(hard_negatives, "TILE", 150)
    rows = vectors(1, 400, 4)
    df = table(spark, rows)
    got = hard_negatives.mine(df, df.where("vec_id % 20 = 0"))
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == plain(rows, set(range(0, 400, 20)))


def test_ties_zero_scores_and_hot_copies(spark):
    # Few different vectors: most scores are equal, many are zero.
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.integers(0, 2, 3)], i % 3) for i in range(150)]
    rows += [(150 + i, [1.0, 1.0, 0.0], 1) for i in range(80)]
    df = table(spark, rows)
    got = hard_negatives.mine(df, df.where("vec_id % 10 = 0"))
    assert sorted(map(tuple, got.collect())) == plain(rows, set(range(0, 230, 10)))


def test_large_components_stay_exact():
    rng = np.random.default_rng(5)
    a, b = (rng.integers(-2**26, 2**26, (4, 64)) for _ in range(2))
    want = [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]
    assert hard_negatives.inner_products(a, b).tolist() == want


def test_odd_rows_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    good = [(1, [1.0, 0.0], 0), (2, [2.0, 0.0], 0), (3, [1.0, 5.0], 1)]
    odd = [(4, None, 0), (5, [nan, 1.0], 1), (6, [None, 1.0], 1), (7, [inf, 1.0], 1), (8, [1.0, 0.0], None), (9, [], 1),
           (None, [1.0, 0.0], 1), (10, [1.0, 0.0, 0.0], 1), (3, [1.0, 5.0], 1), (11, [1e9, 0.0], 1)]
    df = table(spark, good + odd)
    want = plain(good, {1, 2, 3})
    assert want and sorted(map(tuple, hard_negatives.mine(df, df).collect())) == want
    assert hard_negatives.mine(df.limit(0), df.limit(0)).count() == 0
    assert hard_negatives.mine(df, df.limit(0)).count() == 0
