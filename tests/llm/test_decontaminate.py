import random
import re

from tessera.llm import decontaminate
from tests.llm.brute import sentence, table


def test_tiles_are_the_longest_matches_first():
    item, text = list("abcdefghijkl"), list("ghijklxxabcdefyyabcd")
    ids = {c: i + 1 for i, c in enumerate("abcdefghijklxy")}
    found = decontaminate.tiles([ids[c] for c in item], [ids[c] for c in text], 3)
    assert sorted(found) == [(0, 8, 6), (6, 0, 6)]
    assert decontaminate.tiles([1, 2, 3], [1, 2, 4], 3) == []


def test_reordered_and_partial_passages(spark):
    rng = random.Random(8)
    items = [sentence(rng, 40) for _ in range(5)] + ["too short", None]
    words = items[0].split()
    turned = " ".join(words[20:] + ["between"] + words[:20])
    texts = [None, "", sentence(rng, 500), "Before " + re.sub("[a-z]", lambda m: m[0].upper(), items[1]).replace(" ", ", ") + " after", turned,
             " ".join(items[2].split()[:20]), items[3] + " " + items[4], "too short"]
    docs = table(spark, texts)
    benchmark = spark.createDataFrame([*enumerate(items), (None, "x " * 9)], "item_id BIGINT, text STRING")
    got = {(r["doc_id"], r["item_id"]): r for r in decontaminate.leaks(docs, benchmark).collect()}
    assert set(got) == {(3, 1), (4, 0), (6, 3), (6, 4)}
    assert got[4, 0]["n_tiles"] == 2 and got[4, 0]["coverage"] == 1
    kept = decontaminate.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 5, 7]
    assert decontaminate.without_leaks(docs, benchmark.limit(0)).count() == len(texts)
