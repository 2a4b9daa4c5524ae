import random
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from tessera.llm import simhash
from tests.llm.brute import components, sentence, table


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    base = [sentence(rng, n) for n in (400, 300, 250)]
    texts = [None, "", " \t", "one", "ONE", "one two", " x y z w", "x" * 50_000, *base, *base]
    for text in base:  # near copies: one word changed
        words = text.split()
        for at in rng.sample(range(len(words)), 8):
            texts.append(" ".join([*words[:at], "changed", *words[at + 1:]]))
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r["fingerprint"] & (1 << 64) - 1 for i, r in rows.items()} == prints
    near = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    assert any(0 < (prints[a] ^ prints[b]).bit_count() for a, b in near)
    assert {i: r["component_id"] for i, r in rows.items()} == components(prints, near)


def test_links_find_every_pair_within_two_bits(spark):
    rng = random.Random(1)
    seeds = [rng.getrandbits(64) for _ in range(6)]
    prints = sorted({s ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ x for s in seeds for x in (0, 1, 1 << 63, 3 << 31)
                     for _ in range(6)})
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    got = [tuple(sorted(r)) for r in simhash.links(spark.createDataFrame(signed, "id BIGINT, fp BIGINT")).collect()]
    want = [(a, b) for a, b in combinations(range(len(prints)), 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    assert sorted(got) == want and want


def test_the_index_is_never_broadcast(spark):
    found = simhash.links(spark.range(5000).select("id", F.xxhash64("id").alias("fp")))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_one_of_each_group_stays_with_all_columns(spark):
    docs = table(spark, ["a b c d", "A b c d", "quite another text", None, ""])
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3]
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_one_row_stays_of_equal_and_of_null_ids(spark):
    docs = table(spark, ["a b c d", "quite another text", "a third text of its own"])
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    kept = simhash.keep_one_of_each(docs.where("doc_id < 2").unionByName(docs.where("doc_id = 0")).unionByName(unnamed).unionByName(unnamed))
    assert sorted((r["doc_id"] is None, r["text"]) for r in kept.collect()) == [
        (False, "a b c d"), (False, "quite another text"), (True, "a third text of its own")]


def test_fingerprints_without_ids_link_others(spark, monkeypatch):
    prints = {"a": 0b0, "b": 0b11, "c": 0b1111}  # a and c only meet over b, whose row has no id
    monkeypatch.setattr(simhash, "fingerprint_column", lambda text, words: F.create_map(*(F.lit(x) for kv in prints.items() for x in kv))[text].cast("long"))
    docs = spark.createDataFrame([(7, "a"), (None, "b"), (3, "c")], "doc_id BIGINT, text STRING")
    assert {r["component_id"] for r in simhash.near_duplicates(docs).collect()} == {3}
    assert [r["component_id"] for r in simhash.near_duplicates(docs.where("doc_id IS NULL")).collect()] == [None]
