import numpy as np
import pytest

from tessera.llm import shards


@pytest.mark.parametrize("n", [1, 2, 3, 5, 16, 17, 1000, 4096, 4097])
def test_permutation_is_one_to_one_and_reversible(n):
    numbers = np.arange(n)
    places = shards.permute(numbers, n, seed=3)
    assert sorted(places.tolist()) == numbers.tolist()
    assert shards.permute(places, n, seed=3, inverse=True).tolist() == numbers.tolist()


def test_seeds_give_different_and_mixed_orders():
    n = 10_000
    a, b = (shards.permute(np.arange(n), n, seed) for seed in (1, 2))
    assert np.mean(a == b) < 0.01
    assert abs(np.corrcoef(a, np.arange(n))[0, 1]) < 0.05 and np.mean(np.diff(a) == 1) < 0.01


def test_rows_are_dealt_evenly_and_the_same_way_whatever_the_partitions(spark):
    rows = [(i, f"t{i}", "mine", 5) for i in range(500)]
    df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, shard STRING, place INT")
    placed = [shards.shuffle_into_shards(df.repartition(p), ["doc_id"], 7).collect() for p in (1, 6)]
    assert sorted(placed[0]) == sorted(placed[1])
    assert set(placed[0][0].asDict()) == {"doc_id", "text", "place", "shard", "slot"}
    slots = {}
    for r in placed[0]:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert shards.row_number_at(r["shard"], r["slot"], 500, 7) == r["doc_id"]
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {71, 72}


def test_repeated_rows_nulls_and_empty_tables(spark):
    df = spark.createDataFrame([(None, None)] * 40 + [(1, "a")] * 40 + [(2, None)], "doc_id BIGINT, text STRING")
    got = shards.shuffle_into_shards(df, ["doc_id", "text"], 4).collect()
    assert len(got) == 81 and len({(r["shard"], r["slot"]) for r in got}) == 81
    assert {r["shard"] for r in got if r["doc_id"] is None} == {0, 1, 2, 3}
    assert shards.shuffle_into_shards(df.limit(0), ["doc_id"]).count() == 0


def test_shards_are_written_in_order_of_their_slots(spark, tmp_path):
    df = spark.range(300).withColumnRenamed("id", "doc_id")
    placed = shards.shuffle_into_shards(df, ["doc_id"], 3)
    shards.write_shards(placed, str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(map(tuple, back.select("doc_id", "shard", "slot").collect())) == sorted(map(tuple, placed.collect()))
    for k in range(3):
        files = sorted((tmp_path / "out" / f"shard={k}").glob("*.parquet"))
        slots = [r["slot"] for f in files for r in spark.read.parquet(str(f)).coalesce(1).collect()]
        assert slots == list(range(100))
