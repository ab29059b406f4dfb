from collections import Counter

from reelstats.llm import sharding
from tests.llm.tables import ODD_TEXTS, documents


def test_slots_are_gapless_and_growth_moves_rows_into_the_new_shard_only(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BIN_ROWS", 100)
    df = spark.range(9000).selectExpr("id * 7 AS doc_id", "'x' AS shard", "id AS other")
    rows = sharding.assign_shards(df).collect()
    assert len(rows) == 9000
    for s in range(8):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert all(abs(n - 1125) < 150 for n in Counter(r.shard for r in rows).values())
    moved = [r for r in rows if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {8} and abs(len(moved) - 1000) < 150


def test_shards_equal_a_plain_walk(spark):
    """Draw each key's jumps one after the other until one passes the last shard."""
    rows = spark.range(300).selectExpr("id", "explode(sequence(0L, 40L)) AS b").selectExpr("id", "b", "xxhash64(id, b) AS h").collect()
    draws = {(r.id, r.b): (((r.h % 2 ** 64) >> 11) + 1) / 2 ** 53 for r in rows}

    def walk(key, shards):
        here, there = 0, 0
        while there < shards:
            here, there = there, int((there + 1) / draws[key, there])
        return here
    for shards in (1, 2, 8, 41):
        found = spark.range(300).select("id", sharding.jump_shard(sharding.F.col("id"), shards).alias("shard")).collect()
        assert {r.id: r.shard for r in found} == {k: walk(k, shards) for k in range(300)}


def test_long_walks_end_below_the_number_of_shards(spark):
    found = spark.range(2000).select(sharding.jump_shard(sharding.F.col("id"), 1000).alias("a"),
                                     sharding.jump_shard(sharding.F.col("id"), 1001).alias("b"),
                                     sharding.jump_shard(sharding.F.col("id"), 1).alias("c")).collect()
    assert all(0 <= r.a < 1000 and r.b in (r.a, 1000) and r.c == 0 for r in found)
    assert len({r.a for r in found}) > 800


def test_odd_tables(spark):
    assert sharding.assign_shards(documents(spark, [])).count() == 0
    rows = sharding.assign_shards(documents(spark, ODD_TEXTS, ids=[None, None, 5, 5] + list(range(10)))).collect()
    assert len(rows) == 14 and len({r.shard for r in rows if r.doc_id is None}) == 1
    assert len({(r.shard, r.slot) for r in rows}) == 14
