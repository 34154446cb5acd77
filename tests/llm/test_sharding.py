"""Rendezvous hashing: who moves when shards change, shares by weight, and gapless places."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from logweave.llm.sharding import assign_shards, number_slots, write_shards


def test_a_new_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20_000).withColumnRenamed("id", "doc_id")
    rows = assign_shards(keys, "doc_id", [1.0] * 9, added=1.0).collect()
    moved = [r for r in rows if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {9} and abs(len(moved) - 2000) < 200
    assert {r.doc_id: r.shard for r in assign_shards(keys, "doc_id", [1.0] * 10).collect()} == {r.doc_id: r.grown_shard for r in rows}


def test_weights(spark):
    keys = spark.range(30_000).select(F.col("id").cast("string").alias("key"))
    share = Counter(r.shard for r in assign_shards(keys, "key", [1, 2, 0, 3]).collect())
    assert set(share) == {0, 1, 3} and all(abs(share[i] - 5000 * w) < 300 for i, w in ((0, 1), (1, 2), (3, 3)))
    for wrong in ([], [0.0], [1.0, -1.0]):
        with pytest.raises(ValueError):
            assign_shards(keys, "key", wrong)


def test_slots_and_files(spark, scratch):
    # A third of the rows share one key, some have none, and columns are named like results.
    keys = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 100 == 1, None).otherwise(F.col("id")).alias("doc_id"),
        (F.col("id") % 5).alias("size"), F.lit("x").alias("slot"), F.lit(-1).alias("shard"),
    )
    placed = number_slots(assign_shards(keys, "doc_id", [1.0] * 4), slices=16)
    assert placed.columns == ["doc_id", "size", "shard", "slot"]
    slots = {}
    for r in placed.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert sum(map(len, slots.values())) == 3000 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert placed.groupBy("doc_id").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0
    write_shards(placed, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards/shard=2").count() == len(slots[2])
    assert number_slots(assign_shards(keys.limit(0), "doc_id", [1.0] * 4)).count() == 0
