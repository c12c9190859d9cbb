"""Shards against the best contiguous partition found by trying all capacities."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from panelrates.llm import sharding
from panelrates.llm.sharding import assign_shards, cut_keys, text_key, text_size


def best_capacity(groups: list[int], shards: int) -> int:
    for capacity in range(max(groups, default=0), sum(groups) + 1):
        used, room = 1, capacity
        for size in groups:
            if size > room:
                used, room = used + 1, capacity
            room -= size
        if used <= shards:
            return capacity
    return 0


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_largest_shard_is_as_small_as_possible(spark, shards):
    rng = random.Random(shards)
    keys = [rng.randint(-(1 << 63), (1 << 63) - 1) for _ in range(150)] + list(range(900, 1000))
    rows = [(k, rng.choice([1, 2, 7, 30])) for k in keys for _ in range(rng.choice([1, 1, 1, 9]))]
    cuts = cut_keys(spark.createDataFrame(rows, "key bigint, size bigint"), shards)
    groups, loads = defaultdict(int), defaultdict(int)
    for key, size in rows:
        groups[key] += size
        loads[sum(key >= c for c in cuts)] += size
    assert len(cuts) < shards
    assert max(loads.values()) == best_capacity([groups[k] for k in sorted(groups)], shards)


def test_equal_texts_stay_together_and_slots_have_no_gaps(spark):
    rng = random.Random(1)
    rows = [(k, f"text {k} " * rng.randint(1, 9), k) for k in range(400)] + [(k, "copy of one text", 0) for k in range(400, 600)]
    rows += [(None, None, None), (1, "", 2), (1, "", 2), (5, "é" * 40_000, 1)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, slot int")
    placed = assign_shards(df, text_size(F.col("text")), text_key(F.col("text"))).collect()
    assert len(placed) == len(rows)
    slots, shards_of = defaultdict(list), defaultdict(set)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
        shards_of[r["text"] or ""].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards_of.values())
    assert set(slots) <= set(range(8))


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string")
    assert assign_shards(df, text_size(F.col("text")), text_key(F.col("text"))).count() == 0
    assert sharding.cut_keys(df.select(F.lit(1).alias("key"), F.lit(1).alias("size")), 8) == []


def test_columns_of_any_name_stay(spark):
    rows = [(k, f"t{k % 5}", k, k, k, k) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, _key int, before int, bucket int, Slot int")
    found = assign_shards(docs, text_size(F.col("text")), text_key(F.col("text")), 3)
    assert found.columns == ["doc_id", "text", "_key", "before", "bucket", "shard", "slot"]
    got = found.collect()
    assert sorted(tuple(r)[:5] for r in got) == [row[:5] for row in rows]
    places = defaultdict(list)
    for r in got:
        places[r["shard"]].append(r["slot"])
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
