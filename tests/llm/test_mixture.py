"""Mixing against targets worked out step by step, and sampling laws on invented sources."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from panelrates.llm.mixture import mix_sources, source_targets, with_copies, word_count


def shared_out(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Share all words by weight, cap, and share the excess again until nothing is above its limit."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in names if s not in full)
        targets = {s: most * sizes[s] if s in full else left * weight[s] / free for s in names}
        over = {s for s in names if targets[s] > most * sizes[s] + 1e-9}
        if not over:
            return targets
        full |= over


def test_targets_match_repeated_sharing(spark):
    rng = random.Random(2)
    for _ in range(3):
        sizes = {s: rng.choice([0, 3, 50, 2000, 90_000]) for s in ["b", "a", "é", "Z", "z9", None]} | {"big": 10_000}
        df = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
        got = {r["source"]: r["target"] for r in source_targets(df).collect()}
        want = shared_out(sizes)
        assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-6 * max(1, want[s]) for s in want)


def made_docs():
    rng = random.Random(4)
    rows = [(k, rng.choice(["hot"] * 6 + ["a", "b", None]), "w " * rng.choice([0, 5, 5, 5, rng.randint(1, 60)]), k % 3) for k in range(1500)]
    return rows + [(k, "hot", "same words here", 1) for k in range(2000, 2700)] + [(None, "a", None, None), (7, "a", "x\x0by\tz", 0), (7, "a", "x\x0by\tz", 0)]


def test_words_taken_come_near_the_targets(spark):
    df = spark.createDataFrame(made_docs(), "doc_id bigint, source string, text string, size int")
    taken = with_copies(df, word_count(F.col("text")))
    rows = taken.collect()
    assert len(rows) == df.count() and sorted(map(str, rows)) == sorted(map(str, taken.collect()))
    words, target, longest = defaultdict(int), {}, 0
    for r in rows:
        assert 0 <= r["copies"] <= 3 and r["size"] == len((r["text"] or "").split())
        words[r["source"]] += r["copies"] * r["size"]
        target[r["source"]], longest = r["target"], max(longest, r["size"])
    assert all(abs(words[s] - target[s]) <= 2 * longest for s in target)
    by_source = defaultdict(int)
    for r in rows:
        by_source[r["source"]] += r["size"]
    assert {r["source"]: r["source_size"] for r in rows} == dict(by_source)


def test_mixed_rows_are_whole_repeats(spark):
    df = spark.createDataFrame(made_docs(), "doc_id bigint, source string, text string, copies int")
    mixed = mix_sources(df)
    assert mixed.columns == df.columns
    source = set(map(tuple, df.collect()))
    assert mixed.count() > 0 and all(tuple(r) in source for r in mixed.collect())
    assert mix_sources(df.limit(0)).count() == 0


def test_columns_of_any_name_stay(spark):
    df = spark.createDataFrame([(k, "a", "one two", f"s{k}", k, True, "x") for k in range(20)], "doc_id int, source string, text string, _size string, _at int, _Named boolean, Size string")
    rows = with_copies(df, word_count(F.col("text"))).collect()
    assert sorted((r["doc_id"], r["_size"], r["_at"], r["_Named"], r["size"]) for r in rows) == [(k, f"s{k}", k, True, 2) for k in range(20)]
    assert sum(r["copies"] for r in rows) == 20
