"""Benchmark passages against a word-by-word search."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest

from panelrates.llm.decontaminate import find_passages, remove_contaminated, suffix_array

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_scanning(docs, items, window=10):
    out = {}
    for doc_id, text in docs:
        have, hit, found, longest = words(text), set(), set(), 0
        for item_id, item_text in items:
            item = words(item_text)
            width = min(window, len(item))
            for a in range(len(item) - width + 1 if width else 0):
                for b in range(len(have) - width + 1):
                    if have[b : b + width] == item[a : a + width]:
                        hit |= set(range(b, b + width))
                        found |= {str(item_id)} - {"None"}
                        k = width
                        while a + k < len(item) and b + k < len(have) and item[a + k] == have[b + k]:
                            k += 1
                        longest = max(longest, k)
        out[doc_id] = (len(have), hit, found, longest)
    return out


def made_tables():
    """Invented documents with passages of invented items, whole, cut, at the edges and next to each other."""
    rng = random.Random(3)
    vocabulary = [f"v{k}" for k in range(30)] + ["é", "Ünd"]
    sentence = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(k, " ".join(sentence(rng.choice([10, 14, 30])))) for k in range(8)]
    items += [(20, "short passage here"), (21, "Solo"), (22, ""), (23, None), (24, items[0][1]), (None, items[1][1]), (None, "nameless v1 v2")]
    docs = []
    for k in range(60):
        parts = []
        for _ in range(rng.randint(0, 4)):
            passage = words(rng.choice(items)[1])
            cut = rng.randint(0, 6)
            parts += sentence(rng.randint(0, 12)) + passage[cut : len(passage) - rng.randint(0, 3)]
        docs.append((k, rng.choice([" ", ", ", "-"]).join(parts).upper() if k % 5 else " ".join(parts)))
    docs += [(100, None), (101, ""), (102, "solo"), (103, "a short passage here."), (104, "so lo"), (105, "v1 " * 3000)]
    return docs, items


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_passages_match_a_scan(spark, block_bytes):
    docs, items = made_tables()
    found = find_passages(
        spark.createDataFrame(docs, "doc_id bigint, text string"),
        spark.createDataFrame(items, "item_id bigint, text string"),
        block_bytes=block_bytes,
    ).collect()
    got = {
        r["doc_id"]: (r["n_words"], {w for s in r["spans"] for w in range(s["start"], s["stop"])}, set(r["items"]), r["longest"])
        for r in found
    }
    assert len(found) == len(docs)
    assert got == by_scanning(docs, items)


def test_a_very_long_passage(spark):
    rng = random.Random(9)
    passage = " ".join(f"p{rng.randrange(5000)}" for _ in range(100_000))
    docs = [(1, f"before {passage} after"), (2, "again " * 50_000), (3, f"{passage[:1000]} x {passage[:3000]}")]
    items = spark.createDataFrame([(1, passage), (2, "again " * 20_000)], "item_id int, text string")
    began = time.monotonic()
    found = {r["doc_id"]: r for r in find_passages(spark.createDataFrame(docs, "doc_id int, text string"), items).collect()}
    assert time.monotonic() - began < 60
    assert [tuple(s) for s in found[1]["spans"]] == [(1, 100_001)] and found[1]["longest"] == 100_000
    assert found[2]["longest"] == 20_000 and found[3]["longest"] == len(passage[:3000].split()) - (passage[2999] != " " and passage[3000] != " ")


def test_removal_keeps_clean_rows_and_columns(spark):
    passage = " ".join(f"q{k}" for k in range(12))
    docs = spark.createDataFrame(
        [(1, f"x {passage} y", 5), (2, "clean", None), (2, "clean", None), (None, "clean too", 1), (3, None, 2)],
        "doc_id bigint, text string, items int",
    )
    items = spark.createDataFrame([(9, passage)], "item_id bigint, text string")
    left = remove_contaminated(docs, items)
    assert left.columns == docs.columns
    assert sorted(tuple(r) for r in left.select("doc_id").na.fill(-1).collect()) == [(-1,), (2,), (2,), (3,)]
    assert remove_contaminated(docs, items.limit(0)).count() == 5
    assert find_passages(docs.limit(0), items).count() == 0


def test_removal_judges_each_row_by_its_own_text(spark):
    passage = " ".join(f"q{k}" for k in range(12))
    docs = spark.createDataFrame([(None, passage), (None, "clean"), (1, f"x {passage}"), (1, "clean too")], "doc_id bigint, text string")
    left = remove_contaminated(docs, spark.createDataFrame([(9, passage)], "item_id bigint, text string"))
    assert {tuple(r) for r in left.collect()} == {(None, "clean"), (1, "clean too")}


def test_suffix_array_orders_all_suffixes():
    rng = np.random.default_rng(1)
    for top in (2, 5, 1 << 20):
        sequence = rng.integers(0, top, 300)
        order = suffix_array(sequence, 300)
        suffixes = [tuple(sequence[k:]) for k in order]
        assert suffixes == sorted(suffixes)
