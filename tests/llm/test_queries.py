"""The columns that summarise an operator's result over a folder, worked out plainly on small invented tables."""

from __future__ import annotations

import re
import zlib
from hashlib import sha256

import pytest

from panelrates.llm import queries

PASSAGE = "one two three four five six seven eight nine ten"
TEXTS = [(1, f"Well, {PASSAGE.upper()} eleven", "a"), (2, None, None), (3, "", "a"), (4, "über solo\x0bend ", "b"), (5, f"{PASSAGE} {PASSAGE}", "b"), (6, "über solo\x0bend ", None)]
ITEMS = [("i9", PASSAGE), ("i10", f"{PASSAGE} eleven"), (None, "solo"), ("i3", "")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    place = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(TEXTS, "doc_id bigint, text string, source string").write.parquet(f"{place}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{place}/benchmark.parquet")
    return str(place)


def test_benchmark_passages(spark, folder):
    found = {r["doc_id"]: tuple(r)[1:6] for r in queries.benchmark_passages(spark, folder).collect()}
    digest = lambda *names: sha256(",".join(names).encode()).hexdigest()
    assert found == {
        1: (12, 11, 2, digest("i10", "i9"), True), 2: (0, 0, 0, digest(), False), 3: (0, 0, 0, digest(), False),
        4: (3, 1, 0, digest(), True), 5: (20, 20, 2, digest("i10", "i9"), True), 6: (3, 1, 0, digest(), True),
    }


def test_balanced_shards(spark, folder):
    found = {r["doc_id"]: r for r in queries.balanced_shards(spark, folder).collect()}
    for doc_id, text, _ in TEXTS:
        data = (text or "").encode()
        assert (found[doc_id]["size"], found[doc_id]["text_crc32"], found[doc_id]["law"]) == (len(data) + 1, zlib.crc32(data), "bytes")
    assert found[4]["shard"] == found[6]["shard"] and found[2]["shard"] == found[3]["shard"]


def test_mixed_sources(spark, folder):
    rows = queries.mixed_sources(spark, folder).collect()
    sizes = {i: len(re.findall("[^\x20\x09-\x0D]+", t or "")) for i, t, _ in TEXTS}
    sources = {s: sum(sizes[i] for i, _, o in TEXTS if o == s) for s in ("a", "b", None)}
    # The weights 5, 2 and 1 share all words; no source gives more than three times its own.
    limit = {s: 3 * n for s, n in sources.items()}
    total, target = sum(sources.values()), {}
    weights = {"a": 5, "b": 2, None: 1}
    while weights:
        left = total - sum(target.values())
        over = [s for s, w in weights.items() if left * w / sum(weights.values()) > limit[s]]
        target |= {s: limit[s] for s in over} or {s: left * w / sum(weights.values()) for s, w in weights.items()}
        weights = {s: w for s, w in weights.items() if s not in target}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    for r in rows:
        assert r["source_size"] == sources[r["source"]] and r["target"] == pytest.approx(target[r["source"]])
        assert r["taken"] % max(r["size"], 1) == 0 and r["taken"] <= 3 * r["size"]
