"""The chained stages on small invented collections."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PASSAGE = "the seven grey herons crossed the frozen lake before anyone in the village woke"


def write_tables(spark, folder, docs: list[tuple], labels: list[tuple], items: list[tuple]) -> str:
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.mark.parametrize("docs", [[], [(1, None, None, None, None)]])
def test_empty_tables(spark, tmp_path, docs):
    found = corpus_pipeline.run(spark, write_tables(spark, tmp_path, docs, [], []))
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"] and found.count() <= len(docs)


def test_what_each_stage_removes(spark, tmp_path):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(300)]
    texts = {k: " ".join(rng.choices(words, k=60)) for k in range(300)}
    for k in range(0, 300, 4):
        texts[k] += " you grobnik"  # a made-up insult
    texts |= {1001: texts[1] + " more", 1002: f"{texts[2]} {PASSAGE} {texts[3]}"}
    docs = [(k, t, "en", "ab"[k % 2], len(t)) for k, t in texts.items()]
    labels = [(k, 1, int(k % 4 == 0)) for k in range(300)]
    folder = write_tables(spark, tmp_path, docs, labels, [("i1", PASSAGE), (None, None)])
    left = docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, left, folder)
        assert left.columns == docs.columns
        ids.append({r["doc_id"] for r in left.collect()})
    assert ids[0] == {k for k in texts if k >= 1000 or k % 4}
    assert ids[1] == ids[0] - {1001}
    assert ids[2] == ids[1] - {1002}
