"""Exact duplicates against plain grouping, with files that arrive later and digests that collide."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from panelrates.llm.exact_dedup import exact_duplicates, read_index, stripped, update_index


def made_rows() -> list[tuple]:
    rng = random.Random(8)
    rows = [(k, rng.choice(["a b", "ab ", "a\tb\n", "c", "longer text", " c ", "é", "É"]) * rng.randint(1, 2), k) for k in range(200)]
    return rows + [(None, "c", 1), (None, None, 1), (300, "", 1), (301, " \x0b", 1), (5, "twice", 1), (5, "twice", 1), (302, "a b", 1)]


def by_grouping(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0))
    return sorted(
        (str(None if r[1] else r[2]), str(None if min(g)[1] else min(g)[2]), len(g), hashlib.sha256(t.encode()).hexdigest())
        for t, g in groups.items() for r in g
    )


def weak(text):
    """A digest of one of three values, so that different texts collide."""
    return F.pmod(F.xxhash64(stripped(text)), F.lit(3)).cast("string")


@pytest.mark.parametrize("key", [None, weak])
def test_groups_match_plain_grouping(spark, tmp_path, key):
    rows = made_rows()
    files = str(tmp_path / "documents.parquet")
    spark.createDataFrame(rows, "doc_id bigint, text string, digest int").repartition(3).write.parquet(files)
    found = exact_duplicates(spark, files, **({"key": key} if key else {})).collect()
    want = by_grouping(rows)
    cut = 3 if key else 4
    assert sorted((str(r[0]), str(r["keep_id"]), r["group_size"], r["digest"])[:cut] for r in found) == [w[:cut] for w in sorted(w[:cut] for w in want)]
    assert sum(r["kept"] for r in found) == len({w[3] for w in want})


def test_index_goes_on_with_new_files(spark, tmp_path):
    files, index = str(tmp_path / "in"), str(tmp_path / "index")
    spark.createDataFrame([(5, "x y"), (6, "z")], "doc_id bigint, text string").write.parquet(files)
    update_index(spark, files, index)
    spark.createDataFrame([(2, "xy "), (7, "new")], "doc_id bigint, text string").write.mode("append").parquet(files)
    update_index(spark, files, index)
    known = {(r["documents"], r["stays"]["id"]) for r in read_index(spark, index).collect()}
    assert known == {(2, 2), (1, 6), (1, 7)}


def test_single_file_and_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(str(tmp_path / "none"))
    assert exact_duplicates(spark, str(tmp_path / "none")).collect() == []
    spark.createDataFrame([(1, "a")], "doc_id bigint, text string").coalesce(1).write.parquet(str(tmp_path / "one"))
    part = next((tmp_path / "one").glob("part-*.parquet"))
    assert [tuple(r)[:4] for r in exact_duplicates(spark, str(part)).collect()] == [(1, 1, 1, True)]
