"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from panelrates.llm.components import connected_components
from panelrates.llm.near_duplicates import choose_bands, keep_one_of_each_group, near_duplicates

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def grams(text: str | None) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def by_all_pairs(rows: list[tuple]) -> dict:
    """doc_id -> (number of similar texts, group), comparing every text with every other."""
    words = {i: tuple(WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for i, t in rows}
    sets = {i: grams(t) for i, t in rows}
    root = {i: i for i, _ in rows}
    partners = {i: set() for i, _ in rows}
    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1 :]:
            both = len(sets[a] & sets[b])
            if both and both >= 0.8 * len(sets[a] | sets[b]) - 1e-9:
                if words[a] != words[b]:
                    partners[a].add(words[b])
                    partners[b].add(words[a])
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(partners[i]), root[i]) for i in ids}


def made_rows() -> list[tuple]:
    """Invented texts: bases, copies, copies with changed words, chains, short and empty texts."""
    rng = random.Random(5)
    vocabulary = [f"w{k}é" if k % 7 == 0 else f"W{k}" for k in range(400)]
    rows, next_id = [], 0
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([4, 40, 150, 400]))]
        for _ in range(rng.randint(1, 14)):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            rows.append((next_id, rng.choice([" ", ", ", "\n"]).join(text)))
            next_id += 1
    return rows + [(900, None), (901, ""), (902, "?!"), (903, "one"), (904, "One."), (905, "x" * 70_000)]


def test_links_and_groups_match_all_pairs(spark):
    rows = made_rows()
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r["doc_id"]: (r["links"], r["group_id"]) for r in near_duplicates(df, recall=0.9999, n=5).collect()}
    assert got == by_all_pairs(rows)


@pytest.mark.parametrize("block", [3, 8])
def test_large_buckets_in_blocks_give_the_same_links(spark, monkeypatch, block):
    import panelrates.llm.near_duplicates as module

    monkeypatch.setattr(module, "BLOCK_TEXTS", block)
    rows = made_rows()
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r["doc_id"]: (r["links"], r["group_id"]) for r in near_duplicates(df, recall=0.9999).collect()}
    assert got == by_all_pairs(rows)


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(3, text, "a"), (1, text.upper(), None), (1, text.upper(), None), (2, text + " more", "b"), (7, None, "c"), (8, "", "c"), (None, "alone", None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, bands string")
    kept = keep_one_of_each_group(df)
    assert kept.columns == df.columns
    assert sorted(kept.collect(), key=str) == sorted([(1, text.upper(), None), (7, None, "c"), (8, "", "c"), (None, "alone", None)], key=str)


def test_different_texts_stay_whatever_their_ids(spark):
    text = " ".join(f"w{k}" for k in range(60))
    stay = [(None, "one text"), (None, "another text"), (None, None), (None, "?"), (4, "a third"), (4, "a fourth"), (5, text), (4, ""), (4, None)]
    gone = [(None, text + " more"), (None, text), (6, text), (None, "One text!")]
    kept = keep_one_of_each_group(spark.createDataFrame(stay + gone, "doc_id bigint, text string")).collect()
    assert sorted([(i, t and t.lower().strip("!")) for i, t in kept], key=str) == sorted(stay, key=str)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.995)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.995 and bands * rows <= 128


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(200, 200), (None, 5)]
    got = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)} | {200: 200}
