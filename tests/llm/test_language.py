"""The spectrum kernel against sets of n-grams, and the classifier on held-out invented texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from panelrates.llm.language import LONGEST, predict, spectra, train

# Invented languages: each builds its words from its own syllables.
SYLLABLES = {"aa": ["ka", "lo", "mir", "tu", "é"], "bb": ["sch", "ung", "ei", "ber", "ka"], "cc": ["ña", "cion", "lo", "qui", "ar"]}


def made_text(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(words))


def made_rows(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(k, made_text(rng, lang := rng.choice("aaab") * 2 if k % 5 else "cc", rng.randint(3, 60)), lang) for k in range(count)]


SCHEMA = "doc_id int, text string, lang string"


def test_spectra_are_sets_of_ngrams():
    texts = ["Abc, abc!", None, "", "x", "éé", "abc  abc " * 50]

    def plainly(text: str) -> int:
        letters = bytes(c if c > 127 or 97 <= c <= 122 else 32 for c in "".join(c.lower() if c < "\x7f" else c for c in text or "").encode())
        return len({letters[k : k + n] for n in range(1, LONGEST + 1) for k in range(len(letters) - n + 1)})

    found = list(spectra(pa.array(texts)))
    assert [len(f) for f in found] == [len(np.unique(f)) for f in found] == [plainly(t) for t in texts]
    assert set(found[3]) < set(next(spectra(pa.array(["x y"]))))


@pytest.fixture(scope="module")
def model(spark):
    odd = [(None, "no id", "aa"), (7000, None, "aa"), (7001, "...", "bb"), (7002, "kalo", None)]
    return train(spark.createDataFrame(made_rows(300, 1) + odd, SCHEMA), landmarks=30)


def test_held_out_texts(spark, model):
    rows = made_rows(200, 2)
    found = {r["doc_id"]: r for r in predict(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert np.mean([found[k]["lang_pred"] == lang for k, _, lang in rows]) >= 0.98
    assert all(1 / 3 <= r["score"] <= 1 for r in found.values())


def test_odd_texts(spark, model):
    rows = [(1, None), (2, ""), (3, "12 ... 3"), (None, "schungei"), (4, "schungei " * 20_000), (4, "schungei"), (5, "日本")]
    docs = spark.createDataFrame([(*row, 0.5) for row in rows], "doc_id int, text string, score double")
    found = predict(docs, model).collect()
    assert sorted((str(r["doc_id"]), r["lang_pred"]) for r in found if r["doc_id"] != 5) == [
        ("1", "und"), ("2", "und"), ("3", "und"), ("4", "bb"), ("4", "bb"), ("None", "bb")
    ]
    assert all((r["score"] == 0) == (r["lang_pred"] == "und") for r in found)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "kalo", None)], SCHEMA)
    assert train(docs) is None
    assert [tuple(r) for r in predict(docs, None).collect()] == [(1, "und", 0.0)]
    assert predict(docs.limit(0), train(spark.createDataFrame([(1, "kalo", "aa")], SCHEMA))).collect() == []


def test_a_single_language(spark):
    docs = spark.createDataFrame([(1, "kalo", "aa"), (1, "kalo", "aa")], SCHEMA)
    assert [tuple(r) for r in predict(docs, train(docs)).collect()] == [(1, "aa", 1.0)] * 2
