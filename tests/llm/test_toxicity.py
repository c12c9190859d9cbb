"""The string kernel against its definition, and the classifier on held-out invented texts."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from panelrates.llm.toxicity import choose_landmarks, find_pieces, letters, likeness, remove_toxic, score, train

# Made-up insults and harmless words.
INSULTS = ["grobnik", "snarfle", "tuzzel"]
HARMLESS = ["river", "stone", "walks", "under", "green", "bridge", "morning", "paper", "grob", "table", "snow"]


def by_definition(s: bytes, t: bytes) -> float:
    spans = lambda x: [(bytes(x[k] for k in c), c[-1] - c[0] + 1) for c in combinations(range(len(x)), 3)]
    return sum(0.5 ** (a + b) for u, a in spans(s) for v, b in spans(t) if u == v)


def test_likeness_counts_gapped_subsequences():
    words = [b"idiot", b"idxiot", b"toidi", b"aaaa", b"x", b"iiddiioott"]
    text = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    columns = letters(text, ends - [len(w) for w in words], ends)
    other = b"^idiot"
    got = likeness(columns, np.frombuffer(other, np.uint8)[:, None])
    assert np.allclose(got, [by_definition(b"^" + w, other) for w in words], rtol=1e-5)


def test_words_sentences_and_separated_letters():
    found = find_pieces(pa.array(["One, t-w-o. i d i o t!", None, "", "A " + "b" * 70]))
    words = [found.text[a:b].tobytes().decode() for a, b in zip(found.starts, found.ends)]
    assert words[:3] == ["one", "two", "idiot"] and words[3] == "a" and set("".join(words[4:])) == {"b"}
    assert found.sentence[0] == found.sentence[1] != found.sentence[2]
    assert list(found.text_of[found.sentence]) == [0, 0, 0] + [3] * (len(words) - 3)


def made_texts(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for k in range(count):
        words = [rng.choice(HARMLESS) for _ in range(rng.randint(5, 80))]
        if toxic := k % 4 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((k, " ".join(words) + ".", int(toxic)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = spark.createDataFrame(made_texts(400, 1) + [(999, None, None)], "doc_id int, text string, toxic int")
    return train(rows.drop("toxic"), rows.drop("text"))


def test_clean_texts_count_wherever_they_lie(spark):
    rows = [(f"grobnik bridge {k}", True) for k in range(40)] + [(f"bridge {k}", False) for k in range(200)]
    apart = spark.sparkContext.parallelize(rows, 6)  # the toxic texts fill the first partition
    names = choose_landmarks(spark.createDataFrame(apart, "text string, toxic boolean")).names
    assert names and all(b"grobnik".startswith(name) for name in names)


def test_held_out_texts(spark, model):
    rows = made_texts(200, 2)
    found = {r["doc_id"]: r["score"] for r in score(spark.createDataFrame(rows, "doc_id int, text string, toxic int"), model).collect()}
    assert all((found[k] >= 0.7) == bool(toxic) for k, _, toxic in rows)


def test_altered_insults_and_odd_texts(spark, model):
    rows = [(1, "you g.r.o.b.n.i.k there"), (2, "what a s n a r f l e today"), (3, None), (4, ""), (5, "x" * 90_000), (None, "river stone"), (6, "TUZZEL")]
    found = {r["doc_id"]: r["score"] for r in score(spark.createDataFrame(rows, "doc_id int, text string"), model).collect()}
    assert all(found[k] >= 0.7 for k in (1, 2, 6)) and all(found[k] < 0.5 for k in (3, 4, 5, None))


def test_removal_keeps_the_other_rows(spark, model):
    docs = spark.createDataFrame([(1, "river", 1), (2, "a snarfle", 2), (None, None, 3), (1, "river", 1)], "doc_id int, text string, score int")
    left = remove_toxic(docs, model)
    assert left.columns == docs.columns and sorted(r["score"] for r in left.collect()) == [1, 1, 3]


def test_removal_judges_each_row_by_its_own_text(spark, model):
    docs = spark.createDataFrame([(None, "river"), (None, "a snarfle"), (1, "stone"), (1, "a tuzzel"), (None, None)], "doc_id int, text string")
    assert {tuple(r) for r in remove_toxic(docs, model).collect()} == {(None, "river"), (1, "stone"), (None, None)}


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)], [(1, 0), (2, 1)], [(9, 1)]])
def test_without_anything_to_learn_every_text_gets_the_same_score(spark, labels):
    docs = spark.createDataFrame([(1, "river"), (2, "stone"), (None, None)], "doc_id int, text string")
    model = train(docs, spark.createDataFrame(labels, "doc_id int, toxic int"))
    assert model is None
    assert [r["score"] for r in score(docs, model).collect()] == [0.5] * 3 and remove_toxic(docs, model).count() == 3
    assert score(docs.limit(0), model).collect() == []
