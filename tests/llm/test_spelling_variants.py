"""Variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from panelrates.llm.spelling_variants import find_words, near_pairs, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plainly(words: list[str]) -> set[tuple]:
    n = {w: c for w, c in Counter(words).items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.fixture(scope="module")
def words() -> list[str]:
    rng = random.Random(7)
    bases = ["letter", "grammar", "éclair", "aaaaa", "abcde", "common" + "place"]
    out = []
    for _ in range(400):
        word = rng.choice(bases)
        for _ in range(rng.randint(0, 2)):
            k = rng.randrange(len(word))
            word = word[:k] + rng.choice(["", "a", "e", "é", word[k] * 2]) + word[k + 1 :]
        out += [word] * rng.choice([1, 2, 3, 5, 9, 20, 41])
    return out + ["long" * 5000] * 3 + ["long" * 5000 + "er"] * 3 + ["long" * 5000 + "e"] * 9 + ["abc"] * 5


@pytest.mark.parametrize("crowd", [10_000, 3])
def test_variants_equal_a_comparison_of_all_pairs(spark, words, crowd):
    rows = spark.createDataFrame([(w, 1) for w in [*words, None, ""]], "word string, n int")
    found = spelling_variants(rows, crowd=crowd).collect()
    assert len(found) == len({r["word"] for r in found}) and {tuple(r) for r in found} == plainly(words)


def test_words_that_share_a_half(spark):
    letters = [chr(c) for c in range(97, 123)]
    words = ["shared" + a + b + "xyzw" for a in letters for b in letters]
    counted = spark.createDataFrame([(w, 3) for w in words], "word string, n long")
    found = [(r["a"], r["b"]) for r in near_pairs(counted, crowd=100).collect()]
    assert len(found) == len(set(found)) and set(found) == {p for p in combinations(sorted(words), 2) if one_edit(*p)}


def test_words_of_texts(spark):
    texts = ["Don't STOP, Élan ÉLAN ×÷ über2go ıI\U0001F600end", None, "", "123 ...", "Straße\nx"]
    docs = spark.createDataFrame([(k, t, "w") for k, t in enumerate(texts)] + [(None, "no id", "w")], "doc_id int, text string, word string")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    expected = [(k, w.translate(lower)) for k, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert Counter(tuple(r) for r in find_words(docs).collect()) == Counter([*expected, (None, "no"), (None, "id")])


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_forms_must_be_more_frequent(spark):
    with pytest.raises(ValueError, match="more frequent"):
        spelling_variants(spark.createDataFrame([], "word string"), ratio=1)
