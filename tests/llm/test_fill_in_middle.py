"""Rearranged texts against the same rule applied to plain strings."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelrates.llm.fill_in_middle import arrange, digest, original_order, pack, pack_texts, rearrange, with_digests, with_text

UNIT = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(number, text) -> tuple:
    text = text or ""
    units = UNIT.findall(text)
    digits = sha256(f"42:{'' if number is None else number}".encode()).hexdigest()
    h = [int(digits[k : k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return number, len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return number, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return number, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = [
        None, "", " ", "\n\n", "one", " one two ", "a <P> b c d", "<S", "<P", "ends with <", "P> starts", "é ü  \t ß x 𝒳 y",
        "x" * 200_000, "word " * 50_000, "two\x0blines\x0cand\x1cmore", "same words", "same words",
    ]
    return [(k, text) for k, text in enumerate(texts * 8)] + [(None, "no id at all"), (3, "one"), (3, "one")]


def test_texts_and_digests(spark, rows):
    docs = spark.createDataFrame([(*row, "other") for row in rows], "doc_id int, text string, frames string")
    moved = rearrange(pack_texts(docs, frame_bytes=1000))
    key = lambda row: (row[0] is None, row[0] or 0)
    expected = sorted((plainly(*row) for row in rows), key=key)
    assert sorted((tuple(r) for r in with_text(moved).collect()), key=key) == expected
    assert {form for _, _, form, *_ in expected} == {"plain", "psm", "spm"}
    found = sorted(with_digests(moved).collect(), key=key)
    assert [r["output_sha256"] for r in found] == [sha256(row[-1].encode()).hexdigest() for row in expected]
    assert [r["restored_sha256"] for r in found] == [sha256((text or "").encode()).hexdigest() for _, text in sorted(rows, key=key)]


def test_no_rows(spark):
    assert with_digests(rearrange(pack_texts(spark.createDataFrame([], "doc_id int, text string")))).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.text("ab é<>PSM\n\t"), st.integers(0), st.integers(0), st.sampled_from(["psm", "spm"]), st.integers(1, 9))
def test_every_cut_reads_back(text, a, b, form, frame_bytes):
    if re.search("<[PSM]>", text):
        return
    units = len(UNIT.findall(text))
    first, second = sorted((a % (units + 1), b % (units + 1)))
    output, _, _ = arrange(pack(text.encode(), frame_bytes), form, first, second)
    assert digest(original_order(output, form)) == sha256(text.encode()).hexdigest()
