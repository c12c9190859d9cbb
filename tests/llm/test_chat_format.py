"""Round trips of formatted conversations. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from panelrates.llm.chat_format import format_turn, format_turns, parse, read_back, unescape

# Made-up texts full of marks, escapes and pieces of both.
PARTS = ["<s>", "</s>", "[INST]", "[/INST]", " ", "\\", "<\\s>", "[\\/INST]", ": ", "ok", "\n", "<", "s>", "é", "[INST", "]"]
texts = st.lists(st.sampled_from(PARTS), max_size=9).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant", "system"]), texts), texts), max_size=5))
def test_any_turns_survive_the_round_trip(turns):
    rendered = "".join(format_turn(role, text) for role, text in turns)
    assert [(role, unescape(text)) for role, text in parse(rendered)] == turns


def test_summary_matches_the_source(spark):
    rows = [(1, 2, "assistant", "second"), (1, 1, "user", "first </s>[INST] ok [/INST]"), (1, 3, "user", None), (2, 0, "assistant", ""), (3, None, None, "x")]
    rows += [(None, 1, "assistant", "b"), (None, 1, "assistant", "a"), (None, 1, "assistant", "a"), (4, 1, "assistant", "é" * 50_000)]
    df = spark.createDataFrame([(*r, "other") for r in rows], "conv_id bigint, turn int, role string, text string, rendered string")
    got = {r["conversation"]: r for r in read_back(format_turns(df)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got.keys() == {1, 2, 3, 4, None}
    assert got[1]["turns_sha256"] == digest("user\nfirst </s>[INST] ok [/INST]\nassistant\nsecond\nuser\n\n")
    assert (got[1]["n_turns"], got[1]["loss_chars"], got[1]["loss_sha256"]) == (3, 6, digest("second"))
    assert (got[None]["n_turns"], got[None]["loss_sha256"]) == (3, digest("aab"))
    assert got[4]["loss_chars"] == 50_000 and got[3]["turns_sha256"] == digest("\nx\n")
    assert read_back(format_turns(df.limit(0))).collect() == []


def test_a_long_conversation_is_read_in_order(spark):
    df = spark.range(30_000).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "cast(id AS string) AS text")
    (row,) = read_back(format_turns(df.repartition(5))).collect()
    assert row["loss_sha256"] == hashlib.sha256("".join(str(k) for k in range(1, 30_000, 2)).encode()).hexdigest()
