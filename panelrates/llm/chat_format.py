"""Render conversations as training text that can be read back exactly.

Every turn becomes ``<s>[INST] role: text [/INST]`` or, for the assistant,
``text </s>``.  A text may itself hold such marks.  After rendering, a turn is
parsed again; if the parser doesn't recover the role and text it came from, the
conflicting marks are escaped and the turn is rendered anew, until both agree.

Rendering and checking work on single turns, wherever these lie.  Only the
finished turns are brought together, in order, and are joined while they
stream by, so a conversation of any length needs no more memory than its
longest turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
# What separates turns; a text must not hold these strings unescaped.
OPEN, CLOSE, END, NAMED = "<s>[INST] ", " [/INST]", " </s>", ": "
MARKS = ("<s>", "[INST]", "[/INST]", "</s>")
ESCAPE = "\\"
_TURN = re.compile(
    r"<s>\[INST\] (?P<role>(?:\\.|[^\\:])*): (?P<asked>(?:(?!<s>|\[INST\]|\[/INST\]|</s>).)*) \[/INST\]"
    r"|(?P<said>(?:(?!<s>|\[INST\]|\[/INST\]|</s>).)*) </s>",
    re.S,
)
_MARK = re.compile(r"(<|\[)(\\*)(s>|/s>|INST\]|/INST\])")
_ESCAPED = re.compile(r"(<|\[)\\(\\*)(s>|/s>|INST\]|/INST\])")


def escape(text: str) -> str:
    """Put one more backslash into everything that looks like a mark, escaped or not."""
    return _MARK.sub(lambda m: m[1] + ESCAPE + m[2] + m[3], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _escape_role(role: str) -> str:
    return re.sub(r"([\\:<\[])", r"\\\1", role)


def render(role: str, text: str) -> str:
    """One turn; roles other than the assistant's are named."""
    return text + END if role == ASSISTANT else OPEN + _escape_role(role) + NAMED + text + CLOSE


def parse(rendered: str) -> list[tuple[str, str]]:
    """Roles and texts, still escaped, of rendered turns; raises ValueError on anything else."""
    turns, at = [], 0
    while at < len(rendered):
        turn = _TURN.match(rendered, at)
        if not turn:
            raise ValueError(f"no turn at character {at}")
        role = turn["role"]
        turns.append((ASSISTANT, turn["said"]) if role is None else (re.sub(r"\\(.)", r"\1", role, flags=re.S), turn["asked"]))
        at = turn.end()
    return turns


def format_turn(role: str, text: str) -> str:
    """Render a turn so that parsing it gives the same role and text."""
    content = text
    for _ in range(2):
        rendered = render(role, content)
        try:
            if [(r, unescape(t)) for r, t in parse(rendered)] == [(role, text)]:
                return rendered
        except ValueError:
            pass
        content = escape(text)
    raise ValueError("a turn can't be rendered")


def _formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("role").to_pylist(), batch.column("text").to_pylist())
        rendered = pa.array([format_turn(r, t) for r, t in pairs], pa.string())
        yield pa.record_batch([batch.column("conversation"), batch.column("turn"), rendered], ["conversation", "turn", "rendered"])


def format_turns(
    rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """``conversation, turn, rendered`` of every row. A missing role or text counts as empty."""
    kind = {c: rows.schema[c].dataType.simpleString() for c in (conversation, turn)}
    filled = rows.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    return filled.mapInArrow(_formatted, f"conversation {kind[conversation]}, turn {kind[turn]}, rendered string")


class _Conversation:
    """Sums and digests of one conversation, read from its rendered turns as they pass."""

    def __init__(self, name):
        self.name, self.turns, self.loss, self.length = name, 0, 0, 0
        self.all, self.learnt = hashlib.sha256(), hashlib.sha256()

    def add(self, rendered: str) -> None:
        self.length += len(rendered)
        for role, content in parse(rendered):
            text = unescape(content)
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
            if role == ASSISTANT:
                self.loss += len(text)
                self.learnt.update(text.encode())

    def row(self) -> tuple:
        return self.name, self.turns, self.all.hexdigest(), self.loss, self.learnt.hexdigest(), self.length


SUMMARY = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def in_order(turns: DataFrame, *order: Column) -> DataFrame:
    """Rendered turns, each conversation together and sorted; nothing is gathered in memory."""
    return turns.repartition("conversation").sortWithinPartitions("conversation", *order)


def read_back(formatted: DataFrame) -> DataFrame:
    """What a reader of the formatted conversations finds: turns, and the text to learn from.

    One row per conversation with the number of turns, a digest of all roles
    and texts, length and digest of the assistant's texts, and the length of
    the formatted text.  Rows without a conversation id form one conversation.
    Turns with equal numbers, and repeated rows, all stay, ordered by their
    rendered text; turns without a number come first.
    """
    kind = formatted.schema["conversation"].dataType
    name = kind.simpleString()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conversation", *[part.split()[0] for part in SUMMARY.split(", ")]]
        current, done = None, []

        def packed() -> pa.RecordBatch:
            columns = [pa.array(list(column)) for column in zip(*done)]
            columns[0] = columns[0].cast(conversation_type)
            return pa.record_batch(columns, names)

        for batch in batches:
            conversation_type = batch.schema.field("conversation").type
            for conversation, rendered in zip(batch.column("conversation").to_pylist(), batch.column("rendered").to_pylist()):
                if current is None or current.name != conversation:
                    if current is not None:
                        done.append(current.row())
                    current = _Conversation(conversation)
                current.add(rendered)
            if done:
                yield packed()
                done = []
        if current is not None:
            done.append(current.row())
            yield packed()

    return in_order(formatted, F.col("turn"), F.col("rendered")).mapInArrow(summarise, f"conversation {name}, {SUMMARY}")
