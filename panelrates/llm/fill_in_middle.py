"""Rearrange texts so that a model learns to fill in a missing middle.

Texts are stored as zstandard frames that can each be read alone, with the
number of units (words with the white space before them) up to the end of
each.  A text is cut anew, in every pass over the data if need be, by reading
only the frames that a cut goes through; all others are moved as they are.  The
rearranged text is a list of frames too, which one after the other make a valid
zstandard stream, so a text of any length is written, read or digested frame
by frame.

The parts of a rearranged text stand behind the marks ``<P>`` (prefix), ``<S>``
(suffix) and ``<M>`` (middle).  Forms are ``psm`` and ``spm``, named for the
order of the parts, and ``plain`` for a text left as it is.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelrates.llm import words as W

FRAME_BYTES = 64 << 10
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
ORDER = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

FRAMES = pa.list_(pa.struct([("units", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())]))
_codes = np.arange(256)
_SPACE = (_codes == 32) | ((_codes >= 9) & (_codes <= 13))
_CHARACTER = (_codes & 0xC0) != 0x80  # all but the later bytes of a character

Frame = tuple[int, int, bytes]  # units and characters up to its end, and the compressed text


def unit_ends(text: bytes) -> np.ndarray:
    """The byte after each unit; white space at the end of the text is a unit too."""
    inside = ~_SPACE[np.frombuffer(text, np.uint8)]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[-1:] = True
    return np.flatnonzero(last) + 1


def pack(text: bytes, frame_bytes: int = FRAME_BYTES) -> list[Frame]:
    """The frames of a text.  They end with a unit; a unit longer than a frame has one of its own."""
    squeeze = zstandard.ZstdCompressor().compress
    ends = unit_ends(text)
    frames, units, chars, begin = [], 0, 0, 0
    while begin < len(text):
        units = max(units + 1, int(np.searchsorted(ends, begin + frame_bytes, side="right")))
        part = text[begin : ends[units - 1]]
        chars += int(np.count_nonzero(_CHARACTER[np.frombuffer(part, np.uint8)]))
        frames.append((units, chars, squeeze(part)))
        begin += len(part)
    return frames


def section(frames: list[Frame], begin: int, end: int) -> tuple[list[bytes], int]:
    """The compressed text from one unit to another, and its characters.

    Only frames that a cut goes through are decompressed.
    """
    out, total = [], 0
    at = bisect_right(frames, begin, key=lambda frame: frame[0])
    before, chars_before = frames[at - 1][:2] if at else (0, 0)
    for units, chars, data in frames[at:]:
        if before >= end:
            break
        if begin <= before and units <= end:
            out.append(data)
            total += chars - chars_before
        else:
            text = zstandard.decompress(data)
            places = np.concatenate([[0], unit_ends(text)])
            part = text[places[max(begin - before, 0)] : places[min(end, units) - before]]
            out.append(zstandard.compress(part))
            total += int(np.count_nonzero(_CHARACTER[np.frombuffer(part, np.uint8)]))
        before, chars_before = units, chars
    return out, total


def arrange(frames: list[Frame], form: str, first: int, second: int) -> tuple[list[bytes], int | None, int | None]:
    """The rearranged text, and the characters of its prefix and middle (none if it is left as it is)."""
    if form not in ORDER:
        return [data for _, _, data in frames], None, None
    units = frames[-1][0] if frames else 0
    (prefix, prefix_chars), (middle, middle_chars) = section(frames, 0, first), section(frames, first, second)
    parts = {PREFIX: prefix, MIDDLE: middle, SUFFIX: section(frames, second, units)[0]}
    return [data for mark in ORDER[form] for data in (zstandard.compress(mark), *parts[mark])], prefix_chars, middle_chars


def original_order(output: list[bytes], form: str) -> list[bytes]:
    """The frames of a rearranged text put back in the order of the original, without the marks."""
    if form not in ORDER:
        return output
    parts: dict[bytes, list[bytes]] = {}
    for data in output:
        # A mark has a frame of its own, and no other text is spelled like one.
        text = zstandard.decompress(data) if zstandard.frame_content_size(data) == len(PREFIX) else b""
        if text in ORDER[form]:
            part = parts[text] = []
        else:
            part.append(data)
    return [*parts[PREFIX], *parts[MIDDLE], *parts[SUFFIX]]


def digest(frames: list[bytes]) -> str:
    total = sha256()
    for data in frames:
        total.update(zstandard.decompress(data))
    return total.hexdigest()


def _added(df: DataFrame, source: list[str], added: dict[str, tuple[str, pa.DataType]], work: Callable) -> DataFrame:
    """Replace the columns ``source`` by those that ``work`` makes of each row's values."""
    kept = [c for c in df.columns if c not in source]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One row at a time is turned into Python values, so that long texts don't add up.
            made = [work(*(batch.column(c)[row].as_py() for c in source)) for row in range(batch.num_rows)]
            columns = zip(*made) if made else [[] for _ in added]
            arrays = [pa.array(list(values), kind) for values, (_, kind) in zip(columns, added.values())]
            yield pa.record_batch([*[batch.column(c) for c in kept], *arrays], [*kept, *added])

    schema = df.select(*kept).schema.fields + StructType.fromDDL(", ".join(f"{c} {kind}" for c, (kind, _) in added.items())).fields
    return df.mapInArrow(run, StructType(schema))


def pack_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """``id, units, marked, frames`` of every row: its text in frames, ready to be stored and cut.

    ``marked`` tells whether the text holds one of the marks.  A missing or
    empty text has no units and no frames.  Repeated rows and ids stay as they are.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    chosen = docs.select(F.col(id_column).alias("id"), text.rlike("<[PSM]>").alias("marked"), F.encode(text, "UTF-8").alias("text"))

    def work(text: bytes) -> tuple:
        frames = pack(text, frame_bytes)
        return frames[-1][0] if frames else 0, [dict(zip(("units", "chars", "data"), frame)) for frame in frames]

    added = {"units": ("bigint", pa.int64()), "frames": ("array<struct<units: bigint, chars: bigint, data: binary>>", FRAMES)}
    return _added(chosen, ["text"], added, work).select("id", "units", "marked", "frames")


def _draw(seed: int, turn: int) -> Column:
    """A number below 2**32 that depends on the seed and the id only; rows without an id share theirs."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digits, 8 * turn + 1, 8), 16, 10).cast("long")


def rearrange(packed: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """``id, units, form, prefix_chars, middle_chars, output`` of every packed text.

    ``percent`` of the texts are rearranged, and of these ``suffix_first``
    percent start with the suffix.  Both cuts are drawn evenly from all places
    between units, the ends included, so parts can be empty.  Texts that are
    empty or hold a mark stay plain.  ``output`` is a list of frames.
    """
    one, two = _draw(seed, 0) % (F.col("units") + 1), _draw(seed, 1) % (F.col("units") + 1)
    plain = (F.col("units") == 0) | F.col("marked") | (_draw(seed, 2) % 100 >= percent)
    form = F.when(plain, "plain").when(_draw(seed, 3) % 100 < suffix_first, "spm").otherwise("psm")
    chosen = packed.select("id", "units", form.alias("form"), form.alias("_form"), F.least(one, two).alias("first"), F.greatest(one, two).alias("second"), "frames")

    def work(form: str, first: int, second: int, frames: list[dict]) -> tuple:
        output, prefix_chars, middle_chars = arrange([tuple(frame.values()) for frame in frames], form, first, second)
        return prefix_chars, middle_chars, output

    added = {"prefix_chars": ("bigint", pa.int64()), "middle_chars": ("bigint", pa.int64()), "output": ("array<binary>", pa.list_(pa.binary()))}
    return _added(chosen, ["_form", "first", "second", "frames"], added, work)


def with_digests(rearranged: DataFrame) -> DataFrame:
    """Replace ``output`` by the digests of its text and of the original text that it gives back."""
    chosen = rearranged.withColumn("_form", F.col("form"))
    text = ("string", pa.string())
    return _added(
        chosen, ["_form", "output"], {"output_sha256": text, "restored_sha256": text},
        lambda form, output: (digest(output), digest(original_order(output, form))),
    )


def with_text(rearranged: DataFrame) -> DataFrame:
    """Turn ``output`` from frames into text."""
    return _added(rearranged, ["output"], {"output": ("string", pa.string())}, lambda output: (b"".join(map(zstandard.decompress, output)).decode(),))
