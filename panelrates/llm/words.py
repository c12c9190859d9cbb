"""Words and word n-grams of whole Arrow text columns, found with array operations.

A word is a run of ASCII letters and digits and of all non-ASCII characters;
ASCII letters count in lower case.  Every multi-byte UTF-8 character consists
of bytes above 127 only, so the rule can be applied byte by byte, and a batch
of texts is cut into words without a Python loop over texts or words.

Words are represented by 64-bit hashes.  Where a result must be exact, callers
compare the matched bytes (``Words.spelled``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_STEP = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)

_codes = np.arange(256, dtype=np.uint8)
_upper = (_codes >= ord("A")) & (_codes <= ord("Z"))
LOWER = np.where(_upper, _codes + 32, _codes).astype(np.uint8)
IN_WORD = (
    (_codes > 127)
    | _upper
    | ((_codes >= ord("a")) & (_codes <= ord("z")))
    | ((_codes >= ord("0")) & (_codes <= ord("9")))
)


@lru_cache(maxsize=4)
def _powers(count: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses."""
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        powers = np.full(count, b, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


def powers(count: int, base: int = _BASE) -> tuple[np.ndarray, np.ndarray]:
    size = max(_STEP, 1 << max(count, 1).bit_length())
    return _powers(size, base)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them is usable on its own."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


@dataclass
class Words:
    """The words of the texts of one slice, in order."""

    text: np.ndarray  # lower-cased bytes of all texts, one after the other
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # number of the first word of each text, and the total at the end
    hashes: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.per_text)

    def spelled(self, start: int, stop: int) -> list[bytes]:
        return [self.text[a:b].tobytes() for a, b in zip(self.starts[start:stop], self.ends[start:stop])]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, and where each text starts; a missing text is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    large = pa.types.is_large_string(texts.type)
    width = np.int64 if large else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, width, len(texts) + 1, texts.offset * np.dtype(width).itemsize)
    offsets = offsets.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array) -> Words:
    raw, offsets = text_bytes(texts)
    inside = IN_WORD[raw]
    edges = offsets[:-1][offsets[:-1] < len(raw)]
    before = np.zeros(len(raw), bool)
    before[1:] = inside[:-1]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(raw), bool)
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    text = LOWER[raw]
    return Words(text, starts, ends, np.searchsorted(starts, offsets), span_hashes(text, starts, ends))


def span_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every span of bytes; spans must be in order.

    Differences of one running sum give all hashes of a stretch at once; the
    stretches keep memory small however long the texts are.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _STEP, side="right")))
        a, b = int(starts[i]), int(ends[j - 1])
        power, inverse = powers(b - a)
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(text[a:b] * power[: b - a], out=total[1:])
        s = starts[i:j] - a
        out[i:j] = (total[ends[i:j] - a] - total[s]) * inverse[s]
        i = j
    return mixed(out)


def sequence_hashes(words: Words, base: int) -> np.ndarray:
    """A hash of each text's whole sequence of words; 0 for a text without words."""
    power, inverse = powers(len(words.hashes) + 1, base)
    total = np.zeros(len(words.hashes) + 1, np.uint64)
    np.cumsum(words.hashes * power[: len(words.hashes)], out=total[1:])
    begin, end = words.first[:-1], words.first[1:]
    return np.where(end > begin, mixed((total[end] - total[begin]) * inverse[begin]), np.uint64(0))


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's word n-grams and where each text's n-grams start.

    A text of fewer than n words, but not none, has one n-gram: all its words.
    """
    count = words.per_text
    grams = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(grams)])
    out = np.empty(first[-1], np.uint64)
    hashes = words.hashes
    # word number at which each n-gram starts
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], grams)
    full = np.repeat(count >= n, grams)
    if full.any():
        power, _ = powers(n)
        rolled = np.zeros(len(hashes) - n + 1, np.uint64)
        for k in range(n):
            rolled += hashes[k : len(hashes) - n + 1 + k] * power[k + 1]
        out[full] = rolled[at[full]]
    short = np.flatnonzero((count > 0) & (count < n))
    if len(short):
        out[first[short]] = sequence_hashes(words, _BASE)[short]
    return mixed(out), first


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes; one longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes)
    i = 0
    while i < len(total):
        done = total[i - 1] if i else 0
        j = max(i + 1, int(np.searchsorted(total, done + limit, side="right")))
        yield batch.slice(i, j - i)
        i = j
