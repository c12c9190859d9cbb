"""Find passages of benchmark items in training documents, and remove the documents that hold them.

The documents are read in shards of a few megabytes.  Each shard's words become
a suffix array, and every suffix of every benchmark item is looked up in it by
binary search.  A suffix that matches for a whole window (ten words, or the
item if it is shorter) marks all places where the window occurs.  The longest
verbatim match at such a place is the one with a neighbour in the sorted order
of the items' suffixes; hashes of stretches tell how far two suffixes agree, so
the work hardly grows with the length of a passage.

Documents stay where they are: nothing is shuffled.  The items travel to the
shards in blocks of bounded size, one block after the other, so a benchmark
collection of any size can be searched for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelrates.llm import words as W
from panelrates.sources.store import materialize

SHARD_BYTES = 4 << 20
ITEM_BLOCK_BYTES = 32 << 20
FOUND = "n_words bigint, spans array<struct<start:bigint,stop:bigint>>, items array<string>, longest bigint"


class Stretches:
    """Hashes of all stretches of a sequence in which 0 ends a part."""

    def __init__(self, sequence: np.ndarray):
        self.sequence = sequence
        power, self.inverse = W.powers(len(sequence))
        self.total = np.zeros(len(sequence) + 1, np.uint64)
        np.cumsum(W.mixed(sequence.astype(np.uint64)) * power[: len(sequence)], out=self.total[1:])
        ends = np.flatnonzero(np.append(sequence, 0) == 0)
        self.left = ends[np.searchsorted(ends, np.arange(len(sequence)))] - np.arange(len(sequence))

    def of(self, starts: np.ndarray, size: np.ndarray) -> np.ndarray:
        return (self.total[starts + size] - self.total[starts]) * self.inverse[starts]

    def shared(self, starts: np.ndarray, other: Stretches, other_starts: np.ndarray) -> np.ndarray:
        """How many numbers are equal from each pair of places on."""
        low, high = np.zeros(len(starts), np.int64), np.minimum(self.left[starts], other.left[other_starts])
        while (low < high).any():
            middle = (low + high + 1) >> 1
            same = self.of(starts, middle) == other.of(other_starts, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


@dataclass
class Suffixes:
    """The suffixes of benchmark items, as numbers of a vocabulary; 0 ends an item."""

    names: np.ndarray
    vocabulary: np.ndarray
    sequence: np.ndarray
    starts: np.ndarray  # where the suffixes that hold a window start in the sequence
    windows: np.ndarray  # words of that window
    item: np.ndarray
    short_words: np.ndarray  # first words of items shorter than a window
    order: np.ndarray  # all places of the sequence, in the order of the suffixes that start there

    @classmethod
    def of(cls, names: list[str], texts: list[str | None], window: int) -> Suffixes:
        found = W.find_words(pa.array(texts, pa.string()))
        vocabulary, numbers = np.unique(found.hashes, return_inverse=True)
        count = found.per_text
        at = np.arange(len(numbers)) + found.text_of()  # one end mark after each item
        sequence = np.zeros(len(numbers) + len(names) + 1, np.int64)
        sequence[at] = numbers + 1
        item = found.text_of()
        width = np.minimum(count, window)[item]
        left = found.first[1:][item] - np.arange(len(numbers))
        chosen = left >= width
        return cls(
            np.array(names, object), vocabulary, sequence, at[chosen], width[chosen], item[chosen],
            np.unique(sequence[at[chosen & (width < window)]]),
            suffix_array(sequence, len(sequence)),
        )

    def longest_from(self, sequence: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Length of the longest match of any item with the sequence from each of the places on."""
        own, other = Stretches(self.sequence), Stretches(sequence)
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.order))
        while (open_ := low < high).any():
            middle = (low + high) >> 1
            place = self.order[np.minimum(middle, len(self.order) - 1)]
            shared = other.shared(starts, own, place)
            below = self.sequence[place + shared] < sequence[starts + shared]
            low, high = np.where(open_ & below, middle + 1, low), np.where(open_ & ~below, middle, high)
        beside = [self.order[np.clip(low + k, 0, len(self.order) - 1)] for k in (-1, 0)]
        return np.maximum(*[other.shared(starts, own, place) for place in beside])

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Vocabulary numbers of words, 0 for words that no item has."""
        out = np.zeros(len(hashes), np.int64)
        if not len(self.vocabulary):
            return out
        seen = np.zeros(1 << 20, bool)
        seen[self.vocabulary >> np.uint64(44)] = True
        maybe = np.flatnonzero(seen[hashes >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
        out[maybe] = np.where(self.vocabulary[place] == hashes[maybe], place + 1, 0)
        return out


def suffix_array(sequence: np.ndarray, longest: int) -> np.ndarray:
    """Order of all suffixes of a sequence of numbers below 2**31, equal up to ``longest`` numbers counting as ties.

    The first sort covers as many numbers as fit in 62 bits; each further one doubles the length.
    """
    bits = max(1, int(sequence.max(initial=0)).bit_length())
    length = max(1, 62 // bits)
    padded = np.concatenate([sequence, np.zeros(length, np.int64)])
    key = np.zeros(len(sequence), np.int64)
    for k in range(length):
        key = (key << bits) | padded[k : k + len(sequence)]
    while True:
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[False], np.diff(key[order]) != 0])
        rank = np.empty(len(sequence), np.int64)
        rank[order] = np.cumsum(new)
        if length >= longest or not len(order) or rank[order[-1]] == len(order) - 1:
            return order
        later = np.zeros(len(sequence), np.int64)
        later[: max(0, len(sequence) - length)] = rank[length:] + 1
        key = rank * (len(sequence) + 1) + later
        length *= 2


def _bound(sequence, order, depth, low, high, wanted, after) -> np.ndarray:
    """First place in each range of the suffix array whose number at ``depth`` isn't below (or ``after``: is above) the wanted one."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        here = sequence[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(sequence) - 1)]
        go = (here <= wanted) if after else (here < wanted)
        low = np.where(open_ & go, middle + 1, low)
        high = np.where(open_ & ~go, middle, high)
    return low


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the ranges, and the number of the range that each belongs to."""
    size = high - low
    which = np.repeat(np.arange(len(low)), size)
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + low[which], which


def search(found: W.Words, wanted: Suffixes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which words are hit, pairs of text and item, and the longest match of each text."""
    hit = np.zeros(len(found.hashes), bool)
    longest = np.zeros(len(found.first) - 1, np.int64)
    nothing = hit, np.zeros(0, np.int64), np.zeros(0, np.int64), longest
    numbers = wanted.numbers(found.hashes)
    text = found.text_of()
    # Runs of words that items have. Only a run that can hold a window is worth sorting.
    known = numbers > 0
    begins = known & np.concatenate([[True], ~known[:-1] | (text[1:] != text[:-1])])[: len(known)]
    run = np.cumsum(begins) - 1
    if not known.any():
        return nothing
    size = np.bincount(run[known])
    worth = size >= window
    if len(wanted.short_words):
        worth[run[known & np.isin(numbers, wanted.short_words)]] = True
    kept = np.flatnonzero(known & worth[np.maximum(run, 0)])
    if not len(kept):
        return nothing
    ends = np.concatenate([np.diff(run[kept]) != 0, [True]])
    at = np.arange(len(kept)) + np.cumsum(ends) - ends
    sequence = np.zeros(at[-1] + 2, np.int64)
    sequence[at] = numbers[kept]
    word = np.zeros(len(sequence), np.int64)
    word[at] = kept
    order = suffix_array(sequence, window)

    low = np.zeros(len(wanted.starts), np.int64)
    high = np.full(len(wanted.starts), len(order))
    active = np.arange(len(wanted.starts))
    change = np.zeros(len(hit) + 1, np.int64)
    pairs: list[np.ndarray] = []
    full: list[np.ndarray] = []  # places in the sequence where a window of full length starts
    depth = 0
    while len(active):
        goal = wanted.sequence[wanted.starts[active] + depth]
        first = _bound(sequence, order, depth, low, high, goal, False)
        last = _bound(sequence, order, depth, first, high, goal, True)
        depth += 1
        going = (goal > 0) & (first < last)
        active, low, high = active[going], first[going], last[going]
        # The windows that have just become whole need no further search.
        done = wanted.windows[active] == depth
        whole = np.flatnonzero(done)
        if not len(whole):
            continue
        ranges, which = np.unique(np.stack([low[whole], high[whole]], 1), axis=0, return_inverse=True)
        which = which.ravel()
        places, range_of = _spread(ranges[:, 0], ranges[:, 1])
        word_at = word[order[places]]
        np.maximum.at(longest, text[word_at], depth)
        np.add.at(change, word_at, 1)
        np.add.at(change, word_at + depth, -1)
        held = np.unique(np.stack([which, wanted.item[active[whole]]], 1), axis=0)
        texts = np.unique(np.stack([range_of, text[word_at]], 1), axis=0)
        low_item = np.searchsorted(held[:, 0], texts[:, 0], side="left")
        high_item = np.searchsorted(held[:, 0], texts[:, 0], side="right")
        items, text_row = _spread(low_item, high_item)
        pairs.append(np.unique(np.stack([texts[text_row, 1], held[items, 1]], 1), axis=0))
        if depth == window:
            full.append(order[places])
        active, low, high = active[~done], low[~done], high[~done]
    if full:
        starts = np.unique(np.concatenate(full))
        np.maximum.at(longest, text[word[starts]], wanted.longest_from(sequence, starts))
    hit = np.cumsum(change[:-1]) > 0
    both = np.unique(np.concatenate(pairs), axis=0) if pairs else np.zeros((0, 2), np.int64)
    return hit, both[:, 0], both[:, 1], longest


def _lists(owner: np.ndarray, count: int, values: pa.Array) -> pa.Array:
    """A list column: value k belongs to row ``owner[k]``; owners are in order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(count + 1)).astype(np.int32)), values)


def _pass(wanted, window: int, last: bool):
    """One block of items against all documents; earlier passes' findings are merged in."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes: Suffixes = wanted.value
        for batch in batches:
            for part in W.slices(batch, "text", SHARD_BYTES):
                found = W.find_words(part.column("text"))
                hit, text, item, longest = search(found, suffixes, window)
                names = suffixes.names[item]
                named = np.array([name is not None for name in names], bool)
                text, names = text[named], names[named]
                owner = found.text_of()
                if "spans" in part.schema.names:
                    hit, text, names, longest = _merge(part, found, hit, text, names, longest)
                edge = np.concatenate([[True], owner[1:] != owner[:-1]])[: len(hit)]
                begin = np.flatnonzero(hit & (edge | ~np.concatenate([[False], hit[:-1]])[: len(hit)]))
                end = np.flatnonzero(hit & (np.concatenate([edge[1:], [True]])[: len(hit)] | ~np.concatenate([hit[1:], [False]])[: len(hit)])) + 1
                shift = found.first[:-1][owner[begin]]
                spans = pa.StructArray.from_arrays([pa.array(begin - shift), pa.array(end - shift)], ["start", "stop"])
                columns = {"id": part.column("id")} | ({} if last else {"text": part.column("text")})
                columns |= {
                    "n_words": pa.array(found.per_text),
                    "spans": _lists(owner[begin], part.num_rows, spans),
                    "items": _lists(text, part.num_rows, pa.array(names, pa.string())),
                    "longest": pa.array(longest),
                }
                yield pa.record_batch(list(columns.values()), list(columns))

    return find


def _merge(part, found, hit, text, names, longest):
    """Add what an earlier pass found in the same documents."""
    earlier = part.column("spans").to_pylist()
    for row, spans in enumerate(earlier):
        for span in spans:
            hit[found.first[row] + span["start"] : found.first[row] + span["stop"]] = True
    pairs = {(int(t), n) for t, n in zip(text, names)}
    pairs |= {(row, n) for row, items in enumerate(part.column("items").to_pylist()) for n in items}
    ordered = sorted(pairs)
    return (
        hit, np.array([t for t, _ in ordered], np.int64), np.array([n for _, n in ordered], object),
        np.maximum(longest, part.column("longest").to_numpy()),
    )


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 10,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """One row per document: the benchmark passages in it.

    * ``n_words``: words of the document,
    * ``spans``: the words that lie in an occurrence of a window, as ``start`` (first word) and ``stop`` (after the last),
    * ``items``: ids, as text, of the items that have an occurring window, each once,
    * ``longest``: words of the longest verbatim match between the document and an item, 0 without one.

    A missing or empty text has no words and no findings; an item without
    words finds nothing.  One without an id is only missing in ``items``.  Repeated rows each get their own result.
    Words are compared by 64-bit hashes.
    """
    named = items.select(F.col(item_column).cast("string").alias("name"), F.col(item_text_column).alias("text"))
    named = named.where("text IS NOT NULL").distinct()
    size = named.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = max(1, -(-int(size) // block_bytes))
    out = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    for number in range(blocks):
        block = named.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == number).orderBy("name", "text").toArrow()
        wanted = Suffixes.of(block["name"].to_pylist(), block["text"].to_pylist(), window)
        last = number == blocks - 1
        schema = StructType([out.schema[c] for c in ("id", "text")[: 1 if last else 2]] + StructType.fromDDL(FOUND).fields)
        out = out.mapInArrow(_pass(docs.sparkSession.sparkContext.broadcast(wanted), window, last), schema)
        if not last:
            # Each block is done with before the next one is sent.
            out = materialize(out)
    return out.withColumn("items", F.array_distinct("items")).withColumnRenamed("id", id_column)


def remove_contaminated(docs: DataFrame, items: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents in which no benchmark passage occurs, with all their columns.

    Every row is judged by its own text, whatever its id.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    return find_passages(rows, items, "row").where(F.size("spans") == 0).select("row.*")
