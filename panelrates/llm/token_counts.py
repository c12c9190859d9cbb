"""Count the tokens that a unigram model cuts texts into.

The most likely segmentation of a word is found letter by letter: the best
score up to a letter comes from the best score before the piece that ends
there.  Words with a common beginning share these scores, so the different
words of a slice of documents form a trie, and each node is scored once.  The
node at which a word ends holds its number of tokens.  Short words are many and
are scored level by level, all nodes of a level at once.  Long ones, such as
whole texts in scripts without spaces, are few and are walked one after the
other in alphabetical order, each from where it leaves the one before.

The vocabulary is that of a public SentencePiece file.  It lists its pieces in
order of merging, without probabilities; a piece's probability is taken from
its place in the list by Zipf's law.  A character that no sequence of pieces
covers counts one token for each of its bytes.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrates.llm import words as W

SLICE_BYTES = 4 << 20
LONG = 64  # bytes; longer words are walked one by one
STRETCH = 1 << 18  # bytes of a long word whose pieces are sought at once
SPACE_MARK = "▁"
BYTE_SCORE = -30.0
_codes = np.arange(256)
SPACE = (_codes == 32) | ((_codes >= 9) & (_codes <= 13))


@dataclass
class Vocabulary:
    """Hashes of the pieces by length in bytes, and the score of each; hashes of the beginnings of longer pieces."""

    by_length: dict[int, tuple[np.ndarray, np.ndarray]]
    beginnings: dict[int, np.ndarray]

    @classmethod
    def of(cls, pieces: list[str]) -> Vocabulary:
        """Pieces from the most to the least frequent; of equal ones the first counts."""
        scores: dict[bytes, float] = {}
        for rank, piece in enumerate(pieces):
            if piece:
                scores.setdefault(piece.encode(), -float(np.log(rank + 2.7)))
        lengths: dict[int, list[bytes]] = {}
        for piece in scores:
            lengths.setdefault(len(piece), []).append(piece)
        table = {}
        for length, own in lengths.items():
            text = np.frombuffer(b"".join(own), np.uint8)
            starts = np.arange(len(own)) * length
            hashes = _rolled(text, starts, length)
            order = np.argsort(hashes)
            table[length] = hashes[order], np.array([scores[own[k]] for k in order])
        beginnings = {}
        for length in range(1, max(lengths, default=1)):
            own = sorted({piece[:length] for piece in scores if len(piece) > length})
            beginnings[length] = np.sort(_rolled(np.frombuffer(b"".join(own), np.uint8), np.arange(len(own)) * length, length))
        return cls(dict(sorted(table.items())), beginnings)

    @classmethod
    def from_sentencepiece(cls, path: str) -> Vocabulary:
        """The ordinary pieces of a SentencePiece model file."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        special = lambda k: model.IsControl(k) or model.IsUnknown(k) or model.IsByte(k) or model.IsUnused(k)
        return cls.of([model.IdToPiece(k) for k in range(model.GetPieceSize()) if not special(k)])

    def scores(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Score of each hashed string of this length, minus infinity for one that is no piece."""
        known, score = self.by_length[length]
        place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        return np.where(known[place] == hashes, score[place], -np.inf)

    def steps(self, text: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, size and score of all pieces and single bytes that start in a stretch of the text, in order of their starts."""
        at = np.arange(low, high)
        found = [(at, np.ones(len(at), np.int64), np.full(len(at), BYTE_SCORE))]
        longest = max(self.by_length, default=0)
        power, _ = W.powers(longest)
        total = np.zeros(len(at), np.uint64)
        for length in range(1, longest + 1):
            inside = at + length <= len(text)
            at = at[inside]
            total = total[inside] + text[at + length - 1] * power[length - 1]
            hashes = W.mixed(total)
            if length in self.by_length:
                score = self.scores(hashes, length)
                hit = score > -np.inf
                found.append((at[hit], np.full(hit.sum(), length), score[hit]))
            if length < longest:
                known = self.beginnings[length]
                going = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
                at, total = at[going], total[going]
        start, size, score = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(start, kind="stable")
        return start[order], size[order], score[order]


def _rolled(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    power, _ = W.powers(length)
    out = np.zeros(len(starts), np.uint64)
    for k in range(length):
        out += text[starts + k] * power[k]
    return W.mixed(out)


def count_words(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Number of tokens of each word, a span of bytes."""
    tokens = np.zeros(len(starts), np.int64)
    long = ends - starts > LONG
    for some, count in ((~long, _count_by_level), (long, _count_in_order)):
        if some.any():
            tokens[some] = count(text, starts[some], ends[some], vocabulary)
    return tokens


def _count_in_order(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> list[int]:
    """Tokens of long words, walking their trie depth first.

    ``score`` and ``count`` hold the best score and its tokens for every node
    on the way to the current place.
    """
    words = [text[a:b] for a, b in zip(starts, ends)]
    longest = max(vocabulary.by_length, default=1)
    tokens = [0] * len(words)
    score, count = array("d", [0.0]), array("q", [0])
    before = text[:0]
    for k in sorted(range(len(words)), key=lambda k: words[k].tobytes()):
        word = words[k]
        least = min(len(before), len(word))
        differs = before[:least] != word[:least]
        shared = int(differs.argmax()) if differs.any() else least
        del score[shared + 1 :], count[shared + 1 :]
        score.extend(array("d", [-np.inf]) * (len(word) - shared))
        count.extend(array("q", [0]) * (len(word) - shared))
        # Pieces that start in the shared beginning may end after it.
        for low in range(max(0, shared - longest), len(word), STRETCH):
            steps = vocabulary.steps(word, low, min(low + STRETCH, len(word)))
            for start, size, gain in zip(*(x.tolist() for x in steps)):
                reached = score[start] + gain
                if reached > score[start + size]:
                    score[start + size] = reached
                    count[start + size] = count[start] + 1
        tokens[k] = count[len(word)]
        before = word
    return tokens


def _count_by_level(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Tokens of short words.

    Level d of the trie has one node for each
    different beginning of d bytes; ``node`` holds the node that each word is
    at, and the words that have ended drop out.
    """
    length = ends - starts
    longest = max(vocabulary.by_length, default=1)
    order = np.argsort(-length, kind="stable")
    starts, length = starts[order], length[order]
    tokens = np.zeros(len(order), np.int64)
    node = np.zeros(len(order), np.int64)
    # For the latest levels: best score and tokens of each node, and the node of each word.
    levels = [(np.zeros(1), np.zeros(1, np.int64), node)]
    alive = len(order)
    for depth in range(1, int(length.max(initial=0)) + 1):
        alive = int(np.searchsorted(-length, -depth, side="right"))
        begin = starts[:alive]
        letter = text[begin + depth - 1]
        _, first, node = np.unique(node[:alive] * 256 + letter, return_index=True, return_inverse=True)
        # One word stands for each node.
        before = levels[-1]
        parent = before[2][first]
        score, count = before[0][parent] + BYTE_SCORE, before[1][parent] + 1
        for size in vocabulary.by_length:
            if size > depth:
                break
            piece = vocabulary.scores(_rolled(text, begin[first] + depth - size, size), size)
            hit = np.flatnonzero(piece > -np.inf)
            if not len(hit):
                continue
            earlier = levels[-size]
            ancestor = earlier[2][first[hit]]
            new = earlier[0][ancestor] + piece[hit]
            better = new > score[hit]
            score[hit[better]] = new[better]
            count[hit[better]] = earlier[1][ancestor[better]] + 1
        levels = [*levels[-longest:], (score, count, node)]
        done = length[:alive] == depth
        tokens[:alive][done] = count[node[done]]
    out = np.empty_like(tokens)
    out[order] = tokens
    return out


def count_texts(texts: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Words and tokens of each text; words end at white space and begin with the vocabulary's space mark."""
    raw, offsets = W.text_bytes(texts)
    inside = ~SPACE[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])[: len(raw)]))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]])[: len(raw)])) + 1
    _, first, which = np.unique(W.span_hashes(raw, starts, ends), return_index=True, return_inverse=True)
    mark = SPACE_MARK.encode()
    marked = b"".join(mark + raw[a:b].tobytes() for a, b in zip(starts[first], ends[first]))
    size = ends[first] - starts[first] + len(mark)
    stop = np.cumsum(size)
    tokens = count_words(np.frombuffer(marked, np.uint8), stop - size, stop, vocabulary)[which]
    place = np.searchsorted(starts, offsets)
    total = np.concatenate([[0], np.cumsum(tokens)])
    return np.diff(place), total[place[1:]] - total[place[:-1]]


def count_tokens(
    docs: DataFrame, vocabulary_file: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id, n_words, n_tokens`` of every row. A missing or empty text has neither.

    The vocabulary file defaults to ``piece_bpe_32k.model`` in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held = docs.sparkSession.sparkContext.broadcast(Vocabulary.from_sentencepiece(path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text", SLICE_BYTES):
                words, tokens = count_texts(part.column("text"), held.value)
                yield pa.record_batch([part.column("id"), pa.array(words), pa.array(tokens)], ["id", "n_words", "n_tokens"])

    kind = docs.schema[id_column].dataType.simpleString()
    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(count, f"id {kind}, n_words bigint, n_tokens bigint").withColumnRenamed("id", id_column)
