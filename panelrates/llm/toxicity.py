"""Score how toxic texts are with a string-kernel support vector machine.

The kernel compares two strings by the letter subsequences they share and
discounts gaps, so an insult with inserted, doubled or separated letters still
resembles the insult.  Comparing every text with every training text would be
too much work; instead each sentence is described by its likeness to a few
landmark strings (Nyström's method), and the machine is linear in those.

Landmarks are word beginnings and words that toxic training texts have far
more often than others.  A sentence is as like a landmark as its most similar
word.  A text counts with its most similar sentence, under a tolerant power of
the kernel, and with how densely it is set with sentences that hold the
landmark, under a strict one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrates.llm import words as W

SLICE_BYTES = 6 << 20
LENGTH = 3  # letters of a subsequence
DECAY = np.float32(0.5)  # factor for each letter that a subsequence spans
PIECE = 32  # bytes; longer words are compared in pieces that overlap by half
PREFIXES = (4, 5, 6)
TOLERANT, STRICT = 2, 10
DENSITY = 8
CONTRAST = 5  # a landmark is at least this many times as frequent in toxic texts
SURPRISE = 15  # and so much more frequent that chance is ruled out
START = ord("^")  # stands before each word, so that its beginning counts more

_codes = np.arange(256)
SPACE = (_codes == 32) | ((_codes >= 9) & (_codes <= 13))
ENDS_SENTENCE = np.isin(_codes, [ord(c) for c in ".!?\n"])
_letter = np.where((_codes >= 97) & (_codes <= 122), _codes - 97, 26 + _codes % 37)
LETTER_BIT = np.uint64(1) << _letter.astype(np.uint64)


@dataclass
class Pieces:
    """Words, or pieces of long ones, with the sentence each stands in and the text of each sentence."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sentence: np.ndarray
    text_of: np.ndarray
    texts: int


def _runs(inside: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of True that don't cross an edge."""
    ends = [np.flatnonzero(inside[:1]), np.flatnonzero(inside[-1:]) + len(inside)]
    change = np.concatenate([ends[0], np.flatnonzero(inside[1:] != inside[:-1]) + 1, ends[1]])
    cut = np.unique(edges[(edges > 0) & (edges < len(inside))])
    cut = cut[inside[cut] & inside[cut - 1]]
    both = np.sort(np.concatenate([change, cut, cut]))
    return both[::2], both[1::2]


def _without(text: np.ndarray, dropped: np.ndarray, *places: np.ndarray) -> tuple[np.ndarray, ...]:
    """The text without some bytes, and where places in it have moved to."""
    kept = np.ones(len(text), bool)
    kept[dropped] = False
    return text[kept], *[p - np.searchsorted(dropped, p) for p in places]


def find_pieces(texts: pa.Array) -> Pieces:
    """Cut texts into sentences and lower-case words without punctuation; letters that stand alone in a row form one word."""
    raw, edges = W.text_bytes(texts)
    closes = np.flatnonzero(ENDS_SENTENCE[raw])
    after = raw[np.minimum(closes + 1, len(raw) - 1)]
    closes = closes[(closes + 1 == len(raw)) | SPACE[after] | (raw[closes] == 10)]
    text, closes, edges = _without(W.LOWER[raw], np.flatnonzero(~(W.IN_WORD | SPACE)[raw]), closes, edges)
    starts, ends = _runs(~SPACE[text], edges)
    single = ends - starts == 1
    if (single[:-1] & single[1:]).any():
        owner = np.searchsorted(closes, starts) + np.searchsorted(edges, starts, side="right")
        near = np.flatnonzero(single[:-1] & single[1:] & (owner[:-1] == owner[1:]))
        size = starts[near + 1] - ends[near]
        gaps = np.repeat(ends[near] - np.cumsum(size) + size, size) + np.arange(size.sum())
        text, closes, edges = _without(text, gaps, closes, edges)
        starts, ends = _runs(~SPACE[text], edges)
    count = np.maximum(1, -(-(ends - starts) * 2 // PIECE) - 1)
    which = np.repeat(np.arange(len(starts)), count)
    step = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
    begin = starts[which] + step * (PIECE // 2)
    finish = np.minimum(begin + PIECE, ends[which])
    owner = np.searchsorted(edges, begin, side="right") - 1
    # Sentences also end with their text.
    number = np.searchsorted(closes, begin) + owner
    first = np.flatnonzero(np.diff(number, prepend=-1))
    sentence = np.repeat(np.arange(len(first)), np.diff(first, append=len(begin)))
    text_of = owner[first]
    return Pieces(text, begin, finish, sentence, text_of, len(texts))


def letters(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words as columns of bytes, padded with 0, each after a start mark."""
    length = ends - starts
    out = np.zeros((int(length.max(initial=0)) + 1, len(starts)), np.uint8)
    out[0] = START
    for k in range(1, len(out)):
        some = length >= k
        out[k, some] = text[starts[some] + k - 1]
    return out


def likeness(columns: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Gap-discounted number of common subsequences of three letters.

    ``other`` has a row per letter; its rows are single letters (one string for
    all columns) or as wide as ``columns`` (a string for each column).
    """
    width = columns.shape[1]
    total = np.zeros(width, np.float32)
    # Discounted common subsequences of one and of two letters up to a place in either string.
    ones = np.zeros((len(other) + 1, width), np.float32)
    twos = np.zeros_like(ones)
    square = DECAY * DECAY
    for row in columns:
        if not row.any():
            break
        match = ((other == row) & (row > 0)) * square
        total += np.einsum("ij,ij->j", match, twos[:-1])
        new_twos = match * ones[:-1] + DECAY * twos[1:] - square * twos[:-1]
        new_ones = match + DECAY * ones[1:] - square * ones[:-1]
        twos[1:], ones[1:] = new_twos, new_ones
        for b in range(2, len(other) + 1):
            twos[b] += DECAY * twos[b - 1]
            ones[b] += DECAY * ones[b - 1]
    return total


@dataclass
class Landmarks:
    names: list[bytes]
    least_shared: float = 0.8  # a word with fewer of a landmark's letters is unlike it
    floor: float = 0.5  # lower likeness counts as none

    def __post_init__(self) -> None:
        self.columns = [np.frombuffer(b"^" + n, np.uint8)[:, None] for n in self.names]
        self.own = np.array([likeness(c, c)[0] for c in self.columns], np.float32)
        self.bits = [np.bitwise_or.reduce(LETTER_BIT[np.frombuffer(n, np.uint8)]) for n in self.names]

    def of_words(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Likeness of words and landmarks where it isn't 0: word, landmark and value.

        A word that holds the whole landmark has the likeness 1, however long it is.
        """
        bits = np.zeros(len(starts), np.uint64)
        for k in range(int((ends - starts).max(initial=0))):
            some = np.flatnonzero(ends - starts > k)
            bits[some] |= LETTER_BIT[text[starts[some] + k]]
        order = np.argsort(ends - starts, kind="stable")
        found = []
        for k, (column, wanted) in enumerate(zip(self.columns, self.bits)):
            needed = self.least_shared * int(wanted).bit_count()
            some = order[np.bitwise_count(bits[order] & wanted) >= needed]
            for part in np.array_split(some, len(some) // 2048 + 1):
                if len(part):
                    value = np.minimum(likeness(letters(text, starts[part], ends[part]), column) / self.own[k], 1)
                    high = value >= self.floor
                    found.append((part[high], np.full(high.sum(), k), value[high]))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32)
        return tuple(np.concatenate(x) for x in zip(*found))

    def of_sentences(self, found: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the sentences that resemble any landmark, and their likeness to each."""
        hashes = W.span_hashes(found.text, found.starts, found.ends) if (found.ends[:-1] <= found.starts[1:]).all() else _overlapping(found)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        word, landmark, value = self.of_words(found.text, found.starts[first], found.ends[first])
        table = np.zeros((len(first), len(self.names)), np.float32)
        table[word, landmark] = value
        some = np.flatnonzero(table.any(1)[which])
        if not len(some):
            return np.zeros(0, np.int64), np.zeros((0, len(self.names)), np.float32)
        sentence = found.sentence[some]
        edges = np.flatnonzero(np.concatenate([[True], np.diff(sentence) != 0]))
        return sentence[edges], np.maximum.reduceat(table[which[some]], edges, axis=0)


def _overlapping(found: Pieces) -> np.ndarray:
    """Hashes of pieces of which some overlap: every other piece of a long word in a pass of its own."""
    out = np.empty(len(found.starts), np.uint64)
    late = np.zeros(len(out), bool)
    late[1:] = found.starts[1:] < found.ends[:-1]
    turn = np.zeros(len(out), bool)
    at = np.arange(len(out))
    turn = (at - np.maximum.accumulate(np.where(late, 0, at))) % 2 == 1
    for part in (~turn, turn):
        out[part] = W.span_hashes(found.text, found.starts[part], found.ends[part])
    return out


def describe(landmarks: Landmarks, texts: pa.Array) -> np.ndarray:
    """Two coordinates of each text for each landmark; powers and sums of a kernel are kernels too."""
    found = find_pieces(texts)
    sentence, alike = landmarks.of_sentences(found)
    owner = found.text_of[sentence]
    nearest = np.zeros((found.texts, len(landmarks.names)), np.float32)
    held = np.zeros_like(nearest)
    edges = np.flatnonzero(np.diff(owner, prepend=-1))
    if len(edges):
        nearest[owner[edges]] = np.maximum.reduceat(alike**TOLERANT, edges, axis=0)
        held[owner[edges]] = np.add.reduceat(alike**STRICT, edges, axis=0)
    words = np.bincount(found.text_of[found.sentence], minlength=found.texts)
    return np.hstack([nearest, held * (DENSITY / np.sqrt(words + 20))[:, None]])


@dataclass
class Model:
    landmarks: Landmarks
    weights: np.ndarray  # for the coordinates that ``describe`` gives
    bias: float
    slope: float
    shift: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        margin = describe(self.landmarks, texts) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts of a slice have each word and each beginning of a word.

    Strings that no toxic text of the slice has are counted too: toxic texts elsewhere may have them.
    """
    for batch in batches:
        for part in W.slices(batch, "text", W.SLICE_BYTES):
            found = find_pieces(part.column("text"))
            toxic = part.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
            owner = found.text_of[found.sentence]
            seen: list[tuple] = []
            whole = found.ends - found.starts
            for length in (*PREFIXES, PIECE // 2):
                some = np.flatnonzero((whole >= length) if length in PREFIXES else (whole >= PREFIXES[0]) & (whole <= length))
                ends = found.starts[some] + length if length in PREFIXES else found.ends[some]
                piece = _overlapping(Pieces(found.text, found.starts[some], ends, *[None] * 3))
                keys, first, at = np.unique(piece, return_index=True, return_inverse=True)
                pairs = np.unique(owner[some] * len(keys) + at)
                at, bad = pairs % max(1, len(keys)), toxic[pairs // max(1, len(keys))]
                names = [found.text[a:b].tobytes() for a, b in zip(found.starts[some][first], ends[first])]
                seen.append((names, np.bincount(at[bad], minlength=len(keys)), np.bincount(at[~bad], minlength=len(keys))))
            for names, bad, good in seen:
                yield pa.record_batch([pa.array(names, pa.binary()), pa.array(bad), pa.array(good)], ["name", "toxic", "other"])


def choose_landmarks(labelled: DataFrame, number: int = 40, alike: float = 0.6) -> Landmarks:
    """The strings that tell toxic texts best from others, leaving out those much like a better one.

    Without texts of both labels there are none.
    """
    counts = labelled.groupBy("toxic").count().collect()
    sizes = {bool(r["toxic"]): r["count"] for r in counts}
    if len(sizes) < 2:
        return Landmarks([])
    seen = labelled.mapInArrow(_candidates, "name binary, toxic bigint, other bigint")
    seen = seen.groupBy("name").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    bad, good = F.col("toxic") / sizes[True], (F.col("other") + 0.5) / sizes[False]
    surprise = F.col("toxic") * F.log(bad / good)
    telling = seen.where((bad >= CONTRAST * good) & (surprise >= SURPRISE))
    best = telling.orderBy(surprise.desc(), F.length("name").desc(), "name").limit(number * 12)
    chosen: list[bytes] = []
    for row in best.collect():
        name = bytes(row["name"])
        if chosen:
            known = Landmarks(chosen, 0.0, 0.0)
            text = np.frombuffer(name, np.uint8)
            if known.of_words(text, np.array([0]), np.array([len(name)]))[2].max(initial=0) > alike:
                continue
        chosen.append(name)
        if len(chosen) == number:
            break
    return Landmarks(chosen)


def _described(landmarks: Landmarks):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text", SLICE_BYTES):
                out = describe(landmarks, part.column("text"))
                ends = np.arange(len(out) + 1, dtype=np.int32) * out.shape[1]
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel().astype(np.float32)))
                yield pa.record_batch([part.column("toxic"), lists], ["toxic", "features"])

    return rows


def fit_machine(features: np.ndarray, toxic: np.ndarray, landmarks: Landmarks, cost: float = 10.0) -> Model:
    """A linear machine on Nyström's coordinates, by Newton steps on the squared hinge loss, then a logistic curve."""
    names = landmarks.names
    text = np.frombuffer(b"".join(names), np.uint8)
    ends = np.cumsum([len(n) for n in names])
    a, b, value = Landmarks(names, 0.0, 0.0).of_words(text, ends - [len(n) for n in names], ends)
    among = np.eye(len(names))
    among[a, b] = value
    root = np.zeros((2 * len(names), 2 * len(names)))
    for k, power in enumerate((TOLERANT, STRICT)):
        size, axes = np.linalg.eigh(((among + among.T) / 2) ** power)
        block = slice(k * len(names), (k + 1) * len(names))
        root[block, block] = axes @ np.diag(1 / np.sqrt(np.maximum(size, 0.05))) @ axes.T
    x = np.hstack([features @ root, np.ones((len(features), 1))])
    y = np.where(toxic, 1.0, -1.0)
    balance = cost * np.where(toxic, (~toxic).sum() / toxic.sum(), 1.0) ** 0.5
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        weighed = x[inside] * balance[inside, None]
        new = np.linalg.solve(ridge + weighed.T @ x[inside], weighed.T @ y[inside])
        if np.allclose(new, w):
            break
        w = new
    margin = x @ w
    curve = np.array([1.0, 0.0])
    z = np.stack([margin, np.ones(len(margin))], 1)
    aim = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ curve, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + 1e-3 * np.eye(2), z.T @ (p - aim) + 1e-3 * curve)
        curve = curve - step
        if np.abs(step).max() < 1e-6:
            break
    return Model(landmarks, root @ w[:-1], float(w[-1]), float(curve[0]), float(curve[1]))


def train(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", most: int = 20_000, landmarks: int = 40
) -> Model | None:
    """Fit the model on the documents that ``labels`` (id and ``toxic``) marks.

    At most ``most`` labels are used, a sample that depends on the ids only.
    It is drawn before any text is read, so only the sampled texts are moved.
    Rows without a label are left out, equal texts with equal labels count
    once, and missing texts count as empty.  There is no model if the texts have
    one label only, or if no string tells those of one label from the others.
    """
    drawn = labels.where("toxic IS NOT NULL").select(F.col(id_column).alias("id"), F.col("toxic").cast("boolean").alias("toxic"))
    drawn = drawn.orderBy(F.xxhash64("id"), "toxic").limit(most)
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    # The sample is bounded, so it can go to every task.
    sample = texts.join(F.broadcast(drawn), "id").select("text", "toxic").distinct().repartition(16, F.xxhash64("text")).persist()
    try:
        marks = choose_landmarks(sample, landmarks)
        if not marks.names:
            return None
        table = sample.mapInArrow(_described(marks), "toxic boolean, features array<float>").toArrow()
    finally:
        sample.unpersist()
    features = np.array(table["features"].to_pylist(), np.float64)
    return fit_machine(features, table["toxic"].to_numpy(), marks)


def score(docs: DataFrame, model: Model | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, score`` of every row; 0 is harmless, 1 toxic.

    A missing or empty text gets the score of a text without suspicious words.
    Without a model nothing is known of any text, and all get 0.5.
    """
    if model is None:
        return docs.select(F.col(id_column), F.lit(0.5).alias("score"))
    held = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "_text", SLICE_BYTES):
                kept = [c for c in part.schema.names if c != "_text"]
                yield pa.record_batch([*[part.column(c) for c in kept], pa.array(held.value.scores(part.column("_text")))], [*kept, "score"])

    chosen = docs.select(F.col(id_column), F.col(text_column).alias("_text"))
    return chosen.mapInArrow(rate, chosen.drop("_text").schema.add("score", "double"))


def remove_toxic(docs: DataFrame, model: Model | None, text_column: str = "text", threshold: float = 0.7) -> DataFrame:
    """The rows whose text scores below the threshold, with all their columns.

    Every row is judged by its own text, whatever its id.  Without a model all
    rows stay, unless the threshold is 0.5 or less.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    return score(rows, model, "row").where(F.col("score") < threshold).select("row.*")
