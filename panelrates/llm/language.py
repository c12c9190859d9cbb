"""Tell the language of texts with string kernels.

Two texts are as alike as the share of n-grams, of one to four bytes, that both
have at all (a blended spectrum kernel of presence bits, scaled so that a text
has likeness 1 to itself).  Every text is described by its likeness to some
landmark texts of all languages (Nyström's method), and kernel ridge regression
fits one line per language on these descriptions.

A text's scores are a product of three matrices: which n-grams it has, which
n-grams each landmark has, and the landmarks' coefficients for each language.
The last two are multiplied once, so scoring a batch of texts is one sparse
product, however many landmarks there are.

Upper-case ASCII letters count as lower-case ones, and every other ASCII
character than a letter as a space.  N-grams are told apart by a hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrates.llm import words as W

UNKNOWN = "und"
LONGEST = 4  # bytes of an n-gram
BITS = 18  # of an n-gram's hash
_codes = np.arange(256)
_LETTER = np.where((W.LOWER >= ord("a")) & (W.LOWER <= ord("z")) | (_codes > 127), W.LOWER, 32).astype(np.uint32)
_ODD = np.uint32(0x9E3779B1)


def spectra(texts: pa.Array) -> Iterator[np.ndarray]:
    """The different n-grams of each text, as hashes."""
    raw, edges = W.text_bytes(texts)
    code = letters = _LETTER[raw]
    hashes = []
    for n in range(1, LONGEST + 1):
        if n > 1:
            code = (code[:-1] << np.uint32(8)) | letters[n - 1 :]
        hashes.append((((code + np.uint32(n)) * _ODD) >> np.uint32(32 - BITS)).astype(np.int32))
    last = np.empty(1 << BITS, np.int32)
    for begin, end in zip(edges[:-1], edges[1:]):
        found = np.concatenate([h[begin : max(begin, end - n)] for n, h in enumerate(hashes)])
        # Of equal n-grams, the one written last stays.
        turn = np.arange(len(found), dtype=np.int32)
        last[found] = turn
        yield found[last[found] == turn]


@dataclass
class Model:
    languages: list[str]
    # For each n-gram its weight in each language's line, and in the last column whether any landmark has it.
    weights: np.ndarray
    slope: float = 1.0

    def values(self, texts: pa.Array) -> np.ndarray:
        """The line of each language at each text."""
        out = np.empty((len(texts), self.weights.shape[1]), np.float32)
        for k, found in enumerate(spectra(texts)):
            out[k] = self.weights[found].sum(0)
        return out[:, :-1] / np.sqrt(np.maximum(out[:, -1:], 1))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _shares(self.values(texts) * self.slope)


def _shares(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def _sample(docs: DataFrame, id_column: str, text_column: str, language_column: str, most: int) -> DataFrame:
    """``lang, turn, text``: up to ``most`` texts of each language, drawn by their ids.

    A hash of the ids thins out each language to about twice that number, so
    that no task sorts all of one; the texts drawn are fetched afterwards.
    """
    ids = docs.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(language_column).alias("lang"))
    sizes = ids.groupBy("lang").agg(F.count("*").alias("texts"))
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    few = ids.join(F.broadcast(sizes), "lang").where(place * F.col("texts") <= F.lit(2.0 * most * (1 << 30)))
    order = Window.partitionBy("lang").orderBy(place, "id")
    drawn = few.select("id", "lang", F.row_number().over(order).alias("turn")).where(F.col("turn") <= most)
    texts = docs.select(F.col(id_column).alias("id"), F.col(language_column).alias("lang"), F.col(text_column).alias("text"))
    # The sample is bounded, so it can go to every task.
    found = texts.join(F.broadcast(drawn), ["id", "lang"]).where(F.col("text").rlike(r"\p{L}"))
    return found.groupBy("lang", "text").agg(F.min("turn").alias("turn"))


def _landmark_spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch, "text"):
            yield pa.record_batch([part.column("lang"), pa.array(list(spectra(part.column("text"))), pa.list_(pa.int32()))], ["lang", "grams"])


def train(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    most: int = 1000,
    landmarks: int = 256,
    ridge: float = 1e-3,
) -> Model | None:
    """Fit the model on texts of known language.

    At most ``most`` texts of each language train it, a sample that depends on
    the ids only; the first of them, ``landmarks`` in all, are the landmarks.
    Rows without a language, without a text or without a letter are left out,
    and equal texts count once.  Without any row left there is no model.
    """
    sample = _sample(docs, id_column, text_column, language_column, most).repartition(16, F.xxhash64("text")).persist()
    try:
        languages = sorted(r["lang"] for r in sample.select("lang").distinct().collect())
        if not languages:
            return None
        each = max(2, landmarks // len(languages))
        first = sample.withColumn("turn", F.row_number().over(Window.partitionBy("lang").orderBy("turn", "text"))).where(F.col("turn") <= each)
        marks = [np.asarray(r["grams"]) for r in first.orderBy("lang", "turn").select("lang", "text").mapInArrow(_landmark_spectra, "lang string, grams array<int>").collect()]
        known, place = np.unique(np.concatenate(marks), return_inverse=True)
        held = np.zeros((1 << BITS, len(marks)), np.uint8)
        held[known[place], np.repeat(np.arange(len(marks)), [len(m) for m in marks])] = 1
        shared = held[known]
        row = np.full(1 << BITS, len(known), np.int32)
        row[known] = np.arange(len(known))
        sizes = np.array([len(m) for m in marks])
        sent = docs.sparkSession.sparkContext.broadcast((row, np.vstack([shared, np.zeros((1, len(marks)), np.uint8)])))

        def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            row, shared = sent.value
            for batch in batches:
                for part in W.slices(batch, "text"):
                    alike = []
                    for grams in spectra(part.column("text")):
                        at = row[grams]
                        alike.append(shared[at].sum(0, dtype=np.int32) / np.sqrt(max(1, np.count_nonzero(at < len(shared) - 1)) * sizes))
                    yield pa.record_batch([part.column("lang"), pa.array(alike, pa.list_(pa.float64()))], ["lang", "alike"])

        table = sample.select("lang", "text").mapInArrow(describe, "lang string, alike array<double>").toArrow()
    finally:
        sample.unpersist()
    alike = np.stack([np.asarray(v.values) for v in table["alike"]])
    among = (shared.T.astype(np.float32) @ shared.astype(np.float32)) / np.sqrt(np.outer(sizes, sizes))
    size, axes = np.linalg.eigh(among)
    root = axes * (1 / np.sqrt(np.maximum(size, 1e-6)))
    own = np.searchsorted(languages, table["lang"].to_pylist())
    aim = np.where(own[:, None] == np.arange(len(languages)), 1.0, -1.0)
    # Every language counts the same, however many texts it has.
    share = 1 / np.bincount(own, minlength=len(languages))[own]
    x = alike @ root
    lines = np.linalg.solve((x * share[:, None]).T @ x + ridge * np.eye(x.shape[1]), (x * share[:, None]).T @ aim)
    weights = np.zeros((1 << BITS, len(languages) + 1), np.float32)
    weights[known, :-1] = shared @ (root @ lines / np.sqrt(sizes)[:, None])
    weights[known, -1] = 1
    # The slope that makes the scores of the sample the likeliest.
    likely = lambda slope: (share * np.log(_shares(x @ lines * slope)[np.arange(len(own)), own] + 1e-9)).sum()
    return Model(languages, weights, max((1.0, 2.0, 3.0, 4.0, 6.0, 8.0), key=likely))


def predict(docs: DataFrame, model: Model | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, lang_pred, score`` of every row: the likeliest language and how likely it is.

    A text that is missing or has no letter gets ``und`` and 0, as every text
    does without a model.
    """
    chosen = docs.select(F.col(id_column), F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("_lettered"), F.col(text_column).alias("_text"))
    if model is None:
        return chosen.select(id_column, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    held = docs.sparkSession.sparkContext.broadcast(model)

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*held.value.languages, UNKNOWN], object)
        for batch in batches:
            for part in W.slices(batch, "_text"):
                lettered = part.column("_lettered").to_numpy(zero_copy_only=False)
                found = held.value.probabilities(part.column("_text"))
                best = np.where(lettered, found.argmax(1), len(names) - 1)
                score = np.where(lettered, found.max(1), 0).astype(np.float64)
                yield pa.record_batch([part.column(0), pa.array(names[best], pa.string()), pa.array(score)], [id_column, "lang_pred", "score"])

    return chosen.mapInArrow(tell, chosen.select(id_column).schema.add("lang_pred", "string").add("score", "double"))
