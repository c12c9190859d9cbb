"""Documents whose word 5-gram sets have a Jaccard similarity of 0.8 or more.

MinHash signatures are cut into bands; documents that agree on a whole band
meet in a bucket, and every pair that meets is verified on its full n-gram
sets.  Pairs are compared and counted inside the tasks and never written out:
each document gets the number of texts it is similar to, and the group of
documents that such links connect.

Keeping the work in proportion to the input:

* Documents with the same words form one class, and only one of each class
  takes part, so any number of copies costs as much as one text.
* Buckets with the same members are processed once.
* A pair that meets in several buckets is compared in the first of them only.
* A large bucket is cut into blocks of a bounded number of texts and bytes, and
  pairs of blocks go to separate tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrates.llm import words as W
from panelrates.llm.components import connected_components
from panelrates.sources.store import materialize

BLOCK_TEXTS = 2048
BLOCK_BYTES = 4 << 20


def choose_bands(threshold: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows that find a pair at the threshold with at least the target recall.

    More rows per band mean fewer needless meetings; the number of rows is the
    largest whose bands fit in the number of hashes.
    """
    best = None
    for rows in range(1, most_hashes + 1):
        meet = threshold**rows
        bands = 1 if meet >= 1 else max(1, math.ceil(math.log(1 - recall) / math.log(1 - meet)))
        if bands * rows <= most_hashes:
            best = (bands, rows)
    if best is None:
        raise ValueError(f"{most_hashes} hashes cannot reach a recall of {recall} at {threshold}")
    return best


def signatures(docs: DataFrame, id_column: str, text_column: str, n: int, bands: int, rows: int, seed: int = 1) -> DataFrame:
    """``id, words_key, bands, bytes`` of every document; ``bytes`` is the length of its text.

    ``words_key`` is equal for texts with the same words in the same order, and
    missing, as ``bands`` is, for a text without words.
    """
    rng = np.random.default_rng(seed)
    factors = rng.integers(1, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                found = W.find_words(part.column("text"))
                grams, first = W.ngrams(found, n)
                some = np.flatnonzero(np.diff(first) > 0)
                none = np.flatnonzero(np.diff(first) == 0)
                if len(none):
                    empty = [pa.nulls(len(none), column.type) for column in SIGNED]
                    yield pa.record_batch([part.column("id").take(pa.array(none)), *empty], ["id", *SIGNED.names])
                if not len(some):
                    continue
                starts = first[:-1][some]
                short = (grams >> np.uint64(32)).astype(np.uint32)
                keys = np.empty((len(some), bands), np.uint64)
                for band in range(bands):
                    joined = np.full(len(some), band + 1, np.uint64)
                    for k in range(band * rows, band * rows + rows):
                        least = np.minimum.reduceat(short * factors[k] + shifts[k], starts)
                        joined = W.mixed(joined + least)
                    keys[:, band] = joined
                yield pa.record_batch(
                    [
                        part.column("id").take(pa.array(some)),
                        words_keys(found, some),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(0, keys.size + 1, bands, dtype=np.int32)), pa.array(keys.ravel().view(np.int64))
                        ),
                        pc.binary_length(part.column("text")).take(pa.array(some)).cast(pa.int64()),
                    ],
                    ["id", *SIGNED.names],
                )

    kind = docs.schema[id_column].dataType.simpleString()
    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(sign, f"id {kind}, words_key binary, bands array<bigint>, bytes bigint")


def words_keys(found: W.Words, chosen: np.ndarray) -> pa.Array:
    """A 128-bit key of the words of each chosen text."""
    pair = np.stack([W.sequence_hashes(found, 0x2545F4914F6CDD1D)[chosen], W.sequence_hashes(found, 0xA0761D6478BD642F)[chosen]], 1)
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(chosen), [None, pa.py_buffer(np.ascontiguousarray(pair))]).cast(pa.binary())


def _with_words_key(docs: DataFrame, row: Column, text_column: str) -> DataFrame:
    """``row, words_key`` of every document, the key as in ``signatures``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "_text"):
                found = W.find_words(part.column("_text"))
                keys = pc.if_else(pa.array(found.per_text > 0), words_keys(found, np.arange(part.num_rows)), None)
                yield pa.record_batch([part.column("row"), keys], ["row", "words_key"])

    chosen = docs.select(row.alias("row"), F.col(text_column).alias("_text"))
    return chosen.mapInArrow(add, chosen.drop("_text").schema.add("words_key", "binary"))


def _compare(n: int, threshold: float):
    """Count the verified links of one pair of blocks and join what they connect."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        found = W.find_words(table.column("text").combine_chunks() if table.num_rows else pa.array([], pa.string()))
        keys = table.column("words_key").to_pylist()
        # A repeated row comes twice.
        rows = list({key: i for i, key in enumerate(keys)}.values())
        grams, first = W.ngrams(found, n)
        sets = [np.unique(grams[first[i] : first[i + 1]]) for i in rows]
        sizes = np.array([len(s) for s in sets])
        if len(rows) < 2:
            return RESULT.empty_table()
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        vocabulary, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        bands = np.stack([np.asarray(table.column("bands")[i].values) for i in rows])
        band = table.column("band")[0].as_py()
        side = table.column("side").to_numpy()[rows]
        crossing = table.column("left")[0].as_py() != table.column("right")[0].as_py()
        links = np.zeros(len(rows), np.int64)
        root = np.arange(len(rows))
        present = np.zeros(len(vocabulary), bool)
        for i in range(len(rows) - 1):
            rest = np.arange(i + 1, len(rows))
            if crossing:
                rest = rest[side[rest] != side[i]]
            ratio = np.minimum(sizes[rest], sizes[i]) / np.maximum(sizes[rest], sizes[i])
            rest = rest[ratio >= threshold]
            rest = rest[(bands[rest] == bands[i]).argmax(1) == band]
            if not len(rest):
                continue
            mine = numbers[starts[i] : starts[i] + sizes[i]]
            present[mine] = True
            if len(rest) < 16:
                shared = np.array([np.count_nonzero(present[numbers[starts[j] : starts[j] + sizes[j]]]) for j in rest])
            else:
                shared = np.add.reduceat(present[numbers], starts, dtype=np.int64)[rest]
            present[mine] = False
            similar = rest[shared >= threshold * (sizes[i] + sizes[rest] - shared) - 1e-9]
            links[i] += len(similar)
            links[similar] += 1
            for other in np.unique(root[similar]):
                a, b = root[i], other
                if a != b:
                    root[root == max(a, b)] = min(a, b)
        some = np.flatnonzero(links)
        return pa.table(
            [[keys[rows[i]] for i in some], [keys[rows[root[i]]] for i in some], links[some]], schema=RESULT
        )

    return compare


SIGNED = pa.schema([("words_key", pa.binary()), ("bands", pa.list_(pa.int64())), ("bytes", pa.int64())])
RESULT = pa.schema([("words_key", pa.binary()), ("joined", pa.binary()), ("links", pa.int64())])


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.995,
) -> DataFrame:
    """One row per document: which texts equal it, how many are similar, and its group.

    * ``class_id``: smallest id among the documents with the same words,
    * ``copies``: number of documents in that class,
    * ``links``: number of other classes whose n-gram sets are similar,
    * ``group_id``: smallest id among the documents that equality and links connect.

    A text of fewer than n words has one n-gram, all its words.  Texts without
    words (missing, empty or punctuation only) are equal to nothing: such a
    document is a class and a group of its own.  Documents that share an id
    count as separate documents; a document without an id takes part, and its
    class has the smallest id present.
    """
    signed, known = _grouped(docs, id_column, text_column, n, threshold, recall)
    placed = signed.select("id", "words_key").join(known.drop("stays"), "words_key").drop("words_key")
    alone = signed.where("words_key IS NULL").select(
        "id",
        F.col("id").alias("class_id"),
        F.lit(1).cast("long").alias("copies"),
        F.lit(0).cast("long").alias("links"),
        F.col("id").alias("group_id"),
    )
    return placed.unionByName(alone).withColumnRenamed("id", id_column)


def _grouped(docs: DataFrame, id_column: str, text_column: str, n: int, threshold: float, recall: float) -> tuple[DataFrame, DataFrame]:
    """The signatures, and ``words_key, class_id, copies, links, group_id, stays`` of every class.

    ``stays`` marks one class of each group, that with the smallest id.
    """
    bands, rows = choose_bands(threshold, recall)
    signed = materialize(signatures(docs, id_column, text_column, n, bands, rows))
    classes = materialize(
        signed.where("words_key IS NOT NULL").groupBy("words_key").agg(F.min("id").alias("class_id"), F.count("*").alias("copies"), F.first("bands").alias("bands"), F.max("bytes").alias("bytes"))
    )
    meetings = _meetings(classes)
    # The id alone would bring other texts that share it, and all texts without one.
    texts = _with_words_key(docs, F.struct(F.col(id_column).alias("id"), F.col(text_column).alias("text")), text_column)
    texts = texts.select(F.col("words_key").alias("key"), "row.id", "row.text")
    blocks = meetings.join(texts, (meetings.words_key == texts.key) & meetings.class_id.eqNullSafe(texts.id)).drop("class_id", "key", "id")
    counted = materialize(
        blocks.groupBy("band", "bucket", "left", "right").applyInArrow(
            _compare(n, threshold), "words_key binary, joined binary, links bigint"
        )
    )
    links = counted.groupBy("words_key").agg(F.sum("links").alias("links"))
    groups = connected_components(counted.select(F.col("words_key").alias("a"), F.col("joined").alias("b")))
    known = (
        classes.drop("bands", "bytes")
        .join(links, "words_key", "left")
        .join(groups.withColumnRenamed("node", "words_key"), "words_key", "left")
        .withColumn("component", F.coalesce("component", "words_key"))
    )
    least = known.groupBy("component").agg(F.min(F.struct(F.isnull("class_id"), "class_id", "words_key")).alias("least"))
    known = known.join(least, "component").select(
        "words_key", "class_id", "copies", F.coalesce("links", F.lit(0)).alias("links"),
        F.col("least.class_id").alias("group_id"), (F.col("words_key") == F.col("least.words_key")).alias("stays"),
    )
    return signed, known


def _meetings(classes: DataFrame) -> DataFrame:
    """Where each class is compared: a row per bucket and pair of blocks that it belongs to."""
    met = classes.select("words_key", "bytes", F.posexplode("bands").alias("band", "bucket"))
    member = F.xxhash64("words_key")
    buckets = (
        met.groupBy("band", "bucket")
        .agg(F.count("*").alias("members"), F.sum("bytes").alias("total"), F.bit_xor(member).alias("x"), F.bit_xor(F.xxhash64(member)).alias("y"))
        .where("members > 1")
        .groupBy("members", "total", "x", "y")
        .agg(F.min(F.struct("band", "bucket")).alias("at"))
        .select("at.band", "at.bucket", F.ceil(F.greatest(F.col("members") / BLOCK_TEXTS, F.col("total") / BLOCK_BYTES)).cast("int").alias("blocks"))
    )
    blocks = F.col("blocks")
    placed = met.drop("bytes").join(buckets, ["band", "bucket"]).withColumn("side", F.pmod(F.xxhash64("words_key", F.lit(7)), blocks).cast("int"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return paired.join(classes.select("words_key", "class_id", "bands"), "words_key").select(
        "words_key", "class_id", "bands", "band", "bucket", "side",
        F.least("side", "other").alias("left"), F.greatest("side", "other").alias("right"),
    )


def keep_one_of_each_group(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", n: int = 5, threshold: float = 0.8, recall: float = 0.995
) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id stays.

    Only texts decide what is a duplicate: documents with different texts stay even if they share an id or have none.
    Of a group in which some documents have an id, one of these stays.  Texts without words all stay.
    """
    _, known = _grouped(docs, id_column, text_column, n, threshold, recall)
    kept = known.where("stays").select(F.col("words_key").alias("key"), "class_id")
    worded = F.coalesce(F.col(text_column).rlike(r"[0-9A-Za-z]|[^\x00-\x7F]"), F.lit(False))
    rows = _with_words_key(docs.where(worded), F.struct("*"), text_column)
    # Copies have different ids, so joining on both spreads them.
    staying = rows.join(kept, (rows.words_key == kept.key) & rows[f"row.{id_column}"].eqNullSafe(kept.class_id), "left_semi")
    return staying.dropDuplicates(["words_key"]).select("row.*").union(docs.where(~worded))
