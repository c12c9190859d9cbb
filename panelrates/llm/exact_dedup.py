"""Exact deduplication of documents that arrive in files, with a lasting index.

The files are read as a stream.  Its keyed state, kept on disk by RocksDB and
never expired, remembers for each digest of a text how many documents had it,
and of the one that stays its id and where its content lies (file and row).
The state holds no texts, so it stays small beside the documents, and a later
run of the same stream reads only new files.

Every document gets its answer from the state of its digest.  A digest that
occurs more than once is a hit.  For hits the contents are fetched by their
place and compared byte for byte, so two texts never count as equal because of
their digest alone.  Other texts are not moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrates.sources.store import materialize, storage_root

WHITE_SPACE = " \t\n\x0b\x0c\r"
SLOTS = 1 << 20
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # Reserving disk ahead costs megabytes for every partition of the state, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def stripped(text: Column) -> Column:
    """The text without white space; a missing text is empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def digest(text: Column) -> Column:
    return F.sha2(stripped(text), 256)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _rank(id_column: str, text_column: str) -> Column:
    """Orders equal texts: the longest original first, then the smallest id, then the first place."""
    return F.struct(
        (-F.length(F.coalesce(F.col(text_column), F.lit("")))).alias("shortness"),
        F.col(id_column).isNull().alias("unnamed"),
        F.col(id_column).alias("id"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def update_index(
    spark: SparkSession, files: str, index: str, id_column: str = "doc_id", text_column: str = "text",
    key=digest, files_per_batch: int = 10_000,
) -> None:
    """Take all Parquet files that the index doesn't know yet into it.

    ``index`` is a folder on shared storage.  A stopped run goes on where it
    was; a repeated micro-batch overwrites its own output.
    """
    files = files.rstrip("/")
    schema = spark.read.parquet(files).schema
    # As a pattern (of one match), the path may name a folder of files or a single file.
    pattern = f"{files[:-1]}[{files[-1]}]"
    arriving = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
    seen = (
        arriving.select(key(F.col(text_column)).alias("digest"), _rank(id_column, text_column).alias("stays"))
        .groupBy("digest")
        .agg(F.count("*").alias("documents"), F.min("stays").alias("stays"))
    )

    def store(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{index}/changes/batch={batch}")

    with _settings(spark, STATE_SETTINGS):
        query = (
            seen.writeStream.outputMode("update")
            .foreachBatch(store)
            .option("checkpointLocation", f"{index}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def read_index(spark: SparkSession, index: str) -> DataFrame:
    """``digest, documents, stays``: the latest state of every digest."""
    changes = spark.read.parquet(f"{index}/changes")
    return changes.groupBy("digest").agg(F.max_by(F.struct("documents", "stays"), "batch").alias("last")).select("digest", "last.*")


def exact_duplicates(
    spark: SparkSession, files: str, index: str | None = None, id_column: str = "doc_id", text_column: str = "text", key=digest
) -> DataFrame:
    """One row per document of the files: which document with an equal text stays.

    Texts are equal if they are the same without white space; a missing text
    equals an empty one.  Of equal texts the longest original stays, then the
    smallest id (documents without an id last), then the first in the files.
    Columns: the id, ``keep_id``, ``group_size``, ``kept`` and ``digest``.
    Repeated ids and rows are separate documents, of which one is kept.  An
    ``index`` of earlier runs must have been made of these files only.
    """
    index = index or f"{storage_root(spark)}/exact-index-{uuid4().hex}"
    read = spark.read.parquet(files)
    if read.isEmpty():
        kind = read.schema[id_column].dataType.simpleString()
        return spark.createDataFrame(
            [], f"`{id_column}` {kind}, keep_id {kind}, group_size bigint, kept boolean, digest string"
        )
    update_index(spark, files, index, id_column, text_column, key)

    known = materialize(read_index(spark, index))
    hits = known.where("documents > 1")
    text = F.col(text_column)
    rows = read.select(key(text).alias("digest"), _rank(id_column, text_column).alias("rank"), text.alias("text"))
    repeated, first = _slots(hits, "digest"), _slots(hits, "stays.file", "stays.row")
    marked = rows.join(repeated, _slot("digest") == repeated["slot"], "left").join(
        first, _slot("rank.file", "rank.row") == first["slot"], "left"
    )
    # Texts of digests that occur once are left behind here.
    seen = materialize(
        marked.select(
            "digest", "rank", F.when(repeated["slot"].isNotNull(), stripped(F.col("text"))).alias("content"), first["slot"].isNotNull().alias("first")
        )
    )
    place = [F.col("rank.file").alias("file"), F.col("rank.row").alias("row")]
    contents = hits.select("digest", "stays.file", "stays.row").join(
        seen.where("first").select(*place, F.col("content").alias("found")), ["file", "row"], "left"
    )
    contents = contents.select("digest", F.coalesce("found", F.raise_error(F.concat(F.lit("no document at "), "file"))).alias("found"))
    others = materialize(
        seen.where("content IS NOT NULL").join(contents, "digest").where("content <> found").select("digest", "rank", "content")
    )
    if others.isEmpty():
        return _answers(seen.join(known, "digest"), id_column)
    # Texts that only share their digest with the one in the index form groups of their own.
    groups = others.groupBy("digest", "content").agg(F.count("*").alias("documents"), F.min("rank").alias("stays"))
    apart = others.groupBy("digest").agg(F.count("*").alias("apart"))
    less = known.join(apart, "digest", "left").withColumn("documents", F.col("documents") - F.coalesce("apart", F.lit(0)))
    equal = seen.select("digest", "rank", *place).join(others.select("digest", *place), ["digest", "file", "row"], "left_anti")
    return _answers(equal.join(less, "digest"), id_column).union(_answers(others.join(groups, ["digest", "content"]), id_column))


def _slot(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(SLOTS))


def _slots(hits: DataFrame, *columns: str) -> DataFrame:
    """Which slots the hits fall into: never more than ``SLOTS`` numbers, so they can be sent to every task."""
    return F.broadcast(hits.select(_slot(*columns).alias("slot")).distinct())


def _answers(placed: DataFrame, id_column: str) -> DataFrame:
    return placed.select(
        F.col("rank.id").alias(id_column),
        F.col("stays.id").alias("keep_id"),
        F.col("documents").alias("group_size"),
        ((F.col("rank.file") == F.col("stays.file")) & (F.col("rank.row") == F.col("stays.row"))).alias("kept"),
        "digest",
    )
