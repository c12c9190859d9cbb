"""Each operator applied to the whole tables of a folder, as a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrates.llm.chat_format import format_turns, read_back
from panelrates.llm.decontaminate import find_passages
from panelrates.llm.exact_dedup import exact_duplicates
from panelrates.llm.fill_in_middle import pack_texts, rearrange, with_digests
from panelrates.llm.language import predict
from panelrates.llm.language import train as learn_languages
from panelrates.llm.license_scan import scan_licenses
from panelrates.llm.main_text import extract, learn_looks
from panelrates.llm.mixture import with_copies, word_count
from panelrates.llm.near_duplicates import near_duplicates
from panelrates.llm.sharding import assign_shards, text_key, text_size
from panelrates.llm.token_counts import count_tokens
from panelrates.llm.toxicity import score, train
from panelrates.sources.store import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out() -> Column:
    """Whether a document is kept for testing a classifier, not for training it."""
    return F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of equal texts, its number of similar texts and its group."""
    return near_duplicates(_table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its words that lie in a benchmark passage and the items these come from."""
    found = find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        F.col("longest").alias("longest_match"),
        "spans",
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes that gives each source its target share."""
    docs = _table(spark, folder, "documents")
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("words")))
    taken = with_copies(sized, F.col("words"))
    return taken.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "source", "copies"
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes that keep equal texts together."""
    text = F.col("text")
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        text_size(text).alias("size"),
        F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8")).cast("long").alias("text_crc32"),
        text_key(text).alias("text_key"),
    )
    placed = assign_shards(materialize(docs), F.col("size"), F.col("text_key"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of all documents with an equal text."""
    found = exact_duplicates(spark, f"{folder}/documents.parquet")
    return found.withColumnRenamed("digest", "text_sha256")


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learnt from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    model = train(docs, _table(spark, folder, "labels").where(~_held_out()))
    return score(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, folder, "pages")
    return extract(pages, looks=learn_looks(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in every document."""
    found = scan_licenses(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", F.size("notices").cast("long").alias("n_notices"), F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices"
    )


def conversation_summaries(conversations: DataFrame) -> DataFrame:
    """What a reader finds in every conversation once it is formatted for training."""
    return read_back(format_turns(conversations)).withColumnRenamed("conversation", "conv_id")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of words and tokens of every document."""
    return count_tokens(_table(spark, folder, "documents"))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged to fill in its middle, and what it reads back as, by their digests."""
    moved = with_digests(rearrange(pack_texts(_table(spark, folder, "documents"))))
    return moved.select(
        F.col("id").alias("doc_id"), F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    docs = _table(spark, folder, "documents")
    return predict(docs, learn_languages(docs.where(~_held_out()))).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")
