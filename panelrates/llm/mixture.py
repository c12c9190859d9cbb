"""Mix the documents of several sources so that each source takes its target share of words.

Systematic sampling: within a source every document expects the same number of
copies, target divided by size.  The expected copies are summed along the
source's documents, one random offset is added, and a document is taken once
for every whole number that the running sum crosses on it.  Documents run from
the longest to the shortest, which keeps the words taken within about one
document of the target.

The running sum is the number of earlier documents times the rate, so only
positions are needed.  They come from three levels of counts: documents of each
size within the source, of each bucket within the size, and rows within the
bucket.  However many documents one source, or one size within it, has, no
task sees them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrates.sources.store import materialize

BUCKETS = 1024
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for a missing text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3) -> DataFrame:
    """Target words of each source, from ``source, source_size``.

    Sources in code point order, a missing name last, weigh ``weights`` in
    turn and share the words of all sources.  No target exceeds ``most`` times
    its source; the excess goes to the others by weight.  In order of that
    limit per unit of weight, the sources at their limit come first, and one
    level of words per unit of weight holds for all later ones.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights) + 1
    weighed = sizes.select(
        "source",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")).alias("weight"),
        (F.lit(float(most)) * F.col("source_size")).alias("limit"),
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = weighed.withColumn("level", (F.sum("source_size").over(everything) - earlier) / left).withColumn(
        "number", F.row_number().over(by_limit)
    )
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("number", "level"))
    level = F.min(fits).over(everything)["level"]
    return levels.select("source", "source_size", F.least("limit", level * F.col("weight")).alias("target"))


def with_copies(
    docs: DataFrame,
    size: Column,
    id_column: str = "doc_id",
    source_column: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    most: int = 3,
    seed: int = 0,
) -> DataFrame:
    """All rows with ``copies``, how often the mix takes each, and ``size``, ``source_size`` and ``target``.

    The same rows give the same copies on every run; ``seed`` draws other
    offsets.  No row is taken more than ``most`` times.  Rows of size 0 count
    as documents of their source but add no words; a source without words has
    the target 0.  Rows that repeat an id are separate documents.  Columns
    with the names of the added ones, in any case, are replaced.
    """
    added = ("copies", "size", "source_size", "target")
    # The rows are kept whole, so that no column of theirs can clash with the ones used here.
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
        F.col(id_column).alias("_id"),
        size.cast("long").alias("_size"),
        F.col(source_column).isNotNull().alias("_named"),
        F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("_source"),
        F.pmod(F.xxhash64(id_column), F.lit(BUCKETS)).alias("_bucket"),
    )
    source, cell = ["_named", "_source"], ["_named", "_source", "_size"]
    cells = materialize(rows.groupBy(*cell, "_bucket").agg(F.count("*").alias("_rows")))
    sizes = materialize(cells.groupBy(*cell).agg(F.sum("_rows").alias("_rows")))
    totals = sizes.groupBy(*source).agg(F.sum(F.col("_size") * F.col("_rows")).alias("source_size"))
    targets = source_targets(
        totals.select(F.when(F.col("_named"), F.col("_source")).alias("source"), "source_size"), weights, most
    ).select(
        F.col("source").isNotNull().alias("_named"),
        F.coalesce("source", F.lit("")).alias("_source"),
        F.col("source_size").alias("_source_size"),
        F.col("target").alias("_target"),
    )
    before = lambda keys, order: F.coalesce(
        F.sum("_rows").over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    longer = sizes.select(*cell, before(source, F.desc("_size")).alias("_longer")).join(targets, source)
    placed = cells.withColumn("_earlier", before(cell, F.asc("_bucket"))).join(longer, cell)
    placed = placed.withColumn("_before", F.col("_longer") + F.col("_earlier")).drop("_rows", "_longer", "_earlier")

    every_column = F.xxhash64(*[F.col(f"_row.`{c}`") for c, kind in docs.dtypes if "map" not in kind and "variant" not in kind])
    order = Window.partitionBy(*cell, "_bucket").orderBy(F.col("_id").asc_nulls_last(), every_column)
    at = F.col("_before") + F.row_number().over(order) - 1
    rate = F.when(F.col("_source_size") > 0, F.col("_target") / F.col("_source_size")).otherwise(F.lit(0.0))
    # A multiple of 2**-20, so that adding it to whole numbers is exact.
    offset = F.pmod(F.xxhash64("_named", "_source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    crossed = F.floor(offset + rate * (F.col("_at") + 1)) - F.floor(offset + rate * F.col("_at"))
    taken = rows.join(placed, [*cell, "_bucket"]).withColumn("_at", at).withColumn("_copies", crossed.cast("int"))
    kept = [F.col(f"_row.`{c}`") for c in docs.columns if c.lower() not in added]
    return taken.select(*kept, *[F.col(f"_{name}").alias(name) for name in added])


def mix_sources(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text", **options) -> DataFrame:
    """The mixed documents: every row as often as the mix takes it, with the columns of ``docs``.

    Documents without a source form a source of their own.  A missing text has
    no words.  Equal documents may be taken differently often.  No documents
    give no rows.  ``options`` are those of ``with_copies``.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col(id_column).alias("id"), F.col(source_column).alias("source"))
    taken = with_copies(rows, word_count(F.col(f"_row.`{text_column}`")), "id", "source", **options)
    repeated = taken.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("_row.*")
