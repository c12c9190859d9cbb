"""Keep grouped totals of arriving counts up to date in a stored table.

Counts are read from a folder that receives new Parquet files.  The running
totals of all groups are the state of a streaming aggregation; no watermark is
set, because counts arrive years after their reference year and must still
count, so no group ever expires.

Each micro-batch writes the groups that it changed, with their new totals,
under its own number.  A stopped query started again on the same folder repeats
the unfinished batch under the same number and overwrites it, so nothing is
lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from panelrates.sources import store
from panelrates.sources.schemas import THREAT_COUNTS


def start(
    spark: SparkSession,
    source_dir: str,
    group: Callable[[DataFrame], DataFrame],
    folder: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping ``group(counts)`` current in ``folder``; with ``available_now`` it stops once caught up."""
    reader = spark.readStream.schema(THREAT_COUNTS).option("recursiveFileLookup", True)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/changes/batch={batch}")

    writer = (
        group(reader.parquet(source_dir))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(write)
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read(spark: SparkSession, group: Callable[[DataFrame], DataFrame], keys: Sequence[str], folder: str) -> DataFrame:
    """The groups with their present totals: those of the last batch that changed them."""
    schema = group(spark.createDataFrame([], THREAT_COUNTS)).schema
    if not store.path_exists(spark, f"{folder}/changes"):
        return spark.createDataFrame([], schema)
    values = [c for c in schema.names if c not in keys]
    changes = spark.read.schema(schema.add("batch", LongType())).parquet(f"{folder}/changes")
    last = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("last"))
    return last.select(*keys, "last.*")
