"""Keep one current value per count while deliveries arrive as a stream.

A later delivery replaces an earlier value, whatever order they arrive in, and
repeated deliveries leave one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelrates.streaming import running_groups

KEYS = ["iso_country", "year", "series", "source"]


def latest_delivery(counts: DataFrame) -> DataFrame:
    """Each count's last loaded value and its number of deliveries.

    Of values loaded at the same moment the largest counts, and a missing one
    only if there is no other.
    """
    return counts.groupBy(*KEYS).agg(
        F.max(F.struct("loaded_at", "value")).alias("latest"), F.count(F.lit(1)).alias("deliveries")
    )


def start_current_counts_stream(
    spark: SparkSession, source_dir: str, folder: str, files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start taking the deliveries that arrive in ``source_dir`` into the table kept in ``folder``."""
    return running_groups.start(spark, source_dir, latest_delivery, folder, files_per_trigger, available_now)


def read_current_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The current value of every count."""
    counts = running_groups.read(spark, latest_delivery, KEYS, folder)
    return counts.select(*KEYS, "latest.value", "latest.loaded_at", "deliveries")
