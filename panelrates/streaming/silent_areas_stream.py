"""Report areas that stop delivering counts, and when they resume, while deliveries arrive as a stream.

Time is cut into periods as long as the longest break that is still normal.  Two
deliveries in one period are never further apart, so a silence always lies
between the last delivery in one period and the first in a later one.  The
stream therefore only keeps the first and last delivery of each area and period,
whatever order deliveries arrive in and however many an area has.  A late
delivery changes its period, and with it the silences read from the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelrates.streaming import running_groups

NORMAL_BREAK = 730 * 24 * 60 * 60 * 1_000_000  # microseconds
KEYS = ["iso_country", "period"]


def deliveries_by_period(counts: DataFrame) -> DataFrame:
    """The first and last delivery of each area in each period."""
    period = F.floor(F.unix_micros("loaded_at") / F.lit(NORMAL_BREAK)).cast("long")
    return counts.groupBy("iso_country", period.alias("period")).agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))


def start_silent_areas_stream(
    spark: SparkSession, source_dir: str, folder: str, files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start taking the deliveries that arrive in ``source_dir`` into the table kept in ``folder``."""
    return running_groups.start(spark, source_dir, deliveries_by_period, folder, files_per_trigger, available_now)


def silences(periods: DataFrame) -> DataFrame:
    """``iso_country, silent_from, resumed_at`` of every break longer than normal.

    ``resumed_at`` is missing if the area is still silent at the latest
    delivery of any area.
    """
    latest = periods.agg(F.max("last").alias("latest"))
    onward = F.lead("first").over(Window.partitionBy("iso_country").orderBy("period"))
    breaks = periods.select("iso_country", F.col("last").alias("silent_from"), onward.alias("resumed_at")).crossJoin(F.broadcast(latest))
    until = F.coalesce("resumed_at", "latest")
    return breaks.where(F.unix_micros(until) - F.unix_micros("silent_from") > NORMAL_BREAK).drop("latest")


def read_silent_areas(spark: SparkSession, folder: str) -> DataFrame:
    """All silences in the deliveries that have arrived so far."""
    return silences(running_groups.read(spark, deliveries_by_period, KEYS, folder))
