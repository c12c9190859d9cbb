"""Keep the regional rate table current while counts arrive as a stream.

The stream only groups the counts by area code, display name and year.  Area
measures and regions are attached when the table is read, to one row per group,
so a change of the code list or the indicators shows at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelrates.functions.labels import RATE_SCALE
from panelrates.plans import panel, rollups
from panelrates.streaming import running_groups


def yearly_counts(counts: DataFrame) -> DataFrame:
    """What strict sums need of the counts per area code, display name and year."""
    return panel.observation_cells(panel.without_totals(panel.clean_observations(counts)), panel.YEARLY_KEYS)


def start_region_rate_stream(
    spark: SparkSession, source_dir: str, folder: str, files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start taking the counts that arrive in ``source_dir`` into the totals kept in ``folder``."""
    return running_groups.start(spark, source_dir, yearly_counts, folder, files_per_trigger, available_now)


def read_region_rate(spark: SparkSession, folder: str, dimension: DataFrame, scale: float = RATE_SCALE) -> DataFrame:
    """The current regional rate table of a running or finished stream."""
    cells = running_groups.read(spark, yearly_counts, panel.YEARLY_KEYS, folder)
    return rollups.region_rate(panel.with_measures(cells, dimension), scale)
