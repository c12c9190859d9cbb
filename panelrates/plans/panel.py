"""From the three raw inputs to the enriched panel.

* ``clean_observations``: rename, trim and recode the raw counts.
* ``build_dimension``: parse, recode and pivot the indicator extract into one
  row per area name and code, then attach region and numeric code.
* ``enrich_panel``: attach the dimension to every count and keep the rows that
  have a population and are not provider-supplied totals.
* ``panel_cells``: the same panel pre-aggregated to one row per area code,
  display name, year and series, carrying row and value counts so that strict
  sums can be finished at any coarser grain.  Every rollup reads the cells, so
  the hot area's many rows per year and series are combined map-side before
  anything is shuffled or joined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrates.functions.expressions import contains_text, parse_decimal_comma, recode
from panelrates.functions.labels import INDICATOR_LABELS, MEASURES, SERIES_LABELS, TOTAL_PATTERN
from panelrates.operators.aggregates import pivot_checked
from panelrates.operators.joins import join_null_safe, semi_join
from panelrates.operators.tables import rename_positional
from panelrates.sources.schemas import OBSERVATION_NAMES

CELL_KEYS = ["entity_id", "entity", "year", "series"]
# For answers over all series together.
YEARLY_KEYS = ["entity_id", "entity", "year"]
OBSERVATION_COLUMNS = ["entity_id", "entity", "year", "series", "value"]
DIMENSION_COLUMNS = ["name", "code", "population", "area", "density", "region", "entity_id"]
PANEL_COLUMNS = OBSERVATION_COLUMNS + ["name", "code", "population", "area", "density", "region"]


def clean_observations(
    counts: DataFrame, series_labels: Mapping[str, str] = SERIES_LABELS, extra: Mapping[str, Column] | None = None
) -> DataFrame:
    """Rename by position, keep the code-to-value columns and recode the series.

    One row per raw row; nothing is filtered and repeats stay repeated.
    Labels that are not exactly one of the known ones become NULL.  ``extra``
    adds columns computed from the renamed ones.
    """
    renamed = rename_positional(counts, OBSERVATION_NAMES)
    kept = renamed.select(*OBSERVATION_COLUMNS, *[c.alias(name) for name, c in (extra or {}).items()])
    return kept.withColumn("series", recode("series", series_labels))


def indicator_values(indicators: DataFrame, indicator_labels: Mapping[str, str] = INDICATOR_LABELS) -> DataFrame:
    """Indicator rows with a short indicator name and the parsed 2020 value."""
    return indicators.select(
        "country_name",
        "country_code",
        "series_name",
        "yr2020",
        recode("series_name", indicator_labels).alias("indicator"),
        parse_decimal_comma("yr2020").alias("value"),
    )


def pivot_indicators(
    indicators: DataFrame,
    codes: DataFrame,
    indicator_labels: Mapping[str, str] = INDICATOR_LABELS,
    measures=MEASURES,
) -> DataFrame:
    """One row per (country_name, country_code) of the known codes, one column per measure.

    Only rows whose code is in the code list take part.  A conflicting pair of
    values for one area and measure fails the job.
    """
    known = semi_join(indicators, codes, "country_code", "code")
    values = indicator_values(known, indicator_labels)
    return pivot_checked(values, ["country_name", "country_code"], "indicator", "value", list(measures), "indicator")


def build_dimension(
    indicators: DataFrame,
    codes: DataFrame,
    indicator_labels: Mapping[str, str] = INDICATOR_LABELS,
) -> DataFrame:
    """The area dimension: name, code, population, area, density, region and numeric code.

    The pivoted extract is full-outer joined with the code list on name and
    code together, so an area spelled differently in the two sources splits
    into two half-rows (one without measures, one without region).
    """
    wide = pivot_indicators(indicators, codes, indicator_labels).withColumnsRenamed(
        {"country_name": "name", "country_code": "code"}
    )
    crosswalk = codes.select("name", "code", "region", F.col("m49_code").alias("entity_id"))
    return join_null_safe(wide, crosswalk, ["name", "code"], "full").select(*DIMENSION_COLUMNS)


def conflicting_indicators(indicators: DataFrame, codes: DataFrame, indicator_labels=INDICATOR_LABELS) -> DataFrame:
    """Areas and measures of the known codes with two different readable values."""
    known = semi_join(indicators, codes, "country_code", "code")
    values = indicator_values(known, indicator_labels).where(F.col("indicator").isNotNull())
    return (
        values.groupBy("country_name", "country_code", "indicator")
        .agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
        .where(F.col("lo") != F.col("hi"))
    )


def _join_dimension(observations: DataFrame, dimension: DataFrame) -> DataFrame:
    dim = dimension.select("entity_id", "name", "code", *MEASURES, "region")
    return join_null_safe(observations, dim, "entity_id", "left")


def _kept(series: str = "series", total_pattern: str = TOTAL_PATTERN):
    return F.col("population").isNotNull() & ~contains_text(series, total_pattern)


def enrich_panel(observations: DataFrame, dimension: DataFrame, total_pattern: str = TOTAL_PATTERN) -> DataFrame:
    """Attach area measures and region to every count, keep rows with a population and no total.

    Each count joins every dimension row with the same numeric code (NULL
    matching NULL).  Rows with a NULL series stay.  Because the filter needs a
    population, Catalyst turns the outer join into an inner one and filters
    the dimension before the join.
    """
    return _join_dimension(observations, dimension).where(_kept("series", total_pattern)).select(*PANEL_COLUMNS)


def panel_rejects(observations: DataFrame, dimension: DataFrame, total_pattern: str = TOTAL_PATTERN) -> DataFrame:
    """Every joined count that the panel filters drop, once per occurrence, with the reason."""
    joined = _join_dimension(observations, dimension)
    reason = F.when(contains_text("series", total_pattern), F.lit("total_series")).when(
        F.col("population").isNull(), F.lit("no_population")
    )
    return joined.where(~_kept("series", total_pattern)).select(*OBSERVATION_COLUMNS, reason.alias("reason"))


def without_totals(observations: DataFrame, total_pattern: str = TOTAL_PATTERN) -> DataFrame:
    """The counts that aren't provider-supplied totals; rows with a NULL series stay."""
    return observations.where(~contains_text("series", total_pattern))


def observation_cells(observations: DataFrame, by: Sequence[str] = CELL_KEYS) -> DataFrame:
    """Counts combined per group of ``by``, keeping what strict sums need."""
    return observations.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("value").alias("n_values"),
        F.sum("value").alias("value_sum"),
    )


def joined_cells(observations: DataFrame, dimension: DataFrame, total_pattern: str = TOTAL_PATTERN) -> DataFrame:
    """All count cells joined to the dimension, with ``__kept`` marking those the panel keeps."""
    return _join_dimension(observation_cells(observations), dimension).withColumn(
        "__kept", _kept("series", total_pattern)
    )


def with_measures(cells: DataFrame, dimension: DataFrame) -> DataFrame:
    """Attach area measures and region to grouped counts, and keep those with a population."""
    return _join_dimension(cells, dimension).where(F.col("population").isNotNull())


def panel_cells(
    observations: DataFrame, dimension: DataFrame, total_pattern: str = TOTAL_PATTERN, by: Sequence[str] = CELL_KEYS
) -> DataFrame:
    """The enriched panel pre-aggregated to one row per area code, name, year and series (or other keys ``by``).

    Columns: the keys, n_rows, n_values, value_sum, name, code, population,
    area, density, region.  Summing ``n_rows`` reproduces the panel's row
    counts, and ``combine_strict_sums`` finishes strict sums, so every rollup
    of the panel can start here.
    """
    return with_measures(observation_cells(without_totals(observations, total_pattern), by), dimension)


def reporting_areas(observations: DataFrame, dimension: DataFrame, total_pattern: str = TOTAL_PATTERN) -> DataFrame:
    """The area codes and display names with a panel row, once each, with their measures and region.

    For answers about areas: the counts are cut down to distinct pairs before
    they meet the dimension, so no year, series or value is moved.
    """
    return with_measures(without_totals(observations, total_pattern).select("entity_id", "entity").distinct(), dimension)
