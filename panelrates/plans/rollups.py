"""Roll the panel up the hierarchy and normalise counts by reporting area.

Every function takes the pre-aggregated panel cells (see
``panelrates.plans.panel.panel_cells``).  Numerators are strict sums of the
counts; denominators come from the areas that report at least one panel row,
taken once per display name, region and measures, so an area's surface is
never counted once per year or series.  A regional rate is a ratio of sums,
never a mean of area rates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrates.functions.expressions import (
    combine_strict_sums,
    contains_text,
    in_list_predicate,
    scaled_rate,
    strict_sum,
)
from panelrates.functions.labels import RATE_SCALE
from panelrates.operators.joins import join_null_safe
from panelrates.operators.tables import with_group_position


def cell_totals(cells: DataFrame, keys: Sequence[str], name: str = "total") -> DataFrame:
    """Strict sum of the counts per group of cells."""
    return cells.groupBy(*keys).agg(combine_strict_sums("n_rows", "n_values", "value_sum").alias(name))


def entity_denominators(cells: DataFrame) -> DataFrame:
    """Population and area of each reporting area, once per display name, region and measures."""
    return cells.select("region", "entity", "population", "area").distinct()


def region_denominators(cells: DataFrame) -> DataFrame:
    """Population and area per region: strict sums over its reporting areas."""
    return (
        entity_denominators(cells)
        .groupBy("region")
        .agg(strict_sum("population").alias("population"), strict_sum("area").alias("area"))
    )


def world_denominators(cells: DataFrame) -> DataFrame:
    """One row: population and area summed over every reporting area (strict)."""
    return entity_denominators(cells).agg(
        strict_sum("population").alias("population"), strict_sum("area").alias("area")
    )


AREA_KEYS = ["region", "entity", "population", "area"]


def _strict_over(window: Window, total: str, n_rows: str, n_values: str) -> Column:
    return F.when(
        F.sum(n_rows).over(window) == F.sum(n_values).over(window), F.coalesce(F.sum(total).over(window), F.lit(0.0))
    )


def totals_with_denominators(cells: DataFrame, keys: Sequence[str], level: str | None, total: str = "total") -> DataFrame:
    """Strict count totals per group of ``keys`` with the population and area of each group's level.

    ``level`` is ``"region"`` (the region denominators) or None (the world's).
    One pass, no self-join: the cells are spread by reporting area (display
    name, region and measures), so the cells of one area meet in one task and
    exactly one of them is marked to carry the area's measures.  The grouped
    rows then hold each area's measures once, and a window over the level
    (whose rows are the level's groups, a few per year) finishes the strict
    denominator sums.  The fact-sized data is read once and shuffled twice.
    """
    # Which cell of an area carries it does not matter: the measures are the
    # window's own keys, so every choice gives the same sums.
    order = Window.partitionBy(*AREA_KEYS).orderBy("year")
    carried = cells.withColumn("__carrier", F.row_number().over(order) == 1)

    def carried_stats(measure: str) -> list[Column]:
        on = F.col("__carrier")
        return [
            F.sum(F.when(on, F.col(measure))).alias(f"__{measure}_sum"),
            F.sum(F.when(on, 1).otherwise(0)).alias(f"__{measure}_rows"),
            F.sum(F.when(on & F.col(measure).isNotNull(), 1).otherwise(0)).alias(f"__{measure}_values"),
        ]

    grouped = carried.groupBy(*keys).agg(
        combine_strict_sums("n_rows", "n_values", "value_sum").alias(total),
        *carried_stats("population"),
        *carried_stats("area"),
    )
    window = Window.partitionBy(level) if level else Window.partitionBy()
    return grouped.select(
        *keys,
        total,
        _strict_over(window, "__population_sum", "__population_rows", "__population_values").alias("population"),
        _strict_over(window, "__area_sum", "__area_rows", "__area_values").alias("area"),
    )


def world_summary(cells: DataFrame) -> DataFrame:
    """Counts per year and series over all reporting areas, with world denominators on every row.

    The world window spans the (year, series) groups only, a few hundred
    rows whatever the size of the panel.
    """
    return totals_with_denominators(cells, ["year", "series"], None, "value").select(
        "year", "series", "value", "population", "area"
    )


def region_summary(cells: DataFrame) -> DataFrame:
    """Counts per year, series and region with that region's population and area.

    Every region with denominators has panel rows, so each region's rows carry
    its denominators; no region is found on one side only.
    """
    return totals_with_denominators(cells, ["year", "series", "region"], "region", "value").select(
        "year", "series", "region", "value", "population", "area"
    )


def _with_rate(df: DataFrame, scale: float, total: str = "total", area: str = "area") -> DataFrame:
    return df.withColumn("rate", scaled_rate(total, area, scale))


def region_totals(cells: DataFrame) -> DataFrame:
    """Strict count totals per year and region over every series."""
    return cell_totals(cells, ["year", "region"], "total")


def region_rate(cells: DataFrame, scale: float = RATE_SCALE, regions: Sequence[str] | None = None) -> DataFrame:
    """Count per ``scale`` km2 of reporting area, per region and year, over all series.

    With ``regions`` only those regions are kept (before aggregating, so the
    filter reaches the scan of the cells).
    """
    if regions is not None:
        cells = cells.where(in_list_predicate("region", regions))
    rated = totals_with_denominators(cells, ["year", "region"], "region")
    return _with_rate(rated, scale).select("year", "region", "total", "population", "area", "rate")


def reaggregate(summary: DataFrame) -> DataFrame:
    """Sum ``region_summary`` values again per year and region (strict sums compose)."""
    return summary.groupBy("year", "region").agg(strict_sum("value").alias("total"))


def region_series_rate(cells: DataFrame, regions: Sequence[str], scale: float = RATE_SCALE) -> DataFrame:
    """Count per ``scale`` km2 per year and series within the chosen regions."""
    chosen = cells.where(in_list_predicate("region", regions))
    rated = totals_with_denominators(chosen, ["year", "series", "region"], "region")
    return _with_rate(rated, scale).select("year", "series", "region", "total", "population", "area", "rate")


def name_totals_with_denominators(
    cells: DataFrame, keys: Sequence[str], keep: Column | None = None, total: str = "total", areas: DataFrame | None = None
) -> DataFrame:
    """Strict totals per group of ``keys`` (display name first), one row per denominator of the name.

    A display name's denominators are the distinct (region, population, area)
    of every panel area with that name, whatever ``keep`` selects, so a name
    shared by areas of other regions fans out to one row per such area.  The
    kept cells are totalled first and only the totals meet the denominators.
    ``areas`` (see ``panel.reporting_areas``) gives these without the yearly
    cells; by default they come from ``cells``.
    """
    kept = cells.where(keep) if keep is not None else cells
    denominators = entity_denominators(cells if areas is None else areas)
    return join_null_safe(cell_totals(kept, keys, total), denominators, "entity", "inner").select(
        *keys, total, "region", "population", "area"
    )


def entity_rate(
    cells: DataFrame, keep: Column | None = None, scale: float = RATE_SCALE, areas: DataFrame | None = None
) -> DataFrame:
    """Count per ``scale`` km2 per display name, year and series.

    The counts pair with the area denominators on the display name alone, so
    a name shared by several areas yields one row per matching denominator.
    """
    rated = name_totals_with_denominators(cells, ["entity", "year", "series"], keep, areas=areas)
    return _with_rate(rated, scale).select(
        "entity", "year", "series", "total", "region", "population", "area", "rate"
    )


def region_entity_rate(
    cells: DataFrame, regions: Sequence[str], scale: float = RATE_SCALE, areas: DataFrame | None = None
) -> DataFrame:
    """Per-area rates within the chosen regions; denominators of every region."""
    return entity_rate(cells, in_list_predicate("region", regions), scale, areas)


def entity_rate_all(cells: DataFrame, scale: float = RATE_SCALE, areas: DataFrame | None = None) -> DataFrame:
    """Per-area rates over every region."""
    return entity_rate(cells, None, scale, areas)


def cohort_members(cells: DataFrame, ids: Sequence[int]) -> DataFrame:
    """Display names behind a list of numeric area codes (exact text, variants separate)."""
    return cells.where(in_list_predicate("entity_id", ids)).select("entity").distinct()


def cohort_rate(
    cells: DataFrame, ids: Sequence[int], scale: float = RATE_SCALE, areas: DataFrame | None = None
) -> DataFrame:
    """Per-area rates for a fixed cohort of numeric codes; denominators of the whole panel.

    The filter on the code reaches the scan, so only the cohort's counts are
    totalled; the few totals then meet the denominators of their names.
    """
    return entity_rate(cells, in_list_predicate("entity_id", ids), scale, areas)


def cohort_series_rate(
    cells: DataFrame, ids: Sequence[int], patterns: Sequence[str], scale: float = RATE_SCALE, areas: DataFrame | None = None
) -> DataFrame:
    """Cohort rates restricted to series containing each pattern, one tagged run per pattern.

    The cohort rates are computed once; each row is then tested against every
    pattern (a short literal list), so the runs share one pass.
    """
    rated = cohort_rate(cells, ids, scale, areas)
    tagged = rated.withColumn("pattern", F.explode(F.array(*[F.lit(p) for p in patterns])))
    return tagged.where(contains_text("series", F.col("pattern"))).select(
        "pattern", "entity", "year", "series", "total", "region", "population", "area", "rate"
    )


def find_entity(cells: DataFrame, fragment: str) -> DataFrame:
    """Denominators of the areas whose lower-cased display name contains ``fragment``."""
    return entity_denominators(cells).where(contains_text(F.lower(F.col("entity")), fragment))


def frequency_before_after(observations: DataFrame, dimension: DataFrame, total_pattern: str = "Total") -> DataFrame:
    """Rows per non-NULL recoded series before and after the panel filters, in one pass.

    The counts are combined per (code, name, year, series), joined to the
    dimension once, and each cell is tallied for both stages: always for
    "before", and for "after" when it passes the panel filters.
    """
    from panelrates.plans.panel import joined_cells

    cells = joined_cells(observations, dimension, total_pattern)
    tallies = cells.where(F.col("series").isNotNull()).groupBy("series").agg(
        F.sum("n_rows").alias("before"), F.sum(F.when(F.col("__kept"), F.col("n_rows"))).alias("after")
    )
    stages = F.explode(
        F.array(
            F.struct(F.lit("before").alias("stage"), F.col("before").alias("n")),
            F.struct(F.lit("after").alias("stage"), F.col("after").alias("n")),
        )
    )
    return tallies.select("series", stages.alias("__s")).where(F.col("__s.n").isNotNull()).select(
        "__s.stage", "series", "__s.n"
    )


def attach_world_totals(region_denominators_df: DataFrame) -> DataFrame:
    """Region denominators with the world's (strict sums over the regions) on every row.

    The regions are few, so one window over all of them replaces a second
    pass over the panel; strict sums compose, so summing strict region sums
    strictly equals summing the areas.
    """
    everything = Window.partitionBy()

    def world(c: str) -> Column:
        return F.when(
            F.count(c).over(everything) == F.count(F.lit(1)).over(everything),
            F.coalesce(F.sum(c).over(everything), F.lit(0.0)),
        )

    return region_denominators_df.select(
        "region", "population", "area", world("population").alias("world_population"), world("area").alias("world_area")
    )


def latest_over(rows: DataFrame, x: str = "year") -> Column:
    """Strict maximum of ``x`` over all rows of a small table (a window, no second pass)."""
    everything = Window.partitionBy()
    return F.when(F.count(x).over(everything) == F.count(F.lit(1)).over(everything), F.max(x).over(everything))


def reporting_areas_by_region(cells: DataFrame) -> DataFrame:
    """Per region: reporting area codes, reporting display names, names without an area, and the area sum.

    Explains a missing regional rate: one reporting name without an area
    value makes its region's area, and so its rates, missing.  One cell per
    area code and one per display name (with its measures) is marked as a
    carrier; a single group-by over the region then counts carriers, so no
    distinct set is collected in one task.
    """
    by_id = Window.partitionBy("region", "entity_id").orderBy("entity")
    by_name = Window.partitionBy(*AREA_KEYS).orderBy("entity_id")
    marked = cells.withColumn("__id", F.row_number().over(by_id) == 1).withColumn(
        "__name", F.row_number().over(by_name) == 1
    )
    name = F.col("__name")
    return marked.groupBy("region").agg(
        F.sum(F.when(F.col("__id"), 1).otherwise(0)).cast("long").alias("n_areas"),
        F.sum(F.when(name, 1).otherwise(0)).cast("long").alias("n_names"),
        F.sum(F.when(name & F.col("area").isNull(), 1).otherwise(0)).cast("long").alias("n_names_without_area"),
        F.when(
            F.sum(F.when(name & F.col("area").isNull(), 1).otherwise(0)) == 0,
            F.coalesce(F.sum(F.when(name, F.col("area"))), F.lit(0.0)),
        ).alias("area"),
    )


def rate_trend(rates: DataFrame) -> DataFrame:
    """Year-on-year change of a regional rate table (one row per year and region).

    Each row gets its region's previous reporting year with that year's total
    and rate, and the change since (NULL for a region's first year or when
    either side is missing).  Denominators are fixed over time, so a rate
    changes only through its counts.  The window holds one region's years, a
    few dozen rows whatever the size of the panel.
    """
    by_region = Window.partitionBy("region").orderBy("year")
    prev_total = F.lag("total").over(by_region)
    prev_rate = F.lag("rate").over(by_region)
    return rates.select(
        "year",
        "region",
        "total",
        "rate",
        F.lag("year").over(by_region).alias("prev_year"),
        prev_total.alias("prev_total"),
        prev_rate.alias("prev_rate"),
        (F.col("total") - prev_total).alias("change_total"),
        (F.col("rate") - prev_rate).alias("change_rate"),
    )


def series_shares(cells: DataFrame) -> DataFrame:
    """Each series' share of its region's count per year (the stacked-bar table).

    ``value`` is the strict count of the series in the region and year,
    ``region_total`` the strict sum over the region's series that year
    (unmapped series included, as their own NULL series), and ``share`` their
    ratio: NULL when either is missing or the total is zero.  The window holds
    one region-year's few series.
    """
    totals = cell_totals(cells, ["year", "series", "region"], "value")
    region_year = Window.partitionBy("year", "region")
    region_total = F.when(
        F.count("value").over(region_year) == F.count(F.lit(1)).over(region_year),
        F.coalesce(F.sum("value").over(region_year), F.lit(0)),
    )
    with_total = totals.withColumn("region_total", region_total)
    share = F.try_divide(F.col("value").cast("double"), F.col("region_total").cast("double"))
    return with_total.select("year", "region", "series", "value", "region_total", share.alias("share"))


def top_entities(rates: DataFrame, k: int) -> DataFrame:
    """The ``k`` areas with the highest rate per region, year and series, ranked from 1.

    Rows without a rate are left out.  Ties go to the display name, then the
    area and population (ascending).  The rank filter lets Spark keep only the
    best ``k`` rows of each group in every task before the shuffle, so a large
    region moves ``k`` rows per task, not all of its areas.
    """
    group = Window.partitionBy("region", "year", "series").orderBy(*_rate_order())
    ranked = rates.where(F.col("rate").isNotNull()).withColumn("rank", F.row_number().over(group))
    return ranked.where(F.col("rank") <= k).select(
        "region", "year", "series", "rank", "entity", "total", "rate", "population", "area"
    )


def _rate_order() -> list[Column]:
    return [
        F.col("rate").desc_nulls_last(),
        F.col("entity").asc_nulls_last(),
        F.col("area").asc_nulls_last(),
        F.col("population").asc_nulls_last(),
    ]


def entity_rate_rank(rates: DataFrame) -> DataFrame:
    """Each area's 1-based rank by rate within its region, per year and series.

    Highest rate first, missing rates last; ties go to the display name, then
    the area and population.  Every row keeps its rank (no cut-off).  The
    ranks come from ``with_group_position``, so a region holding most of the
    areas is still ranked by many tasks.
    """
    ranked = with_group_position(rates, ["region", "year", "series"], _rate_order(), "rank")
    return ranked.select(
        "region", "year", "series", F.col("rank").cast("long").alias("rank"), "entity", "total", "rate", "population", "area"
    )
