"""Whole jobs: read the raw inputs, compute, store the results and hand them back.

Each job writes to paths it is given.  Results are read back from storage, so
what a job returns is exactly what it stored, and downstream work starts from
the written table rather than re-running the lineage.

Failure handling:

* Conflicting indicator values are checked before anything is written, so a
  failing job never replaces a stored table.
* Plain outputs are replaced whole (overwrite), so running a stopped job
  again leaves complete tables with no doubled rows.
* Tables updated in place are versioned (see ``panelrates.sources.store``):
  a run writes its own version and commits it last.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrates.functions.expressions import in_list, parse_decimal_comma, scaled_rate, strict_sum
from panelrates.functions.labels import INDICATOR_LABELS, RATE_SCALE, SERIES_LABELS
from panelrates.operators.joins import join_null_safe
from panelrates.plans import charts, panel, rollups
from panelrates.sources import store
from panelrates.sources.readers import Inputs

PANEL_CELL_COLUMNS = [
    "entity_id", "entity", "year", "series", "n_rows", "n_values", "value_sum",
    "name", "code", "population", "area", "density", "region",
]


class ConflictingIndicatorValues(ValueError):
    """Two different readable values for one area and indicator."""


def check_indicators(inputs: Inputs) -> None:
    """Fail before writing anything when an area has two values for one used indicator.

    The check reads only the indicator extract and the code list (both sized
    by the number of areas) and brings back at most one example row.
    """
    bad = panel.conflicting_indicators(inputs.indicators, inputs.codes).limit(1).collect()
    if bad:
        row = bad[0]
        raise ConflictingIndicatorValues(
            f"conflicting {row['indicator']} values for {row['country_name']} / {row['country_code']}: "
            f"{row['lo']} and {row['hi']}"
        )


def dimension_of(inputs: Inputs) -> DataFrame:
    return panel.build_dimension(inputs.indicators, inputs.codes)


def cells_of(inputs: Inputs, by: Sequence[str] = panel.CELL_KEYS) -> DataFrame:
    return panel.panel_cells(panel.clean_observations(inputs.counts), dimension_of(inputs), by=by)


def store_cells(spark: SparkSession, inputs: Inputs, path: str) -> DataFrame:
    """Compute the panel cells once, store them and return the stored table."""
    store.write_table(cells_of(inputs).select(*PANEL_CELL_COLUMNS), path)
    return store.read_stored(spark, path)


def save_and_reload(spark: SparkSession, df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write a result (replacing an earlier copy) and return the written table."""
    columns = df.columns
    schema = df.schema
    store.write_table(df, path, partition_by)
    return spark.read.schema(schema).parquet(path).select(*columns)


# ---------------------------------------------------------------------------
# panel and dimension


def build_panel_job(spark: SparkSession, inputs: Inputs, dimension_path: str, panel_path: str) -> DataFrame:
    """Build and store the area dimension and the enriched panel; return the stored panel."""
    check_indicators(inputs)
    dimension = save_and_reload(spark, dimension_of(inputs), dimension_path)
    enriched = panel.enrich_panel(panel.clean_observations(inputs.counts), dimension)
    return save_and_reload(spark, enriched, panel_path)


def merge_dimension(spark: SparkSession, inputs: Inputs, path: str) -> DataFrame:
    """Bring the stored dimension up to date with the newly built one.

    The new dimension holds every delivered pair with its present measures, so
    it becomes the next version as it is, whatever the stored table held:
    changed pairs are replaced, new ones appear, pairs no longer delivered and
    repeated rows are gone.  A stopped run leaves the last committed version
    readable, and a rerun produces the same version.
    """
    check_indicators(inputs)
    version = (store.latest_version(spark, path) or 0) + 1
    store.write_version(dimension_of(inputs).select(*panel.DIMENSION_COLUMNS), path, version)
    store.commit_version(spark, path, version)
    return store.read_version(spark, path, version)


_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _micros(moment: datetime | int) -> int:
    """Microseconds since 1970, exactly; a datetime without a zone is in UTC, a number is taken as it is."""
    if isinstance(moment, int):
        return moment
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return (moment - _EPOCH) // timedelta(microseconds=1)


def _at(micros: int) -> Column:
    """A timestamp to compare ``loaded_at`` with, so that the scan can skip other arrivals."""
    return F.timestamp_micros(F.lit(micros))


def append_panel(spark: SparkSession, inputs: Inputs, path: str, cutoff: datetime | int) -> DataFrame:
    """Add the counts that arrived after the last completed cutoff and at or before ``cutoff``.

    Rows are enriched and filtered as in the panel.  Each run writes its rows
    as the version named by its cutoff and then commits it, so a stopped run
    is redone in full by the next call and never adds its rows twice.
    ``cutoff`` is a time or its microseconds since 1970.  Rows keep the area
    measures of the run that added them.
    Returns the stored panel (all committed runs).
    """
    upper = _micros(cutoff)
    previous = store.latest_version(spark, path)
    if previous is None or upper > previous:
        batch = inputs.counts.where(F.col("loaded_at") <= _at(upper))
        if previous is not None:
            batch = batch.where(F.col("loaded_at") > _at(previous))
        enriched = panel.enrich_panel(panel.clean_observations(batch), dimension_of(inputs))
        store.write_version(enriched, path, upper)
        store.commit_version(spark, path, upper)
    return stored_panel(spark, path)


def stored_panel(spark: SparkSession, path: str) -> DataFrame:
    """The incrementally built panel: rows of every committed run."""
    return store.read_committed(spark, path).select(*panel.PANEL_COLUMNS)


# ---------------------------------------------------------------------------
# regional rate table kept current with late counts

_RATE_COLUMNS = ["year", "region", "total", "population", "area", "rate"]


def _entity_state(cells: DataFrame) -> DataFrame:
    return rollups.entity_denominators(cells)


def build_rate_store(spark: SparkSession, inputs: Inputs, path: str, before: datetime) -> DataFrame:
    """Store the regional rate table of the counts that arrived before ``before``.

    Beside the rates the store keeps the reporting areas seen so far (their
    display name, region and measures), which later updates need to adjust
    the denominators.  The version number is the arrival bound in
    microseconds, so the store always knows which rows it covers.
    """
    bound = _micros(before)
    counts = inputs.counts.where(F.col("loaded_at") < _at(bound))
    cells = panel.panel_cells(panel.clean_observations(counts), dimension_of(inputs))
    store.write_version(_entity_state(cells), f"{path}/areas", bound)
    store.write_version(rollups.region_rate(cells), f"{path}/rates", bound)
    store.commit_version(spark, f"{path}/rates", bound)
    return store.read_version(spark, f"{path}/rates", bound).select(*_RATE_COLUMNS)


def update_rate_store(spark: SparkSession, inputs: Inputs, path: str, scale: float = RATE_SCALE) -> DataFrame:
    """Bring the stored regional rates up to date with every count that arrived since.

    Only the new rows are read and aggregated.  Their per-(year, region)
    strict totals are added to the stored ones; the reporting areas are
    extended with areas that gained their first panel row, and the region
    denominators and rates follow.  Groups without new rows and whose region
    gained no area keep their values.  The new state is committed as one
    version, so a second run finds nothing new and changes nothing, and a
    stopped run is redone from the last committed state.
    """
    rates_path, areas_path = f"{path}/rates", f"{path}/areas"
    current = store.latest_version(spark, rates_path)
    if current is None:
        raise ValueError(f"no stored rate table at {path}; build it first")
    newest = inputs.counts.agg(F.max(F.unix_micros("loaded_at")).alias("m")).first()["m"]
    if newest is None or newest < current:
        return store.read_version(spark, rates_path, current).select(*_RATE_COLUMNS)
    bound = newest + 1
    new_rows = inputs.counts.where((F.col("loaded_at") >= _at(current)) & (F.col("loaded_at") < _at(bound)))
    cells = store.materialize(panel.panel_cells(panel.clean_observations(new_rows), dimension_of(inputs)))
    old_rates = store.read_version(spark, rates_path, current)
    areas = store.read_version(spark, areas_path, current).unionByName(_entity_state(cells)).distinct()
    delta = rollups.region_totals(cells).withColumnRenamed("total", "delta").withColumn("__new", F.lit(True))
    old = old_rates.select("year", "region", "total").withColumn("__old", F.lit(True))
    both = join_null_safe(old, delta, ["year", "region"], "full")
    totals = both.select(
        "year",
        "region",
        F.when(F.col("__old").isNull(), F.col("delta"))
        .when(F.col("__new").isNull(), F.col("total"))
        .otherwise(F.col("total") + F.col("delta"))
        .alias("total"),
    )
    denominators = areas.groupBy("region").agg(
        strict_sum("population").alias("population"), strict_sum("area").alias("area")
    )
    rates = join_null_safe(totals, denominators, "region", "left").withColumn(
        "rate", scaled_rate("total", "area", scale)
    )
    store.write_version(areas, areas_path, bound)
    store.write_version(rates.select(*_RATE_COLUMNS), rates_path, bound)
    store.commit_version(spark, rates_path, bound)
    return store.read_version(spark, rates_path, bound).select(*_RATE_COLUMNS)


# ---------------------------------------------------------------------------
# chart tables


def chart_builders(
    cells: DataFrame,
    regions: Sequence[str],
    ids: Sequence[int],
    focus: str,
    patterns: dict[str, str],
    scale: float = RATE_SCALE,
) -> dict[str, Callable[[], DataFrame]]:
    """The seven saved chart tables, each as a function that builds it from one set of panel cells.

    Tables are built where they are written.
    """
    return {
        "chart_region_rate": lambda: charts.region_rate_chart(cells, scale),
        "chart_region_series_lines": lambda: charts.region_series_lines(cells, regions, scale),
        "chart_region_series_bars": lambda: charts.region_series_bars(cells, regions, scale),
        "chart_cohort_highlight": lambda: charts.cohort_highlight(cells, ids, focus, scale),
        "chart_cohort_vertebrates": lambda: charts.cohort_series_lines(cells, ids, patterns["vertebrates"], scale),
        "chart_cohort_invertebrates": lambda: charts.cohort_series_lines(cells, ids, patterns["invertebrates"], scale),
        "chart_cohort_plants": lambda: charts.cohort_series_lines(cells, ids, patterns["plants"], scale),
    }


def run_chart(
    spark: SparkSession, inputs: Inputs, build, path: str, by: Sequence[str] = panel.CELL_KEYS
) -> DataFrame:
    """Compute one chart table from the raw inputs, store it and return the stored table."""
    check_indicators(inputs)
    return save_and_reload(spark, build(cells_of(inputs, by)), path)


def run_all_charts(
    spark: SparkSession,
    inputs: Inputs,
    root: str,
    regions: Sequence[str],
    ids: Sequence[int],
    focus: str,
    patterns: dict[str, str],
    scale: float = RATE_SCALE,
) -> DataFrame:
    """Run the whole analysis and write every chart table below ``root``.

    The panel cells are built once and stored; every chart reads the stored
    cells.  The chart tables do not depend on one another, so they are built
    and written as concurrent Spark jobs and share the cluster's cores
    (each is small after aggregation and would leave most of them idle on
    its own).  Each chart table is replaced whole, so a rerun after a stop
    leaves complete tables.  Returns one row per table with its row count.
    """
    check_indicators(inputs)
    cells = store_cells(spark, inputs, f"{root}/panel_cells")
    builders = chart_builders(cells, regions, ids, focus, patterns, scale)

    def build_and_save(name: str) -> DataFrame:
        return save_and_reload(spark, builders[name](), f"{root}/{name}")

    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        futures = {name: pool.submit(build_and_save, name) for name in builders}
        written_tables = {name: future.result() for name, future in futures.items()}
    counts = []
    for name, written in written_tables.items():
        counts.append(written.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("chart"), "n_rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------------------
# input audit


def _copies(df: DataFrame) -> DataFrame:
    """Each distinct row once, with the number of its copies as ``__n``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))


def _rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("__n")))


def _checks(table: str, totals: DataFrame) -> DataFrame:
    """One row per column of a one-row table of totals."""
    rows = [F.struct(F.lit(c).alias("check"), F.coalesce(c, F.lit(0)).cast("long").alias("n")) for c in totals.columns]
    return totals.select(F.inline(F.array(*rows))).select(F.lit(table).alias("table_name"), "check", "n")


def audit_report(inputs: Inputs, series_labels=SERIES_LABELS, indicator_labels=INDICATOR_LABELS) -> DataFrame:
    """Data-quality counts of the three inputs, one row per (table_name, check).

    Each table is read once and grouped by all its columns; every check then
    counts distinct rows or adds up their copies.
    """
    counts, codes, indicators = inputs.counts, inputs.codes, inputs.indicators
    known_areas = codes.select("m49_code").distinct().withColumn("__known", F.lit(True))
    threat = join_null_safe(_copies(counts), known_areas, "iso_country", "left", "m49_code").agg(
        F.sum("__n").alias("rows"),
        F.sum(F.col("__n") - 1).alias("repeated_rows"),
        _rows_where(~in_list("series", list(series_labels))).alias("unmapped_series"),
        _rows_where(F.col("value").isNull()).alias("null_value"),
        _rows_where(F.col("value") < 0).alias("negative_value"),
        _rows_where(F.col("__known").isNull()).alias("unknown_area"),
    )

    used = in_list("series_name", list(indicator_labels))
    value = parse_decimal_comma("yr2020")
    known_codes = codes.where(F.col("code").isNotNull()).select("code").distinct().withColumn("__known", F.lit(True))
    sums = ["rows", "repeated_rows", "unknown_code", "bad_2020"]
    per_value = (
        join_null_safe(_copies(indicators), known_codes, "country_code", "left", "code")
        .groupBy("country_name", "country_code", "series_name")
        .agg(
            F.sum("__n").alias("rows"),
            F.sum(F.col("__n") - 1).alias("repeated_rows"),
            _rows_where(F.col("__known").isNull()).alias("unknown_code"),
            _rows_where(used & value.isNull()).alias("bad_2020"),
            F.min(F.when(used, value)).alias("lo"),
            F.max(F.when(used, value)).alias("hi"),
        )
    )
    indicator = per_value.agg(
        *[F.sum(c).alias(c) for c in sums], F.count(F.when(F.col("lo") != F.col("hi"), 1)).alias("conflicting_2020")
    )

    code = codes.groupBy("code").agg(F.count(F.lit(1)).alias("__n")).agg(
        F.sum("__n").alias("rows"), F.sum(F.col("__n") - 1).alias("repeated_code")
    )
    return (
        _checks("threat_counts", threat)
        .unionByName(_checks("country_indicators", indicator))
        .unionByName(_checks("country_codes", code))
    )
