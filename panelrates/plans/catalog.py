"""Named analyses over a folder holding the three raw input tables.

Every function here takes a Spark session and the folder with
``threat_counts``, ``country_codes`` and ``country_indicators`` (as Parquet)
and returns a DataFrame.  They fix the analysis parameters (the chosen
region, the cohort, the highlighted area and so on) to the values below and
otherwise delegate to the composable functions in ``panelrates.plans``.

Jobs that store tables write below ``panelrates.sources.store.storage_root``,
in a folder named after the input folder.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrates.functions import expressions as X
from panelrates.functions.expressions import parse_decimal_comma, skip_sum, strict_max, strict_sum
from panelrates.functions.labels import INDICATOR_LABELS, RATE_SCALE, REGION_COLOURS, SERIES_LABELS
from panelrates.operators import aggregates, chartdata, tables
from panelrates.operators.joins import join_null_safe, semi_join
from panelrates.plans import area_names, charts, jobs, panel, reporting_gaps, reports, rollups, similar_areas
from panelrates.plans.column_dependencies import column_dependencies as dependencies_of
from panelrates.plans.rate_uncertainty import rate_uncertainty as regional_intervals
from panelrates.plans.trend_breaks import trend_breaks as find_trend_breaks
from panelrates.sources import store
from panelrates.sources.readers import Inputs, read_inputs, read_table

# Parameters of the analysis.
CHOSEN_REGIONS = ("Boreal",)
SELECTED_REGIONS = ("Austral", "Centra", "Orient")
COHORT_IDS = (7, 1000, 1001, 1002, 1003, 1004)
FOCUS_ENTITY = "Veloria Magna"
SERIES_PATTERNS = {"vertebrates": "Vertebrates", "invertebrates": "Inverteb", "plants": "Plant"}
NAME_FRAGMENT = "velor"
NEAR_TARGET = 100000.0
NEAR_TOLERANCE = 0.05
TOP_AREAS = 5
LATE_CUTOFF = datetime(2020, 1, 1, tzinfo=timezone.utc)
INCREMENTAL_CUTOFFS = (
    datetime(2000, 1, 1, tzinfo=timezone.utc),
    datetime(2010, 1, 1, tzinfo=timezone.utc),
    datetime(2020, 1, 1, tzinfo=timezone.utc),
)


def _inputs(spark: SparkSession, base_dir: str) -> Inputs:
    return read_inputs(spark, base_dir)


def _cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.cells_of(_inputs(spark, base_dir))


def _yearly_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """For answers over all series together: fewer groups are moved and joined."""
    return jobs.cells_of(_inputs(spark, base_dir), panel.YEARLY_KEYS)


def _areas(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = _inputs(spark, base_dir)
    return panel.reporting_areas(panel.clean_observations(inputs.counts), jobs.dimension_of(inputs))


def _counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "threat_counts")


def _indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "country_indicators")


def _codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "country_codes")


def job_folder(spark: SparkSession, job: str, base_dir: str) -> str:
    """Storage folder of a job run over one input folder."""
    slug = re.sub(r"[^A-Za-z0-9]+", "_", base_dir).strip("_") or "inputs"
    # Folders such as "a.b" and "a_b" have the same slug but not the same digest.
    return store.table_path(spark, job, f"{slug}-{sha256(base_dir.encode()).hexdigest()[:12]}")


# ---------------------------------------------------------------------------
# building the panel


def clean_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw counts renamed, trimmed to five columns and recoded."""
    return panel.clean_observations(_counts(spark, base_dir))


def build_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per area name and code with its measures, region and numeric code."""
    inputs = _inputs(spark, base_dir)
    return panel.build_dimension(inputs.indicators, inputs.codes)


def enrich_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every count with its area measures and region, without totals or missing population."""
    inputs = _inputs(spark, base_dir)
    return panel.enrich_panel(panel.clean_observations(inputs.counts), jobs.dimension_of(inputs))


def panel_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The joined counts the panel filters drop, with the reason; stored as a table of their own."""
    inputs = _inputs(spark, base_dir)
    rejects = panel.panel_rejects(panel.clean_observations(inputs.counts), jobs.dimension_of(inputs))
    return jobs.save_and_reload(spark, rejects, job_folder(spark, "panel_rejects", base_dir))


# ---------------------------------------------------------------------------
# denominators, summaries and rates


def entity_denominators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population and area of each reporting area, once per display name, region and measures."""
    return rollups.entity_denominators(_areas(spark, base_dir))


def region_denominators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population and area per region, strictly summed over its reporting areas."""
    return rollups.region_denominators(_areas(spark, base_dir))


def world_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts per year and series over every reporting area, with world population and area on each row."""
    return rollups.world_summary(_cells(spark, base_dir))


def region_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts per year, series and region, with that region's population and area."""
    return rollups.region_summary(_cells(spark, base_dir))


def reaggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regional summary values summed again per year and region (strict sums compose)."""
    return rollups.reaggregate(rollups.region_summary(_cells(spark, base_dir)))


def region_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Threatened taxa per 100,000 km2 of reporting area, per region and year."""
    return rollups.region_rate(_yearly_cells(spark, base_dir), RATE_SCALE)


def region_rate_selected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regional rate per year for the three selected regions only."""
    return rollups.region_rate(_yearly_cells(spark, base_dir), RATE_SCALE, SELECTED_REGIONS)


def region_series_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate per year and series within the chosen region."""
    return rollups.region_series_rate(_cells(spark, base_dir), CHOSEN_REGIONS, RATE_SCALE)


def region_entity_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate per display name, year and series for the areas of the chosen region."""
    return rollups.region_entity_rate(_cells(spark, base_dir), CHOSEN_REGIONS, RATE_SCALE, _areas(spark, base_dir))


def entity_rate_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate per display name, year and series over every region."""
    return rollups.entity_rate_all(_cells(spark, base_dir), RATE_SCALE, _areas(spark, base_dir))


def cohort_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """The display names behind the cohort's numeric area codes."""
    return rollups.cohort_members(_areas(spark, base_dir), COHORT_IDS)


def cohort_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate per display name, year and series for the cohort of areas."""
    return rollups.cohort_rate(_cells(spark, base_dir), COHORT_IDS, RATE_SCALE, _areas(spark, base_dir))


def cohort_series_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort rates of the series matching each taxon pattern, tagged with the pattern."""
    return rollups.cohort_series_rate(_cells(spark, base_dir), COHORT_IDS, list(SERIES_PATTERNS.values()), RATE_SCALE, _areas(spark, base_dir))


def reporting_areas_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reporting codes, names, names without an area and the area sum per region."""
    return rollups.reporting_areas_by_region(_areas(spark, base_dir))


def region_rate_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-on-year change of each region's rate."""
    return rollups.rate_trend(rollups.region_rate(_yearly_cells(spark, base_dir), RATE_SCALE))


def series_share_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each series' share of its region's count per year."""
    return rollups.series_shares(_cells(spark, base_dir))


def top_entities_by_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The areas with the highest rates per region, year and series."""
    return rollups.top_entities(rollups.entity_rate_all(_cells(spark, base_dir), RATE_SCALE, _areas(spark, base_dir)), TOP_AREAS)


def entity_rate_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every area's rank by rate within its region, per year and series."""
    return rollups.entity_rate_rank(rollups.entity_rate_all(_cells(spark, base_dir), RATE_SCALE, _areas(spark, base_dir)))


def find_entity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Denominators of the areas whose display name contains the search fragment, ignoring case."""
    return rollups.find_entity(_areas(spark, base_dir), NAME_FRAGMENT)


def _ordered_denominators(df: DataFrame) -> DataFrame:
    order = [
        F.col("area").asc_nulls_last(),
        F.col("entity").asc_nulls_last(),
        F.col("region").asc_nulls_last(),
        F.col("population").asc_nulls_last(),
    ]
    return tables.with_position(df, order).select(
        F.col("pos").cast("int").alias("pos"), "region", "entity", "population", "area"
    )


def entities_near_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Areas whose surface is strictly within 5% of the rate scale, smallest first."""
    near = tables.filter_band(rollups.entity_denominators(_areas(spark, base_dir)), "area", NEAR_TARGET, NEAR_TOLERANCE)
    return _ordered_denominators(near)


def sort_ascending(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area denominators with their position by area (missing last), entity, region, population."""
    return _ordered_denominators(rollups.entity_denominators(_areas(spark, base_dir)))


def frequency_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per recoded series before and after the panel filters."""
    inputs = _inputs(spark, base_dir)
    return rollups.frequency_before_after(panel.clean_observations(inputs.counts), jobs.dimension_of(inputs))


# ---------------------------------------------------------------------------
# chart data


def _region_rate_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.region_rate(_yearly_cells(spark, base_dir), RATE_SCALE).select("year", "region", "rate")


def clip_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regional rate points inside the chart's year axis, with tick years marked."""
    return chartdata.clip_domain(_region_rate_points(spark, base_dir)).select("year", "region", "rate", "tick")


def line_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """One year-ordered list of rate points per region, for the line chart."""
    return chartdata.line_series(_region_rate_points(spark, base_dir), ["region"])


def end_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """A label row for each region present at the table's latest year."""
    rates = _region_rate_points(spark, base_dir)
    marked = rates.withColumn("__latest", rollups.latest_over(rates))
    return marked.where(F.col("year") == F.col("__latest")).select("year", "region", "rate", F.col("region").alias("label"))


def category_colours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regional rate rows with each region's chart colour."""
    return chartdata.category_colours(_region_rate_points(spark, base_dir), "region", REGION_COLOURS)


def dodged_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side-by-side bar positions per year for the chosen region's series rates."""
    rates = rollups.region_series_rate(_cells(spark, base_dir), CHOSEN_REGIONS, RATE_SCALE)
    return chartdata.dodged_bars(rates.select("year", "series", "rate"))


def facet_panels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-area rate rows of the chosen region with a panel per series and shared axis ranges."""
    rates = store.materialize(
        rollups.region_entity_rate(_cells(spark, base_dir), CHOSEN_REGIONS, RATE_SCALE, _areas(spark, base_dir)).select(
            "entity", "year", "series", "rate"
        )
    )
    return chartdata.facet_panels(rates, "series").select(
        "entity", "year", "series", "rate", "panel", "x_min", "x_max", "y_min", "y_max"
    )


def chart_region_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-area rate lines of the chosen region, one panel per series (not stored)."""
    return charts.region_entity_lines(_cells(spark, base_dir), CHOSEN_REGIONS, RATE_SCALE, _areas(spark, base_dir))


def _chart_job(spark: SparkSession, base_dir: str, name: str, build, by=panel.CELL_KEYS) -> DataFrame:
    return jobs.run_chart(spark, _inputs(spark, base_dir), build, job_folder(spark, name, base_dir), by)


def chart_region_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored table of the regional rate-over-time chart, from the raw inputs."""
    return _chart_job(
        spark, base_dir, "chart_region_rate", lambda c: charts.region_rate_chart(c, RATE_SCALE), panel.YEARLY_KEYS
    )


def chart_region_series_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored line-chart table of the chosen region's series rates over time."""
    return _chart_job(
        spark, base_dir, "chart_region_series_lines", lambda c: charts.region_series_lines(c, CHOSEN_REGIONS, RATE_SCALE)
    )


def chart_region_series_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored side-by-side bar table of the chosen region's series rates."""
    return _chart_job(
        spark, base_dir, "chart_region_series_bars", lambda c: charts.region_series_bars(c, CHOSEN_REGIONS, RATE_SCALE)
    )


def chart_cohort_highlight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored cohort chart table: one area highlighted among grey peers, a panel per series."""
    return _chart_job(
        spark, base_dir, "chart_cohort_highlight", lambda c: charts.cohort_highlight(c, COHORT_IDS, FOCUS_ENTITY, RATE_SCALE, _areas(spark, base_dir))
    )


def chart_cohort_vertebrates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored cohort chart table of vertebrate rates per area over time."""
    pattern = SERIES_PATTERNS["vertebrates"]
    return _chart_job(
        spark, base_dir, "chart_cohort_vertebrates", lambda c: charts.cohort_series_lines(c, COHORT_IDS, pattern, RATE_SCALE, _areas(spark, base_dir))
    )


def chart_cohort_invertebrates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored cohort chart table of invertebrate rates per area over time."""
    pattern = SERIES_PATTERNS["invertebrates"]
    return _chart_job(
        spark, base_dir, "chart_cohort_invertebrates", lambda c: charts.cohort_series_lines(c, COHORT_IDS, pattern, RATE_SCALE, _areas(spark, base_dir))
    )


def chart_cohort_plants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored cohort chart table of plant rates per area over time."""
    pattern = SERIES_PATTERNS["plants"]
    return _chart_job(
        spark, base_dir, "chart_cohort_plants", lambda c: charts.cohort_series_lines(c, COHORT_IDS, pattern, RATE_SCALE, _areas(spark, base_dir))
    )


def run_all_charts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole analysis and write every saved chart table; one row per table."""
    return jobs.run_all_charts(
        spark,
        _inputs(spark, base_dir),
        job_folder(spark, "charts", base_dir),
        CHOSEN_REGIONS,
        COHORT_IDS,
        FOCUS_ENTITY,
        SERIES_PATTERNS,
        RATE_SCALE,
    )


# ---------------------------------------------------------------------------
# stored jobs


def build_panel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and store the area dimension and the enriched panel; return the stored panel."""
    folder = job_folder(spark, "panel", base_dir)
    return jobs.build_panel_job(spark, _inputs(spark, base_dir), f"{folder}/dimension", f"{folder}/panel")


def incremental_panel_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the counts in arrival batches (several cutoffs, then the latest arrival)."""
    inputs = _inputs(spark, base_dir)
    folder = job_folder(spark, "incremental_panel", base_dir)
    latest = inputs.counts.agg(F.max(F.unix_micros("loaded_at")).alias("m")).first()["m"]
    cutoffs = list(INCREMENTAL_CUTOFFS)
    if latest is not None:
        cutoffs.append(latest)
    result = None
    for cutoff in cutoffs:
        result = jobs.append_panel(spark, inputs, folder, cutoff)
    return result


def write_result(spark: SparkSession, base_dir: str) -> DataFrame:
    """The regional rate table written partitioned by region, then read back."""
    rates = rollups.region_rate(_yearly_cells(spark, base_dir), RATE_SCALE)
    return jobs.save_and_reload(spark, rates, job_folder(spark, "region_rate_by_region", base_dir), "region")


def audit_inputs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store one table of data-quality counts of the three inputs and return it."""
    report = jobs.audit_report(_inputs(spark, base_dir))
    return jobs.save_and_reload(spark, report, job_folder(spark, "input_audit", base_dir))


def _report_job(spark: SparkSession, base_dir: str, name: str, build) -> DataFrame:
    inputs = _inputs(spark, base_dir)
    jobs.check_indicators(inputs)
    return jobs.save_and_reload(spark, build(inputs), job_folder(spark, name, base_dir))


def area_map_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored table behind a world map: the latest rate of every listed area."""
    return _report_job(spark, base_dir, "area_map", reports.area_map)


def area_trends_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored table of how fast each area's rate rises or falls, per series."""
    return _report_job(spark, base_dir, "area_trends", reports.area_trends)


def lost_areas_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored table of the area codes that never reach the panel, with the cause."""
    return _report_job(spark, base_dir, "lost_areas", reports.lost_areas)


def peer_comparison_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored comparison of every area's latest rate with that of areas of nearly the same size."""
    return _report_job(spark, base_dir, "peer_comparison", reports.peer_comparison)


def rate_vintages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored regional rate table as it stood at the end of each year of arrival."""
    return _report_job(spark, base_dir, "rate_vintages", reports.rate_vintages)


def reconcile_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored comparison of supplied totals with their parts; the differing rows are stored on their own as well."""
    folder = job_folder(spark, "reconciled_totals", base_dir)
    compared = jobs.save_and_reload(spark, reports.reconciled_totals(_inputs(spark, base_dir)), f"{folder}/all")
    store.write_table(compared.where("difference <> 0"), f"{folder}/differing")
    return compared


def region_change_causes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored table of each region's change since its previous year, split into areas that went on, started and stopped reporting."""
    return _report_job(spark, base_dir, "region_change_causes", reporting_gaps.region_change_causes)


def gap_filled_rates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored table of regional rates as if every area had reported every year."""
    return _report_job(spark, base_dir, "gap_filled_rates", reporting_gaps.gap_filled_rates)


def fill_missing_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored table of the three parts of every supplied total, with missing ones estimated."""
    filled = reporting_gaps.fill_missing_counts(_inputs(spark, base_dir))
    return jobs.save_and_reload(spark, filled, job_folder(spark, "filled_counts", base_dir))


def match_area_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored table of the names that the code list lacks, with the listed areas they stand for."""
    matched = area_names.match_area_names(_inputs(spark, base_dir))
    return jobs.save_and_reload(spark, matched, job_folder(spark, "matched_names", base_dir))


def column_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored table of the columns that determine others in the raw inputs, with the rows that break the rule."""
    # Without the check for conflicting indicators: this report is there to explain them.
    found = dependencies_of(_inputs(spark, base_dir))
    return jobs.save_and_reload(spark, found, job_folder(spark, "column_dependencies", base_dir))


def trend_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored table of the straight pieces that each area's yearly rates consist of."""
    return _report_job(spark, base_dir, "trend_breaks", find_trend_breaks)


def similar_trajectories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored table of the five areas whose rates run most like each area's, per series."""
    return _report_job(spark, base_dir, "similar_trajectories", similar_areas.similar_trajectories)


def rate_uncertainty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored table of regional rates with intervals that show how much they hinge on single areas."""
    return _report_job(spark, base_dir, "rate_uncertainty", regional_intervals)


# ---------------------------------------------------------------------------
# single operators over the raw tables


def rename_positional(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw counts with every column renamed by position."""
    return tables.rename_positional(
        _counts(spark, base_dir), ["entity_id", "entity", "year", "series", "value", "notes", "source", "loaded_at"]
    )


def select_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw counts' columns from the area code to the value."""
    return tables.select_range(_counts(spark, base_dir), "iso_country", "value")


def select_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The indicator extract's name, code, indicator label and 2020 value."""
    return _indicators(spark, base_dir).select("country_name", "country_code", "series_name", "yr2020")


def drop_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The indicator extract without its indicator label column."""
    return _indicators(spark, base_dir).drop("series_name")


def derive_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator rows with the short indicator name and the parsed 2020 value."""
    return panel.indicator_values(_indicators(spark, base_dir), INDICATOR_LABELS)


def filter_in(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count rows of the cohort's numeric area codes."""
    return tables.filter_in(_counts(spark, base_dir), "iso_country", COHORT_IDS)


def filter_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count rows that carry a value."""
    return tables.filter_not_null(_counts(spark, base_dir), "value")


def filter_regex_exclude(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count rows whose series is not a supplied total (rows without a series stay)."""
    return tables.filter_regex_exclude(_counts(spark, base_dir), "series", "Total")


def filter_regex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count rows of the vertebrate series (case-sensitive match)."""
    return tables.filter_regex(_counts(spark, base_dir), "series", "Vertebrates")


def filter_regex_lower(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count rows whose lower-cased display name contains the search fragment."""
    return tables.filter_regex_lower(_counts(spark, base_dir), "country", NAME_FRAGMENT)


def filter_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension rows whose area lies strictly within 5% of the rate scale."""
    dimension = panel.build_dimension(_indicators(spark, base_dir), _codes(spark, base_dir))
    return tables.filter_band(dimension, "area", NEAR_TARGET, NEAR_TOLERANCE)


def filter_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count rows at the table-wide latest year."""
    return tables.filter_latest(_counts(spark, base_dir), "year")


def recode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw series label beside its short name (NULL when not an exact known label)."""
    counts = _counts(spark, base_dir)
    return counts.select("series", X.recode("series", SERIES_LABELS).alias("series_short"))


def translate_chars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each 2020 indicator text beside the same text with every comma turned into a dot."""
    indicators = _indicators(spark, base_dir)
    return indicators.select("yr2020", X.translate_chars("yr2020").alias("yr2020_dot"))


def parse_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each 2020 indicator text beside its value read as a decimal-comma number."""
    indicators = _indicators(spark, base_dir)
    return indicators.select("yr2020", parse_decimal_comma("yr2020").alias("value"))


def lowercase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct display name beside its lower-cased form."""
    counts = _counts(spark, base_dir)
    return counts.select("country").distinct().select("country", F.lower("country").alias("country_lower"))


def matching_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit: every 2020 indicator text that contains a decimal comma, repeats kept."""
    return aggregates.matching_values(_indicators(spark, base_dir), "yr2020", ",")


def distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The series labels that occur, NULL included."""
    return aggregates.distinct_values(_counts(spark, base_dir), "series")


def distinct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw counts without exact repeats."""
    return _counts(spark, base_dir).distinct()


def distinct_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct (numeric code, display name) pairs of the raw counts."""
    return _counts(spark, base_dir).select("iso_country", "country").distinct()


def global_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole table's value sum, strict and skipping missing values, and the missing count."""
    counts = _counts(spark, base_dir)
    return counts.agg(
        strict_sum("value").alias("strict_sum"),
        skip_sum("value").alias("skip_sum"),
        (F.count(F.lit(1)) - F.count("value")).alias("n_null"),
    )


def global_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest reference year and arrival time (missing if any is missing)."""
    counts = _counts(spark, base_dir)
    return counts.agg(strict_max("year").alias("max_year"), strict_max("loaded_at").alias("max_loaded_at"))


def group_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict value sum and row count per area code, year and raw series label."""
    counts = _counts(spark, base_dir)
    return counts.groupBy("iso_country", "year", "series").agg(
        strict_sum("value").alias("value"), F.count(F.lit(1)).alias("n_rows")
    )


def group_sum_multi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict sums of population, area and density per region of the dimension."""
    dimension = panel.build_dimension(_indicators(spark, base_dir), _codes(spark, base_dir))
    return aggregates.group_strict_sums(dimension, ["region"], ["population", "area", "density"])


def pivot_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """The indicator extract as one row per area name and code, one column per measure."""
    return panel.pivot_indicators(_indicators(spark, base_dir), _codes(spark, base_dir))


def profile_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, row count, NULL count and smallest and largest value of every count-table column."""
    return aggregates.profile_table(_counts(spark, base_dir))


def join_semi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator rows whose area code is in the code list."""
    return semi_join(_indicators(spark, base_dir), _codes(spark, base_dir), "country_code", "code")


def join_natural_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area name and code pairs of the extract and the code list, full outer joined on both."""
    codes = _codes(spark, base_dir)
    pairs = (
        semi_join(_indicators(spark, base_dir), codes, "country_code", "code")
        .select(F.col("country_name").alias("name"), F.col("country_code").alias("code"))
        .distinct()
        .withColumn("in_extract", F.lit(True))
    )
    joined = join_null_safe(pairs, codes.select("name", "code", "region", "m49_code"), how="full")
    return joined.select("name", "code", "region", "m49_code", F.coalesce("in_extract", F.lit(False)).alias("in_extract"))


def join_left_mapped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every count row with the code-list columns of its numeric area code."""
    codes = _codes(spark, base_dir).select("m49_code", "name", "code", "region", "alt_name")
    return join_null_safe(_counts(spark, base_dir), codes, "iso_country", "left", "m49_code", lookup=True)


def join_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-(year, region) totals with the region denominators.

    Both sides come from the same panel, so every region has totals and
    denominators; the outer join is computed in one pass.
    """
    cells = _yearly_cells(spark, base_dir)
    return rollups.totals_with_denominators(cells, ["year", "region"], "region").select(
        "year", "region", "total", "population", "area"
    )


def join_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-name yearly totals with every denominator of that display name (shared names fan out)."""
    cells = _yearly_cells(spark, base_dir)
    return rollups.name_totals_with_denominators(cells, ["entity", "year"], areas=_areas(spark, base_dir)).select(
        "entity", "year", "total", "region", "population", "area"
    )


def attach_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region denominators with the world's totals on every row."""
    return rollups.attach_world_totals(rollups.region_denominators(_areas(spark, base_dir)))


def scaled_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full-join rows of regional totals and denominators with their rate per 100,000 km2."""
    rows = join_full(spark, base_dir)
    return rows.select("year", "region", "total", "area", X.scaled_rate("total", "area", RATE_SCALE).alias("rate"))


def unit_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """The caption of a rate per area of each dimension row, its area in plain digits."""
    return build_dimension(spark, base_dir).select("name", "code", X.unit_caption("area").alias("unit"))
