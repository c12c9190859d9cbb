"""Stored jobs: conflict handling, reruns, incremental appends, late-count merges and the stream."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

import pytest

from panelrates.plans import jobs, panel, rollups
from panelrates.plans.sql_equivalents import CURRENT_COUNTS_SQL
from panelrates.sources import store
from panelrates.sources.readers import Inputs, read_inputs
from panelrates.streaming.current_counts_stream import read_current_counts, start_current_counts_stream
from panelrates.streaming.region_rate_stream import read_region_rate, start_region_rate_stream
from tests.compare import duckdb_rows, same_rows
from tests.golden import INDICATORS, POP, golden_inputs


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="panelrates-job-")


def test_conflicting_values_fail_before_writing(spark, folder):
    good = golden_inputs(spark)
    first = jobs.build_panel_job(spark, good, f"{folder}/dim", f"{folder}/panel").count()
    bad = golden_inputs(spark, indicators=INDICATORS + [("Alfa", "ALF", POP, "X", None, "1001", None)])
    with pytest.raises(jobs.ConflictingIndicatorValues):
        jobs.build_panel_job(spark, bad, f"{folder}/dim", f"{folder}/panel")
    assert spark.read.parquet(f"{folder}/panel").count() == first


def test_merge_dimension_keeps_old_table_on_conflict(spark, folder):
    good = golden_inputs(spark)
    merged = jobs.merge_dimension(spark, good, folder)
    expected = panel.build_dimension(good.indicators, good.codes)
    assert same_rows(_rows(merged), _rows(expected))[0]
    again = jobs.merge_dimension(spark, good, folder)
    assert same_rows(_rows(again), _rows(expected))[0]
    bad = golden_inputs(spark, indicators=INDICATORS + [("Alfa", "ALF", POP, "X", None, "7", None)])
    with pytest.raises(jobs.ConflictingIndicatorValues):
        jobs.merge_dimension(spark, bad, folder)
    assert same_rows(_rows(store.read_version(spark, folder)), _rows(expected))[0]


@pytest.mark.parametrize(
    "cutoffs",
    [
        [datetime(2030, 1, 1)],
        [datetime(2005, 6, 1, 12), datetime(2005, 6, 1, 12), datetime(2011, 1, 1), datetime(2030, 1, 1)],
        [datetime(2004, 1, 1), datetime(2023, 6, 1, 12), datetime(2030, 1, 1)],
    ],
)
def test_incremental_panel_equals_full_panel_whatever_the_cutoffs(spark, folder, cutoffs):
    inputs = golden_inputs(spark)
    for c in cutoffs:
        result = jobs.append_panel(spark, inputs, folder, c.replace(tzinfo=timezone.utc))
    full = panel.enrich_panel(panel.clean_observations(inputs.counts), jobs.dimension_of(inputs))
    assert same_rows(_rows(result), _rows(full))[0]


def test_incremental_run_stopped_before_commit_is_redone_once(spark, folder):
    inputs = golden_inputs(spark)
    cutoff = datetime(2030, 1, 1, tzinfo=timezone.utc)
    # a run that wrote its rows but stopped before committing them
    enriched = panel.enrich_panel(panel.clean_observations(inputs.counts), jobs.dimension_of(inputs))
    store.write_version(enriched, folder, jobs._micros(cutoff))
    assert store.latest_version(spark, folder) is None
    result = jobs.append_panel(spark, inputs, folder, cutoff)
    assert result.count() == enriched.count()


def test_late_counts_update_equals_full_rates_and_is_idempotent(spark, folder, sf001):
    inputs = read_inputs(spark, sf001)
    jobs.build_rate_store(spark, inputs, folder, datetime(2015, 1, 1, tzinfo=timezone.utc))
    once = _rows(jobs.update_rate_store(spark, inputs, folder))
    twice = _rows(jobs.update_rate_store(spark, inputs, folder))
    full = _rows(rollups.region_rate(jobs.cells_of(inputs)))
    assert same_rows(once, full)[0]
    assert same_rows(twice, full)[0]


def _streamed_with_a_stop(spark, counts, folder, start):
    """Run a stream over the early arrivals, then start it anew after the late ones have come."""
    from pyspark.sql import functions as F

    for part, arrived in (("a", F.year("loaded_at") < 2012), ("b", F.year("loaded_at") >= 2012)):
        counts.where(arrived).repartition(2).write.parquet(f"{folder}/in/{part}")
        start(spark, f"{folder}/in", f"{folder}/state", files_per_trigger=1).awaitTermination()


def test_stream_restart_neither_loses_nor_doubles(spark, folder, odd_dir):
    inputs = read_inputs(spark, odd_dir)
    _streamed_with_a_stop(spark, inputs.counts, folder, start_region_rate_stream)
    got = _rows(read_region_rate(spark, f"{folder}/state", jobs.dimension_of(inputs)))
    full = _rows(rollups.region_rate(jobs.cells_of(inputs)))
    ok, detail = same_rows(got, full)
    assert ok, detail


def test_current_counts_survive_a_stop(spark, folder, odd_dir):
    counts = read_inputs(spark, odd_dir).counts
    _streamed_with_a_stop(spark, counts, folder, start_current_counts_stream)
    got = _rows(read_current_counts(spark, f"{folder}/state"))
    ok, detail = same_rows(got, duckdb_rows(odd_dir, CURRENT_COUNTS_SQL)[1])
    assert ok, detail


def test_stream_without_arrivals_reads_as_empty(spark, folder):
    assert read_current_counts(spark, folder).count() == 0


def test_latest_arrival_is_not_lost_to_rounding(spark, folder):
    """A microsecond that a floating-point number of seconds would miss."""
    from pyspark.sql import functions as F

    inputs = golden_inputs(spark)
    moment = datetime(2005, 3, 20, 1, 17, 54, 132182, tzinfo=timezone.utc)
    late = F.timestamp_micros(F.lit(jobs._micros(moment)))
    same = Inputs(inputs.counts.withColumn("loaded_at", late), inputs.codes, inputs.indicators)
    latest = same.counts.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
    assert latest == 1111281474132182 == jobs._micros(moment)
    full = panel.enrich_panel(panel.clean_observations(same.counts), jobs.dimension_of(same))
    assert jobs.append_panel(spark, same, folder, latest).count() == full.count() > 0


def test_arrival_filter_reaches_the_scan(spark, sf0001):
    counts = read_inputs(spark, sf0001).counts.where(jobs.F.col("loaded_at") <= jobs._at(10**15))
    assert "LessThanOrEqual(loaded_at" in counts._jdf.queryExecution().executedPlan().toString()


def test_merge_replaces_a_stored_dimension_with_repeated_rows(spark, folder):
    inputs = golden_inputs(spark)
    expected = panel.build_dimension(inputs.indicators, inputs.codes)
    store.write_version(expected.unionByName(expected).unionByName(expected.limit(2)), folder, 1)
    store.commit_version(spark, folder, 1)
    assert same_rows(_rows(jobs.merge_dimension(spark, inputs, folder)), _rows(expected))[0]
