"""Plan shape: no Python evaluation, pruned and filtered scans, no single-task stage in the flagship."""

from __future__ import annotations

import contextlib
import io

import pytest

from panelrates.plans import catalog, jobs
from panelrates.plans.sql_equivalents import SQL_BY_QUERY
from panelrates.sources.readers import read_inputs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
LAZY = sorted(
    n for n in SQL_BY_QUERY
    if hasattr(catalog, n) and not n.startswith("chart_") and not n.endswith("_job") and n not in {
        "run_all_charts", "build_panel_job", "incremental_panel_build", "write_result",
        "audit_inputs_job", "panel_rejects",
    }
)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY)
def test_no_python_evaluation(spark, sf0001, name):
    text = plan_text(getattr(catalog, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_flagship_reads_only_needed_columns_and_has_no_single_partition(spark, sf0001):
    text = plan_text(catalog.region_rate(spark, sf0001))
    scans = [line for line in text.splitlines() if "ReadSchema" in line and "iso_country" in line]
    assert scans, text
    for line in scans:
        assert "footnotes" not in line and "loaded_at" not in line and "source" not in line
    assert "SinglePartition" not in text
    # the counts are read once: numerators and denominators come from one pass
    assert text.count("threat_counts.parquet") == 1


def test_audit_reads_each_table_once(spark, sf0001):
    text = plan_text(jobs.audit_report(read_inputs(spark, sf0001)))
    assert text.count("threat_counts.parquet") == text.count("country_indicators.parquet") == 1


def test_filters_reach_the_scan(spark, sf0001):
    text = plan_text(catalog.filter_in(spark, sf0001))
    assert "In(iso_country, [1000,1001,1002,1003,1004,7])" in text
    text = plan_text(catalog.filter_not_null(spark, sf0001))
    assert "IsNotNull(value)" in text


def test_cohort_cuts_the_counts_before_the_first_shuffle(spark, sf0001):
    text = plan_text(catalog.cohort_rate(spark, sf0001))
    assert "BroadcastHashJoin LeftSemi" in text
    assert "In(iso_country, [1000,1001,1002,1003,1004,7])" in text


def test_top_areas_keep_k_rows_per_group_before_the_shuffle(spark, sf0001):
    text = plan_text(catalog.top_entities_by_rate(spark, sf0001))
    tree = text.split("\n\n")[0]
    limits = [i for i, line in enumerate(tree.splitlines()) if "WindowGroupLimit" in line]
    assert len(limits) == 2, tree


def test_counts_pass_the_code_list_unsorted(spark, sf0001):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a long code list
    try:
        text = plan_text(catalog.join_left_mapped(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "ShuffledHashJoin" in text and "Sort" not in text.replace("SortAggregate", "")
