"""Reports over all areas on the hand-sized panel, every expected row worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from panelrates.operators.joins import join_null_safe
from panelrates.plans import jobs, panel, rollups
from tests.compare import same_rows
from tests.golden import COUNTS, V, golden_inputs

MOMENT = datetime(2023, 6, 1, 12)


def check(df, expected):
    ok, detail = same_rows([tuple(r) for r in df.collect()], expected)
    assert ok, detail


def test_a_shared_display_name_meets_every_denominator(spark):
    counts = [(1, "Same", 2004, V, 10, None, "s", MOMENT), (2, "Same", 2004, V, 20, None, "s", MOMENT)]
    cells = jobs.cells_of(golden_inputs(spark, counts=counts))
    expected = [
        ("Same", 2004, "Vertebrates", 30, "North", 1000.0, 95000.0, 3000000 / 95000),
        ("Same", 2004, "Vertebrates", 30, "North", 3000.0, 105000.0, 3000000 / 105000),
    ]
    check(rollups.entity_rate_all(cells), expected)
    check(rollups.region_entity_rate(cells, ["North"]), expected)
    check(rollups.name_totals_with_denominators(cells, ["entity", "year"]), [(r[0], r[1], *r[3:7]) for r in expected])


def test_world_totals_beside_the_regions(spark):
    cells = jobs.cells_of(golden_inputs(spark))
    check(rollups.attach_world_totals(rollups.region_denominators(cells)), [
        ("North", 4000.0, 200000.0, 5000.0, None),
        ("South", 500.0, 100000.0, 5000.0, None),
        ("East", 500.0, None, 5000.0, None),
    ])


def test_rejected_counts_and_why(spark):
    inputs = golden_inputs(spark)
    check(panel.panel_rejects(panel.clean_observations(inputs.counts), jobs.dimension_of(inputs)), [
        (1, "Alfa", 2004, "Total", 20, "total_series"),
        (4, "Delta", 2004, "Vertebrates", 100, "no_population"),
        (7, "Golf", 2004, "Vertebrates", 100, "no_population"),
        (8, "Hotel", 2004, "Total", 9, "total_series"),
        (99, "Zulu", 2004, "Vertebrates", 100, "no_population"),
    ])


def test_audit_of_the_inputs(spark):
    check(jobs.audit_report(golden_inputs(spark, counts=COUNTS + COUNTS[:1])), [
        ("threat_counts", "rows", 19),
        ("threat_counts", "repeated_rows", 1),
        ("threat_counts", "unmapped_series", 1),
        ("threat_counts", "null_value", 1),
        ("threat_counts", "negative_value", 0),
        ("threat_counts", "unknown_area", 1),
        ("country_indicators", "rows", 20),
        ("country_indicators", "repeated_rows", 1),
        ("country_indicators", "unknown_code", 2),
        ("country_indicators", "bad_2020", 2),
        ("country_indicators", "conflicting_2020", 0),
        ("country_codes", "rows", 8),
        ("country_codes", "repeated_code", 0),
    ])


def test_a_join_without_keys_uses_the_shared_columns(spark):
    left = spark.createDataFrame([("a", 1, "x"), (None, 2, "y")], "k string, n int, l string")
    right = spark.createDataFrame([("a", 1, "r"), (None, 2, "s"), ("a", 2, "t")], "k string, n int, r string")
    check(join_null_safe(left, right, how="full"), [("a", 1, "x", "r"), (None, 2, "y", "s"), ("a", 2, None, "t")])
    with pytest.raises(ValueError, match="share no column"):
        join_null_safe(left.select("l"), right)
