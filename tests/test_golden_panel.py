"""The analysis on a hand-sized panel whose dirty rows each exercise one rule."""

from __future__ import annotations

import pytest

from panelrates.plans import charts, panel, rollups
from tests.golden import golden_inputs


@pytest.fixture(scope="module")
def cells(spark):
    inputs = golden_inputs(spark)
    dimension = panel.build_dimension(inputs.indicators, inputs.codes)
    return panel.panel_cells(panel.clean_observations(inputs.counts), dimension)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_region_rate(cells):
    got = rows(rollups.region_rate(cells), "year", "region")
    assert got == [
        (2003, "South", 1, 500.0, 100000.0, 1.0),
        (2004, "North", 40, 4000.0, 200000.0, 20.0),
        (2004, "South", 5, 500.0, 100000.0, 5.0),
        (2010, "South", None, 500.0, 100000.0, None),
        (2022, "East", 8, 500.0, None, None),
        (2022, "North", 42, 4000.0, 200000.0, 21.0),
    ]


def test_frequencies_before_and_after(spark, cells):
    inputs = golden_inputs(spark)
    obs = panel.clean_observations(inputs.counts)
    dimension = panel.build_dimension(inputs.indicators, inputs.codes)
    freq = {(r.stage, r.series): r.n for r in rollups.frequency_before_after(obs, dimension).collect()}
    assert {k[1]: v for k, v in freq.items() if k[0] == "before"} == {
        "Invertebrates": 1, "Plants": 4, "Total": 2, "Vertebrates": 10,
    }
    assert {k[1]: v for k, v in freq.items() if k[0] == "after"} == {
        "Invertebrates": 1, "Plants": 4, "Vertebrates": 7,
    }


def test_world_summary_keeps_null_series_and_strict_sums(cells):
    got = {(r.year, r.series): r.value for r in rollups.world_summary(cells).collect()}
    assert got == {
        (2003, "Plants"): 1,
        (2004, "Invertebrates"): 4, (2004, "Plants"): 11, (2004, "Vertebrates"): 30,
        (2010, "Plants"): None, (2010, "Vertebrates"): 3,
        (2022, "Vertebrates"): 48, (2022, None): 2,
    }


def test_region_series_rate_north(cells):
    got = {(r.year, r.series): r.rate for r in rollups.region_series_rate(cells, ["North"]).collect()}
    assert got == {
        (2004, "Invertebrates"): 2.0, (2004, "Plants"): 3.0, (2004, "Vertebrates"): 15.0,
        (2022, "Vertebrates"): 20.0, (2022, None): 1.0,
    }


def test_cohort_vertebrates(cells):
    got = rows(
        rollups.cohort_series_rate(cells, [1, 4, 6], ["Vertebrates"]).select("entity", "year", "rate"), "entity", "year"
    )
    assert got == [("Alfa", 2004, 10.526315789473685), ("Alfa", 2022, 20.0), ("Foxtrot", 2022, 1600.0)]


def test_band_is_strict(cells):
    near = rollups.entity_denominators(cells).where("area > 95000 and area < 105000")
    assert [r.entity for r in near.collect()] == ["Charlie"]


def test_end_labels_only_at_latest_year(cells):
    chart = charts.region_rate_chart(cells)
    labels = {(r.year, r.region): r.end_label for r in chart.collect() if r.end_label}
    assert labels == {(2022, "East"): "East", (2022, "North"): "North"}
    assert {r.year for r in chart.collect()} == {2004, 2010, 2022}


def test_reporting_areas(cells):
    got = {r.region: (r.n_areas, r.n_names, r.n_names_without_area, r.area) for r in
           rollups.reporting_areas_by_region(cells).collect()}
    assert got == {"North": (2, 2, 0, 200000.0), "South": (1, 1, 0, 100000.0), "East": (2, 2, 1, None)}


def test_dimension_splits_misspelled_area(spark):
    inputs = golden_inputs(spark)
    dim = panel.build_dimension(inputs.indicators, inputs.codes)
    golf = sorted((r.name, r.population, r.region) for r in dim.where("code = 'GOL'").collect())
    assert golf == [("Golf", None, "South"), ("Golf Rep.", 900.0, None)]
    assert dim.where("code = 'WLD'").count() == 0
    assert dim.where("name = 'Alfa'").first().population == 1000.0


def test_cohort_rates_are_the_rates_of_its_names(spark, cells):
    from pyspark.sql import functions as F

    inputs = golden_inputs(spark)
    areas = panel.reporting_areas(panel.clean_observations(inputs.counts), panel.build_dimension(inputs.indicators, inputs.codes))
    own = cells.where(F.col("entity_id").isin(1, 3))
    names = {r.entity for r in own.select("entity").distinct().collect()}
    cohort = rows(rollups.cohort_rate(cells, [1, 3]), "entity", "year", "series", "region")
    assert cohort and {r[0] for r in cohort} == names
    assert cohort == rows(rollups.cohort_rate(cells, [1, 3], areas=areas), "entity", "year", "series", "region")


def test_two_areas_sharing_one_name_fan_out(spark):
    from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

    # Made-up cells: codes 1 and 2 both report as "Twin", in different regions.
    text, whole, real = StringType(), LongType(), DoubleType()
    schema = StructType([StructField(n, t) for n, t in [
        ("entity_id", whole), ("entity", text), ("year", whole), ("series", text), ("n_rows", whole), ("n_values", whole),
        ("value_sum", whole), ("region", text), ("population", real), ("area", real)]])
    twins = spark.createDataFrame(
        [(1, "Twin", 2020, "Plants", 1, 1, 4, "North", 10.0, 200000.0), (2, "Twin", 2020, "Plants", 1, 1, 6, "South", 20.0, 500000.0)], schema
    )
    assert sorted(tuple(r) for r in rollups.entity_rate_all(twins).collect()) == [
        ("Twin", 2020, "Plants", 10, "North", 10.0, 200000.0, 5.0),
        ("Twin", 2020, "Plants", 10, "South", 20.0, 500000.0, 2.0),
    ]
    assert sorted((r.total, r.region, r.rate) for r in rollups.region_entity_rate(twins, ["North"]).collect()) == [
        (4, "North", 2.0), (4, "South", 0.8)
    ]


def test_unit_captions_have_plain_digits(spark):
    from panelrates.functions.expressions import unit_caption

    df = spark.createDataFrame([(100000.0,), (8515000.5,), (0.25,), (1e15,), (0.0,), (None,)], "area double")
    assert [r[0] for r in df.select(unit_caption("area")).collect()] == [
        f"Threatened taxa / {n} km2" for n in ("100000", "8515000.5", "0.25", "1000000000000000", "0")
    ] + [None]


def test_rate_trend_compares_with_the_previous_reporting_year(cells):
    got = rows(rollups.rate_trend(rollups.region_rate(cells)), "region", "year")
    assert got == [
        (2022, "East", 8, None, None, None, None, None, None),
        (2004, "North", 40, 20.0, None, None, None, None, None),
        (2022, "North", 42, 21.0, 2004, 40, 20.0, 2, 1.0),
        (2003, "South", 1, 1.0, None, None, None, None, None),
        (2004, "South", 5, 5.0, 2003, 1, 1.0, 4, 4.0),
        (2010, "South", None, None, 2004, 5, 5.0, None, None),
    ]


def test_series_shares_are_strict(cells):
    got = {(r.year, r.region, r.series): (r.value, r.region_total, r.share) for r in rollups.series_shares(cells).collect()}
    assert got[(2004, "North", "Invertebrates")] == (4, 40, 0.1)
    assert got[(2004, "North", "Plants")] == (6, 40, 0.15)
    assert got[(2004, "North", "Vertebrates")] == (30, 40, 0.75)
    assert got[(2004, "South", "Plants")] == (5, 5, 1.0)
    assert got[(2010, "South", "Plants")] == (None, None, None)
    assert got[(2010, "South", "Vertebrates")] == (3, None, None)
    assert got[(2022, "East", "Vertebrates")] == (8, 8, 1.0)
    assert got[(2022, "North", "Vertebrates")] == (40, 42, pytest.approx(40 / 42))
    assert got[(2022, "North", None)] == (2, 42, pytest.approx(2 / 42))
