"""Laws of the rollups, checked on generated panels.

Every area name, code and number here is made up for the tests.

* Region totals compose to world totals (strict sums compose).
* Results do not depend on row order or partitioning.
* Repeated indicator rows and provider-supplied totals change nothing.
* Positions within groups match a full sort, whatever the number of ranges.
"""

from __future__ import annotations

from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelrates.plans import jobs, rollups
from panelrates.sources.readers import Inputs
from panelrates.sources.schemas import COUNTRY_CODES, COUNTRY_INDICATORS, THREAT_COUNTS
from tests.compare import same_rows

LABELS = [
    "Threatened taxa: Vertebrates (count)",
    "Threatened taxa: Invertebrates (count)",
    "Threatened taxa: Plants (count)",
    "threatened taxa: plants (count)",
    "Fungi",
    None,
]
TOTAL = "Threatened taxa: Total (count)"
LISTED = [1, 2, 3, 4, 5]
REGIONS = ["North", "South", "East"]
AREA_TEXT = ["12,5", "100", "2.000,5", "..", "", "7,25"]
STAMP = datetime(2020, 1, 1, 0, 0, 0)

count_rows = st.lists(
    st.tuples(
        st.sampled_from(LISTED + [6]),
        st.booleans(),
        st.integers(2000, 2003),
        st.sampled_from(LABELS),
        st.one_of(st.none(), st.integers(-5, 1000)),
    ),
    min_size=1,
    max_size=40,
)
area_setup = st.tuples(
    st.lists(st.sampled_from(REGIONS), min_size=len(LISTED), max_size=len(LISTED)),
    st.lists(st.sampled_from(AREA_TEXT), min_size=len(LISTED), max_size=len(LISTED)),
    st.lists(st.booleans(), min_size=len(LISTED), max_size=len(LISTED)),
)

SETTINGS = settings(
    max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow]
)


def _name(code: int, upper: bool) -> str:
    name = f"Area{code}"
    return name.upper() if upper else name


def _counts(rows):
    return [(code, _name(code, upper), year, label, value, None, "register", STAMP) for code, upper, year, label, value in rows]


def _codes():
    return [(_name(c, False), f"A{c:02d}", None, _name(c, False), c) for c in LISTED]


def _inputs(spark, rows, setup, extra_indicators=(), slices=None):
    regions, areas, has_population = setup
    codes = [(n, code, regions[i], alt, m49) for i, (n, code, _, alt, m49) in enumerate(_codes())]
    indicators = []
    for i, (n, code, _, _, _) in enumerate(codes):
        if has_population[i]:
            indicators.append((n, code, "Population, all persons", "PX", None, f"{1000 * (i + 1)}", None))
        indicators.append((n, code, "Area, land and water (km2)", "AX", None, areas[i], None))
    indicators += list(extra_indicators)
    counts = spark.createDataFrame(_counts(rows), THREAT_COUNTS)
    if slices:
        counts = counts.repartition(slices)
    return Inputs(
        counts=counts,
        codes=spark.createDataFrame(codes, COUNTRY_CODES),
        indicators=spark.createDataFrame(indicators, COUNTRY_INDICATORS),
    )


def _strict(values):
    return None if any(v is None for v in values) else sum(values)


@SETTINGS
@given(rows=count_rows, setup=area_setup)
def test_region_totals_compose_to_world_totals(spark, rows, setup):
    cells = jobs.cells_of(_inputs(spark, rows, setup))
    regional = {}
    for r in rollups.region_summary(cells).collect():
        regional.setdefault((r.year, r.series), []).append(r.value)
    world = {(r.year, r.series): r.value for r in rollups.world_summary(cells).collect()}
    assert set(world) == set(regional)
    for key, value in world.items():
        assert value == _strict(regional[key])


@SETTINGS
@given(rows=count_rows, setup=area_setup, slices=st.integers(1, 5), seed=st.randoms())
def test_rates_ignore_row_order_and_partitioning(spark, rows, setup, slices, seed):
    shuffled = list(rows)
    seed.shuffle(shuffled)
    base = rollups.region_rate(jobs.cells_of(_inputs(spark, rows, setup))).collect()
    other = rollups.region_rate(jobs.cells_of(_inputs(spark, shuffled, setup, slices=slices))).collect()
    ok, detail = same_rows([tuple(r) for r in base], [tuple(r) for r in other])
    assert ok, detail


@SETTINGS
@given(rows=count_rows, setup=area_setup, totals=st.lists(st.tuples(st.sampled_from(LISTED + [6]), st.integers(2000, 2003)), max_size=6))
def test_repeated_indicators_and_supplied_totals_change_nothing(spark, rows, setup, totals):
    base = rollups.region_rate(jobs.cells_of(_inputs(spark, rows, setup))).collect()
    regions, areas, has_population = setup
    repeats = [
        (_name(c, False), f"A{c:02d}", "Area, land and water (km2)", "AX", None, areas[i], None)
        for i, c in enumerate(LISTED)
    ]
    with_totals = list(rows) + [(code, False, year, TOTAL, 10**6) for code, year in totals]
    other = rollups.region_rate(jobs.cells_of(_inputs(spark, with_totals, setup, extra_indicators=repeats))).collect()
    ok, detail = same_rows([tuple(r) for r in base], [tuple(r) for r in other])
    assert ok, detail


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["g1", "g2", None]), st.one_of(st.none(), st.integers(0, 3)), st.sampled_from(["a", "b", None])),
        min_size=1,
        max_size=60,
    ),
    ranges=st.integers(1, 6),
)
def test_group_positions_match_a_sort(spark, rows, ranges):
    from pyspark.sql import functions as F
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from panelrates.operators.tables import with_group_position

    schema = StructType([StructField("g", StringType()), StructField("v", LongType()), StructField("t", StringType())])
    df = spark.createDataFrame(rows, schema)
    order = [F.col("v").desc_nulls_last(), F.col("t").asc_nulls_last()]
    got = {}
    for r in with_group_position(df, ["g"], order, "rank", ranges=ranges).collect():
        got.setdefault(r.g, []).append((r.rank, r.v, r.t))

    def key(row):
        _, v, t = row
        return (v is None, -(v or 0), t is None, t or "")

    assert sum(len(v) for v in got.values()) == len(rows)
    for g, ranked in got.items():
        ranked.sort()
        assert [k for k, _, _ in ranked] == list(range(1, len(ranked) + 1))
        brute = sorted(((0, v, t) for gg, v, t in rows if gg == g), key=key)
        assert [(v, t) for _, v, t in ranked] == [(v, t) for _, v, t in brute]
