"""Single rules: strict sums, NULL-safe joins, text rules, number parsing, pivots, rates, positions."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from panelrates.functions.expressions import (
    combine_strict_sums,
    in_list,
    parse_decimal_comma,
    recode,
    scaled_rate,
    strict_max,
    strict_sum,
)
from panelrates.functions.labels import SERIES_LABELS
from panelrates.operators.aggregates import pivot_checked, profile_table
from panelrates.operators.chartdata import dodged_bars, line_series, panel_numbers
from panelrates.operators.joins import join_null_safe
from panelrates.operators.tables import (
    filter_latest,
    filter_regex_exclude,
    range_numbered,
    select_range,
    with_group_position,
    with_position,
)
from panelrates.sources.headers import normalize_headers

KV = StructType([StructField("k", StringType()), StructField("v", LongType())])


def test_strict_sum_is_null_with_one_missing_and_zero_when_empty(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", 2), ("b", 3)], KV)
    got = {r.k: r.s for r in df.groupBy("k").agg(strict_sum("v").alias("s")).collect()}
    assert got == {"a": None, "b": 5}
    assert df.where("false").agg(strict_sum("v").alias("s")).first().s == 0


def test_strict_sums_compose(spark):
    rows = [(random.choice("abc"), random.choice([None, 1, 2, 3])) for _ in range(200)]
    df = spark.createDataFrame(rows, KV).withColumn("part", F.rand(7) < 0.5)
    partial = df.groupBy("k", "part").agg(
        F.count(F.lit(1)).alias("n"), F.count("v").alias("nv"), F.sum("v").alias("s")
    )
    combined = {r.k: r.t for r in partial.groupBy("k").agg(combine_strict_sums("n", "nv", "s").alias("t")).collect()}
    direct = {r.k: r.t for r in df.groupBy("k").agg(strict_sum("v").alias("t")).collect()}
    assert combined == direct


def test_strict_max(spark):
    df = spark.createDataFrame([("a", 1), ("a", None)], KV)
    assert df.agg(strict_max("v").alias("m")).first().m is None


def test_null_keys_match_in_every_join(spark):
    left = spark.createDataFrame([(None, 1), ("x", 2), ("y", 3)], KV)
    right = spark.createDataFrame([(None, 10), ("x", 20), ("z", 30)], KV).withColumnRenamed("v", "w")
    inner = {(r.k, r.v, r.w) for r in join_null_safe(left, right, "k", "inner").collect()}
    assert inner == {(None, 1, 10), ("x", 2, 20)}
    full = {(r.k, r.v, r.w) for r in join_null_safe(left, right, "k", "full").collect()}
    assert full == {(None, 1, 10), ("x", 2, 20), ("y", 3, None), ("z", None, 30)}
    semi = {r.k for r in join_null_safe(left, right, "k", "left_semi").collect()}
    assert semi == {None, "x"}


def test_exclusion_keeps_missing_labels(spark):
    df = spark.createDataFrame([("a Total b", 1), (None, 2), ("total", 3)], KV)
    assert sorted(r.v for r in filter_regex_exclude(df, "k", "Total").collect()) == [2, 3]


def test_recode_is_exact_with_no_default(spark):
    labels = list(SERIES_LABELS) + [
        "threatened taxa: vertebrates (count)",
        "Threatened taxa:  Plants (count)",
        "Threatened taxa: Plants (count) ",
        None,
    ]
    df = spark.createDataFrame([(x, 0) for x in labels], KV)
    got = [r.s for r in df.select(recode("k", SERIES_LABELS).alias("s")).collect()]
    assert got == ["Vertebrates", "Invertebrates", "Plants", "Total", None, None, None, None]


@pytest.mark.parametrize(
    "text, value",
    [
        ("1234,5", 1234.5), ("1234", 1234.0), (" 12 ", 12.0), ("-1e3", -1000.0), (",5", 0.5), ("12,", 12.0),
        ("1,234", 1.234), ("+3", 3.0),
        ("1.234,5", None), ("..", None), ("", None), ("NaN", None), ("Inf", None), ("0x1A", None),
        ("1f", None), ("abc", None), (None, None), ("1 2", None),
    ],
)
def test_decimal_comma_parsing(spark, text, value):
    df = spark.createDataFrame([(text, 0)], KV)
    assert df.select(parse_decimal_comma("k").alias("x")).first().x == value


def test_pivot_fails_on_conflicting_cells(spark):
    schema = StructType(
        [StructField("id", StringType()), StructField("name", StringType()), StructField("value", DoubleType())]
    )
    ok = spark.createDataFrame([("a", "p", 1.0), ("a", "p", 1.0), ("a", None, 5.0), ("b", "q", 2.0)], schema)
    wide = {r.id: (r.p, r.q) for r in pivot_checked(ok, ["id"], "name", "value", ["p", "q"]).collect()}
    assert wide == {"a": (1.0, None), "b": (None, 2.0)}
    bad = spark.createDataFrame([("a", "p", 1.0), ("a", "p", 2.0)], schema)
    with pytest.raises(PySparkException):
        pivot_checked(bad, ["id"], "name", "value", ["p", "q"]).select("q").collect()


def test_rate_is_missing_on_zero_or_missing_area_and_never_overflows(spark):
    schema = StructType([StructField("n", LongType()), StructField("d", DoubleType())])
    df = spark.createDataFrame([(5, 0.0), (5, None), (None, 2.0), (2**62, 1.0), (3, 4.0)], schema)
    got = [r.r for r in df.select(scaled_rate("n", "d").alias("r")).collect()]
    assert got[:3] == [None, None, None]
    assert got[3] == pytest.approx(1e5 * 2**62)
    assert got[4] == 75000.0


def test_membership_never_null(spark):
    df = spark.createDataFrame([(None, 1), ("a", 2), ("b", 3)], KV)
    assert [r.m for r in df.orderBy("v").select(in_list("k", ["a"]).alias("m")).collect()] == [False, True, False]
    assert [r.m for r in df.orderBy("v").select(in_list("k", [None]).alias("m")).collect()] == [True, False, False]


def test_positions_match_a_full_sort(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice(["x", "y", None]), rng.choice([None, 1.0, 2.5, 2.5, 1e6, -3.0, 0.0]), rng.choice(["p", "q"]), float(i % 3))
        for i in range(300)
    ]
    schema = StructType(
        [StructField("region", StringType()), StructField("area", DoubleType()),
         StructField("entity", StringType()), StructField("population", DoubleType())]
    )
    df = spark.createDataFrame(rows, schema)
    order = [F.col(c).asc_nulls_last() for c in ("area", "entity", "region", "population")]
    got = sorted(
        (r.pos, (r.area, r.entity, r.region, r.population))
        for r in with_position(df, order, ranges=7).collect()
    )
    assert [p for p, _ in got] == list(range(1, len(rows) + 1))

    def nulls_last(v):
        return (v is None, v if v is not None else 0)

    def key(t):
        return tuple(nulls_last(v) for v in t)

    brute = sorted(((r[1], r[2], r[0], r[3]) for r in rows), key=key)
    assert [key(t) for _, t in got] == [key(t) for t in brute]


def test_positions_spread_a_hot_value_and_copies(spark):
    # a third of the rows are copies of one row, another third share one area
    # value, the rest have distinct areas or none
    rows = (
        [("x", 5.0, "hot", 1.0)] * 400
        + [("y", 5.0, f"e{i:04d}", 2.0) for i in range(400)]
        + [(None, float(i) if i % 4 else None, f"f{i:04d}", None) for i in range(400)]
    )
    schema = StructType(
        [StructField("region", StringType()), StructField("area", DoubleType()),
         StructField("entity", StringType()), StructField("population", DoubleType())]
    )
    df = spark.createDataFrame(rows, schema).repartition(6)
    order = [F.col(c).asc_nulls_last() for c in ("area", "entity", "region", "population")]
    sizes = [r["count"] for r in range_numbered(df, order, 8).groupBy("__range").count().collect()]
    assert sum(sizes) == len(rows)
    assert max(sizes) < len(rows) / 4
    got = sorted((r.pos, (r.area, r.entity, r.region, r.population)) for r in with_position(df, order, ranges=8).collect())
    assert [p for p, _ in got] == list(range(1, len(rows) + 1))

    def key(t):
        return tuple((v is None, v if v is not None else 0) for v in t)

    brute = sorted(((r[1], r[2], r[0], r[3]) for r in rows), key=key)
    assert [key(t) for _, t in got] == [key(t) for t in brute]



def test_group_positions_match_a_sort_per_group(spark):
    # one group holds most rows, with repeated rows and missing values
    rng = random.Random(5)
    rows = [("big", rng.choice([None, 1.0, 2.0, 2.0]), rng.choice(["a", "b", None])) for _ in range(500)]
    rows += [(g, rng.choice([None, 3.0, 4.0]), rng.choice(["a", "c"])) for g in ("x", "y", None) for _ in range(20)]
    schema = StructType([StructField("g", StringType()), StructField("v", DoubleType()), StructField("t", StringType())])
    df = spark.createDataFrame(rows, schema).repartition(5)
    order = [F.col("v").desc_nulls_last(), F.col("t").asc_nulls_last()]
    got = {}
    for r in with_group_position(df, ["g"], order, "rank", ranges=8).collect():
        got.setdefault(r.g, []).append((r.rank, r.v, r.t))

    def key(row):
        _, v, t = row
        return (v is None, -(v or 0.0), t is None, t or "")

    for g in {r[0] for r in rows}:
        ranked = sorted(got[g])
        assert [k for k, _, _ in ranked] == list(range(1, len(ranked) + 1))
        brute = sorted(((0, v, t) for gg, v, t in rows if gg == g), key=key)
        assert [(v, t) for _, v, t in ranked] == [(v, t) for _, v, t in brute]

def test_dodged_bars_geometry(spark):
    schema = StructType([StructField("year", LongType()), StructField("series", StringType()), StructField("rate", DoubleType())])
    df = spark.createDataFrame([(2000, "b", 1.0), (2000, None, 2.0), (2000, "a", 3.0), (2001, "a", 4.0)], schema)
    got = {(r.year, r.series): (round(r.x, 9), round(r.bar_width, 9)) for r in dodged_bars(df).collect()}
    w = 0.9
    assert got[(2000, "a")] == (round(2000 + w * (0.5 / 3 - 0.5), 9), round(w / 3, 9))
    assert got[(2000, "b")] == (round(2000 + w * (1.5 / 3 - 0.5), 9), round(w / 3, 9))
    assert got[(2000, None)] == (round(2000 + w * (2.5 / 3 - 0.5), 9), round(w / 3, 9))
    assert got[(2001, "a")] == (2001.0, 0.9)


def test_line_points_keep_gaps_in_year_order(spark):
    schema = StructType([StructField("g", StringType()), StructField("year", LongType()), StructField("rate", DoubleType())])
    df = spark.createDataFrame([("a", 2001, None), ("a", 2000, 2.0), ("a", 2001, 1.0), ("b", 1999, 3.0)], schema)
    got = {r.g: [(p.year, p.rate) for p in r.points] for r in line_series(df, ["g"]).collect()}
    assert got == {"a": [(2000, 2.0), (2001, 1.0), (2001, None)], "b": [(1999, 3.0)]}


def test_panel_numbers_put_missing_last(spark):
    df = spark.createDataFrame([("b", 1), (None, 2), ("a", 3), ("b", 4)], KV)
    got = {r.v: r.panel for r in panel_numbers(df, "k").collect()}
    assert got == {1: 2, 2: 3, 3: 1, 4: 2}


def test_latest_keeps_all_rows_at_the_maximum(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 1)], KV)
    assert sorted(r.k for r in filter_latest(df, "v").collect()) == ["a", "b"]
    with_null = spark.createDataFrame([("a", 3), ("b", None)], KV)
    assert filter_latest(with_null, "v").count() == 0


def test_select_range_and_headers(spark):
    df = spark.createDataFrame([("a", 1)], KV).withColumn("z", F.lit(1))
    assert select_range(df, "v", "z").columns == ["v", "z"]
    assert normalize_headers(["Country Name", "Value (km², 2020)", "2020 total", "", "Country Name", "a.b"]) == [
        "country_name", "value_km_2020", "x_2020_total", "column", "country_name_2", "a_b",
    ]


def test_profile_formats_values(spark):
    from datetime import datetime

    schema = StructType([StructField("t", StringType()), StructField("n", LongType())])
    df = spark.createDataFrame([("b", 5), ("a", None), (None, 7)], schema).withColumn(
        "ts", F.lit(datetime(2020, 1, 2, 3, 4, 5, 6))
    )
    got = [tuple(r) for r in profile_table(df).collect()]
    assert got == [
        (1, "t", "string", 3, 1, "a", "b"),
        (2, "n", "bigint", 3, 1, "5", "7"),
        (3, "ts", "timestamp", 3, 0, "2020-01-02 03:04:05.000006", "2020-01-02 03:04:05.000006"),
    ]
