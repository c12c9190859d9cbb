"""Matched names, estimated counts, trend breaks, intervals and silences against plain versions of the same rules."""

from __future__ import annotations

import random
import unicodedata
from datetime import datetime, timedelta, timezone
from itertools import combinations

import numpy as np
import pytest

from panelrates.functions.expressions import unit_caption, unit_label
from panelrates.plans import catalog, reporting_gaps
from panelrates.plans.area_names import match_area_names
from panelrates.plans.rate_uncertainty import rate_uncertainty
from panelrates.plans.reporting_gaps import fill_missing_counts, gap_filled_rates, region_change_causes
from panelrates.plans.trend_breaks import pieces_of, trend_breaks
from panelrates.sources.schemas import THREAT_COUNTS
from panelrates.streaming.silent_areas_stream import deliveries_by_period, read_silent_areas, silences, start_silent_areas_stream
from tests.compare import same_rows
from tests.golden import AREA, INDICATORS, POP, I, P, T, V, _ind, golden_inputs

MOMENT = datetime(2023, 6, 1, 12)


def check(df, expected):
    ok, detail = same_rows([tuple(r) for r in df.collect()], expected)
    assert ok, detail


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_name(name: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] in "LN").lower()


def test_names_match_as_in_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    base = ["Velora", "Velora Magna", "Nord-Ost", "San Éloi", "Ko", "Y", "Republic of Tarn", "Republic of Torn", "Isles", "A1"]
    codes = [(f"{b}{k or ''}", f"C{n}{k}", "North", rng.choice([b, b.upper(), b[::-1]]) + "x" * k, 10 * n + k) for n, b in enumerate(base) for k in range(2)]

    def changed(name: str) -> str:
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(["", "a", "é", " ", "-", "o"]) + name[at + rng.randint(0, 1) :]
        return name

    foreign = {changed(rng.choice(base)) for _ in range(400)} | {"", "?!", "velora", "Far too long to be any of them"}
    counts = [(1, name, 2004, V, 1, None, "s", MOMENT) for name in foreign]
    found = match_area_names(golden_inputs(spark, counts=counts, codes=codes, indicators=[_ind("Ko ", "C4", POP, "1"), INDICATORS[-1]]))
    expected = []
    listed = {n for c in codes for n in (c[0], c[3])}
    for name in (foreign | {"Ko "}) - listed:
        near = {c: min(edits(plain_name(name), plain_name(k)) for k in (c[0], c[3])) for c in codes} if plain_name(name) else {}
        least = min(near.values(), default=9)
        expected += [(name, c[0], c[1], c[4], d) for c, d in near.items() if d == least <= 3] or [(name, None, None, None, None)]
    check(found, expected)


def test_missing_counts_share_what_the_total_leaves(spark):
    def year(area: int, y: int, v, i, p, total) -> list[tuple]:
        return [(area, "x", y, s, n, None, "s", MOMENT) for s, n in ((V, v), (I, i), (P, p), (T, total)) if n != "none"]

    counts = (
        year(1, 2001, 10, 20, 30, 60) + year(1, 2002, 10, None, "none", 60) + year(1, 2003, None, None, None, 120) + year(2, 2001, 5, 5, None, 9)
        + year(2, 2002, -1, 5, 5, 9) + year(2, 2003, 1, None, 5, "none") + year(3, 2001, 0, 4, 4, 8) + year(3, 2002, None, 4, 4, 9) + year(99, 2001, 1, 1, None, 3)
    )
    # North: a = 20 + 120 a / (a + b + c), and so on; the shares of the known numbers solve it: 1/6, 1/3, 1/2.
    check(fill_missing_counts(golden_inputs(spark, counts=counts)), [
        (1, 2001, "North", 10.0, 20.0, 30.0, 60, "complete"),
        (1, 2002, "North", 10.0, 20.0, 30.0, 60, "filled"),
        (1, 2003, "North", 20.0, 40.0, 60.0, 120, "filled"),
        (2, 2001, "North", 5.0, 5.0, None, 9, "no_solution"),
        (2, 2002, "North", -1.0, 5.0, 5.0, 9, "negative"),
        (2, 2003, "North", 1.0, None, 5.0, None, "no_total"),
        (3, 2001, "South", 0.0, 4.0, 4.0, 8, "complete"),
        (3, 2002, "South", None, 4.0, 4.0, 9, "no_solution"),
    ])


def test_estimates_agree_with_the_sums_they_change(spark, sf001):
    found = catalog.fill_missing_counts(spark, sf001).toPandas()
    raw = catalog.reconcile_totals_job(spark, sf001).toPandas().set_index(["entity_id", "year"])
    parts = list(reporting_gaps.PARTS)
    sums = found[found.status.isin(["complete", "filled"])].groupby("region")[parts].sum()
    filled = found[found.status == "filled"]
    assert len(filled) > 100 and np.allclose(filled[parts].sum(axis=1), filled.supplied_total)
    known = raw.loc[list(zip(filled.entity_id, filled.year)), parts].notna().to_numpy()
    share = np.where(known, np.nan, filled[parts].to_numpy() / sums.loc[filled.region].to_numpy())
    assert np.allclose(np.nanmin(share, axis=1), np.nanmax(share, axis=1), rtol=1e-9)


def test_sums_that_never_settle_are_an_error():
    with pytest.raises(ArithmeticError, match="settle"):
        reporting_gaps.settled_sums({"a": 1.0, "b": 2.0}, {("a", "b"): 1e9, ("a",): 7.0}, most_rounds=3)


def best_by_trial(years: np.ndarray, rates: np.ndarray) -> list[int]:
    n, best = len(years), None
    for pieces in range(1, n // 5 + 1):
        for breaks in combinations(range(5, n - 4), pieces - 1):
            cut = [0, *breaks, n]
            if min(np.diff(cut)) < 5:
                continue
            off = [rates[i:j] - np.polyval(np.polyfit(years[i:j] - 2000, rates[i:j], 1), years[i:j] - 2000) for i, j in zip(cut, cut[1:])]
            error = sum((o**2).sum() for o in off)
            price = -np.inf if error < 1e-12 else n * np.log(error / n) + 3 * np.log(n) * (pieces - 1)
            if best is None or price < best[0] - 1e-7:
                best = (price, cut)
    return best[1]


def test_breaks_equal_a_trial_of_all_cuts():
    rng = np.random.default_rng(8)
    seen = set()
    for n in (5, 9, 10, 14, 16, 17, 18, 20) * 5:
        years = np.sort(rng.choice(np.arange(1990, 2024), n, replace=False)).astype(float)
        rates = np.where(years > rng.choice(years), rng.integers(0, 40), 5.0) + rng.choice([0, 0.5]) * (years - 1990) + rng.choice([0.0, 0.3, 3]) * rng.random(n)
        cut = best_by_trial(years, rates)
        found = pieces_of(years, rates)
        assert [(p[1], p[2]) for p in found] == [(years[i], years[j - 1]) for i, j in zip(cut, cut[1:])]
        assert [p[1:3] for p in pieces_of(years, rates * 1000)] == [p[1:3] for p in found]
        seen.add(len(found))
    assert {1, 2} <= seen


def test_pieces_of_one_area(spark):
    counts = [(1, "Alfa", y, V, 10 if y < 2007 else 100 + y - 2007, None, "s", MOMENT) for y in range(2000, 2014)] + [(2, "Bravo", 2001, V, 3, None, "s", MOMENT)]
    unit = 100000 / 95000
    check(trend_breaks(golden_inputs(spark, counts=counts)), [
        (1, "Vertebrates", 1, 2000, 2006, 0.0, None), (1, "Vertebrates", 2, 2007, 2013, unit, 90 * unit),
    ])


def warped_plainly(a: list[float], b: list[float]) -> float:
    best = {(0, 0): abs(a[0] - b[0])}
    for i in range(len(a)):
        for j in range(len(b)):
            if i or j:
                best[i, j] = abs(a[i] - b[j]) + min(best.get(k, np.inf) for k in ((i - 1, j), (i, j - 1), (i - 1, j - 1)))
    return best[len(a) - 1, len(b) - 1]


def test_intervals_match_a_plain_bootstrap(spark):
    rng = np.random.default_rng(3)
    codes = [(f"n{k}", f"C{k}", "North" if k < 30 else "South", f"n{k}", k) for k in range(32)]
    indicators = [_ind(f"n{k}", f"C{k}", s, str(100 * (k % 7 + 1))) for k in range(32) for s in (POP, AREA)]
    counts = [(k, "x", y, V, int(rng.integers(0, 50)), None, "s", MOMENT) for k in range(30) for y in (2001, 2002) if k % 5 or y == 2001]
    counts += [(30, "x", 2001, V, 7, None, "s", MOMENT), (30, "x", 2002, V, None, None, "s", MOMENT)]
    inputs = golden_inputs(spark, counts=counts, codes=codes, indicators=indicators)
    found = {(r["region"], r["year"]): r for r in rate_uncertainty(inputs).collect()}
    assert set(found) == {(a, y) for a in ("North", "South") for y in (2001, 2002)}
    assert tuple(found["South", 2002]) == (2002, "South", 1, None, None, None)
    # Any redraw of a single area has its own rate.
    assert tuple(found["South", 2001])[2:] == pytest.approx((1, *[700000 / 300] * 3))
    size = np.array([100 * (k % 7 + 1) for k in range(30)])
    times = rng.poisson(1, (40_000, 30))
    for year in (2001, 2002):
        total = np.array([sum(c[4] for c in counts if c[0] == k and c[2] == year) for k in range(30)])
        redrawn = 1e5 * (times @ total) / (times @ size)
        row = found["North", year]
        assert row["n_areas"] == 30 and row["rate"] == pytest.approx(1e5 * total.sum() / size.sum())
        assert 0.018 < (redrawn < row["rate_low"]).mean() < 0.032 and 0.968 < (redrawn < row["rate_high"]).mean() < 0.982
    again = rate_uncertainty(golden_inputs(spark, counts=counts[::-1], codes=codes, indicators=indicators))
    check(again, [tuple(r) for r in found.values()])


def test_changes_and_filled_gaps(spark):
    rows = [(1, 2001, V, 10), (1, 2003, V, 20), (2, 2001, P, 5), (2, 2002, P, 7), (2, 2002, "Fungi", 1), (3, 2001, V, None), (3, 2003, V, 4)]
    inputs = golden_inputs(spark, counts=[(a, "x", y, s, n, None, "s", MOMENT) for a, y, s, n in rows])
    check(region_change_causes(inputs), [
        (2002, "North", 2001, -7, 2, 1, -10), (2003, "North", 2002, 12, 0, 20, -8), (2003, "South", 2001, None, None, 0, 0),
    ])
    check(gap_filled_rates(inputs), [
        (2001, "North", 15.0, 0.0, 200000.0, 7.5), (2002, "North", 22.0, 15.0, 200000.0, 11.0), (2003, "North", 27.0, 7.0, 200000.0, 13.5),
        (2001, "South", 4.0, 4.0, 100000.0, 4.0), (2002, "South", 4.0, 4.0, 100000.0, 4.0), (2003, "South", 4.0, 0.0, 100000.0, 4.0),
    ])


def made_deliveries() -> list[tuple]:
    rng = random.Random(2)
    start = datetime(1991, 1, 1, tzinfo=timezone.utc)
    days = [(area, rng.randrange(12_000)) for area in range(9) for _ in range(rng.choice([1, 4, 9, 30]))]
    days += [(20, 0), (20, 730), (21, 0), (21, 731), (7, 12_000)]
    return [(area, "x", 2000, V, 1, None, "s", start + timedelta(days=day)) for area, day in days + days[:5]]


def silences_plainly(rows: list[tuple]) -> list[tuple]:
    latest, out = max(r[7] for r in rows), []
    for area in {r[0] for r in rows}:
        times = sorted({r[7] for r in rows if r[0] == area})
        for a, b in zip(times, [*times[1:], None]):
            if (b or latest) - a > timedelta(days=730):
                out.append((area, a, b))
    return out


def stamped(df) -> set:
    return {tuple(int(v.timestamp()) if isinstance(v, datetime) else v for v in r) for r in df.collect()}


def test_silences_survive_late_deliveries_and_a_restart(spark, tmp_path):
    rows = made_deliveries()
    expected = lambda some: {tuple(int(v.timestamp()) if isinstance(v, datetime) else v for v in r) for r in silences_plainly(some)}
    assert stamped(silences(deliveries_by_period(spark.createDataFrame(rows, THREAT_COUNTS)))) == expected(rows)
    random.Random(1).shuffle(rows)
    half = len(rows) // 2
    for part, known in ((rows[:half], rows[:half]), (rows[half:], rows)):
        spark.createDataFrame(part, THREAT_COUNTS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        start_silent_areas_stream(spark, f"{tmp_path}/in", f"{tmp_path}/state").awaitTermination()
        assert stamped(read_silent_areas(spark, f"{tmp_path}/state")) == expected(known)


def test_captions_keep_all_digits(spark):
    numbers = [1e-11, 1.234567890123, 100000.0, 12345678.9, 1e22, 0.1, 5e-324, 1.7976931348623157e308, 3.0, 0.0, None]
    df = spark.createDataFrame([(n,) for n in numbers], "area double").select("area", unit_caption("area", "", "").alias("text"))
    got = {r["area"]: r["text"] for r in df.collect()}
    assert got[1e-11] == "0.00000000001" and got[1.234567890123] == "1.234567890123" and got[100000.0] == "100000" and got[None] is None
    assert all(float(text) == n and "e" not in text.lower() for n, text in got.items() if n is not None)
    assert df.select(unit_label(scale=0.5)).first()[0] == "Threatened taxa / 0.5 km2"


def test_folders_with_like_names_have_stores_of_their_own(spark):
    assert len({catalog.job_folder(spark, "panel", name) for name in ("/a/sf0.01", "/a/sf0_01", "/a_sf0_01")}) == 3
