"""Columns that determine others, against a trial of all sets of columns."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from panelrates.plans import catalog


def by_trial(rows: list[tuple], names: list[str], tolerance: int) -> set[tuple]:
    rows, found = set(rows), {}
    for column, dependent in enumerate(names):
        others = [k for k in range(len(names)) if k != column]
        for known in (set(c) for size in range(len(names)) for c in combinations(others, size)):
            groups = defaultdict(Counter)
            for row in rows:
                groups[tuple(row[k] for k in sorted(known))][row[column]] += 1
            broken = sum(sum(values.values()) - max(values.values()) for values in groups.values())
            if rows and broken * tolerance <= len(rows) and not any(less <= known for less, other in found if other == dependent):
                found[frozenset(known), dependent] = broken
    return {(tuple(names[k] for k in sorted(known)), dependent, broken) for (known, dependent), broken in found.items()}


def as_set(found) -> set[tuple]:
    assert len({(tuple(d), c) for d, c, _ in found}) == len(found)
    return {(tuple(d), c, n) for d, c, n in found}


def made_rows(seed: int) -> list[tuple]:
    """Codes that determine names but for a few slips, a pair of columns that determines a third, and missing values."""
    rng = random.Random(seed)
    rows = []
    for _ in range(600):
        code, year = rng.choice([None, *range(12)]), rng.randrange(9)
        name = "slip" if rng.random() < 0.008 else f"N{code}" if code != 3 else None
        rows.append((code, name, year, (code or 0) * 10 + year, "x" if rng.random() < 0.995 else None))
    return rows + rng.choices(rows, k=200)


def test_report_covers_all_inputs(spark, sf0001):
    found = catalog.column_dependencies(spark, sf0001).collect()
    for name in ("threat_counts", "country_indicators", "country_codes"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        expected = by_trial([tuple(r) for r in table.collect()], table.columns, 100)
        assert as_set([r[1:] for r in found if r["table_name"] == name]) == expected
