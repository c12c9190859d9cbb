"""Every named analysis returns the same rows as its SQL statement run by DuckDB."""

from __future__ import annotations

import pytest

from panelrates.plans import catalog
from panelrates.plans.sql_equivalents import SQL_BY_QUERY
from tests.compare import duckdb_rows, same_rows, spark_rows


NAMES = sorted(n for n in SQL_BY_QUERY if hasattr(catalog, n))


def _check(spark, folder, name):
    df = getattr(catalog, name)(spark, folder)
    cols, got = spark_rows(df)
    sql_cols, expected = duckdb_rows(folder, SQL_BY_QUERY[name])
    assert cols == sql_cols
    ok, detail = same_rows(got, expected)
    assert ok, detail


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql_on_odd_rows(spark, odd_dir, name):
    """The same on a copy of the tables with NULLs, repeated rows and repeated keys."""
    _check(spark, odd_dir, name)
