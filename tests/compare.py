"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import tempfile
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ("threat_counts", "country_codes", "country_indicators")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(r) for r in df.collect()]


def _coarse(v):
    if isinstance(v, float):
        return ("f", float(f"{v:.6g}"))
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return ("n", "") if v is None else ("v", v)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    """Equal as multisets of rows, floats compared with a relative tolerance of 1e-9."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=lambda r: repr(_coarse(r)))
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=lambda r: repr(_coarse(r)))
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return True, ""
    ca, cb = Counter(repr(_coarse(r)) for r in a), Counter(repr(_coarse(r)) for r in b)
    return False, f"rows {len(a)} vs {len(b)}; only spark: {list((ca - cb).items())[:5]}; only sql: {list((cb - ca).items())[:5]}"


def shuffled_bytes(spark) -> int:
    """Size of the files in which the local sessions keep rows sent between tasks."""
    folder = spark.conf.get("spark.local.dir", tempfile.gettempdir())
    files = glob.glob(f"{folder}/blockmgr-*/**/shuffle_*.data", recursive=True)
    return sum(os.path.getsize(f) for f in files if os.path.exists(f))
