"""Aggregations, the checked pivot and table profiling.

All aggregates here are partial (map-side combinable): strict sums use
counts beside the sum, and the pivot uses min/max per listed name instead of
collecting cells, so a hot key never lands in one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrates.functions.expressions import strict_sum


def group_strict_sums(df: DataFrame, keys: Sequence[str], measures: Sequence[str] | dict[str, str]) -> DataFrame:
    """Strict sum of each measure per group; NULL keys form groups of their own.

    ``measures`` is a list of columns or a mapping of output name to column.
    """
    items = measures.items() if isinstance(measures, dict) else [(m, m) for m in measures]
    return df.groupBy(*keys).agg(*[strict_sum(src).alias(out) for out, src in items])


def pivot_checked(
    df: DataFrame,
    ids: Sequence[str],
    name_column: str,
    value_column: str,
    names: Sequence[str],
    what: str = "cell",
) -> DataFrame:
    """Long to wide: one row per ``ids`` combination and one column per listed name.

    Rows whose name is not listed (or NULL) only create the id row.  Repeated
    identical cells collapse; two different non-NULL values for one id and
    listed name fail the job.  The conflict test sits inside every output
    value expression, so column pruning cannot drop it while any measure is
    read.  No pivot-value discovery job is needed because the names are given.
    """
    aggs = []
    checks = []
    for n in names:
        v = F.when(F.col(name_column) == F.lit(n), F.col(value_column))
        aggs += [F.max(v).alias(f"__max_{n}"), F.min(v).alias(f"__min_{n}")]
        checks.append(F.col(f"__max_{n}") != F.col(f"__min_{n}"))
    grouped = df.groupBy(*ids).agg(*aggs)
    conflict = F.coalesce(F.greatest(*checks) if len(checks) > 1 else checks[0], F.lit(False))
    message = F.concat(
        F.lit(f"conflicting {what} values for "),
        F.concat_ws(" / ", *[F.coalesce(F.col(i).cast("string"), F.lit("NULL")) for i in ids]),
    )
    return grouped.select(
        *ids,
        *[
            F.when(conflict, F.raise_error(message).cast("double")).otherwise(F.col(f"__max_{n}")).alias(n)
            for n in names
        ],
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """A column's domain, with one NULL row if the column holds NULLs."""
    return df.select(column).distinct()


def matching_values(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """The values that match a pattern, one row per occurrence (NULL never listed)."""
    return df.where(F.col(column).rlike(pattern)).select(column)


def _as_text(column: str, dtype: str):
    c = F.col(f"`{column}`")
    if dtype.startswith("timestamp"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if dtype in ("double", "float") or dtype.startswith("decimal"):
        return F.format_number(c, "0.##########")
    return c.cast("string")


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type, row count, NULL count, min and max as text.

    A single aggregation pass over the table computes every column's
    statistics; the names and types come from the schema.  Min and max are
    taken on the native type (text by code point) and only then formatted.
    """
    dtypes = df.dtypes
    stats = []
    for i, (c, _) in enumerate(dtypes):
        ref = F.col(f"`{c}`")
        stats += [
            F.count(ref).alias(f"__n{i}"),
            F.min(ref).alias(f"__min{i}"),
            F.max(ref).alias(f"__max{i}"),
        ]
    one = df.agg(F.count(F.lit(1)).alias("__rows"), *stats)
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c).alias("column"),
            F.lit(t).alias("type"),
            F.col("__rows").alias("n_rows"),
            (F.col("__rows") - F.col(f"__n{i}")).alias("n_null"),
            _as_text(f"__min{i}", t).alias("min_value"),
            _as_text(f"__max{i}", t).alias("max_value"),
        )
        for i, (c, t) in enumerate(dtypes)
    ]
    return one.select(F.inline(F.array(*rows)))
