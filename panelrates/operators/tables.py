"""Row and column operators: renames, column ranges, filters and ordinals.

Each operator is a ``DataFrame -> DataFrame`` function that chains with
``DataFrame.transform``.  Filters are plain predicates, so Catalyst pushes
them into the Parquet scan where the column comes straight from a file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrates.functions.expressions import in_list_predicate, matches, strict_max
from panelrates.operators.joins import join_null_safe
from panelrates.sources.store import materialize


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace every column name by position."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def select_range(df: DataFrame, first: str, last: str) -> DataFrame:
    """Keep the inclusive run of adjacent columns from ``first`` to ``last``."""
    i, j = df.columns.index(first), df.columns.index(last)
    if j < i:
        raise ValueError(f"{last!r} comes before {first!r}")
    return df.select(*[F.col(f"`{c}`") for c in df.columns[i : j + 1]])


def filter_in(df: DataFrame, column: str, values) -> DataFrame:
    """Keep rows whose value is in a literal list; membership never yields NULL."""
    return df.where(in_list_predicate(column, values))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows missing any of the given measures (NaN counts as missing for floats)."""
    cond = None
    for c in columns:
        dtype = dict(df.dtypes)[c]
        test = F.col(c).isNotNull()
        if dtype in ("double", "float"):
            test = test & ~F.isnan(F.col(c))
        cond = test if cond is None else cond & test
    return df.where(cond) if cond is not None else df


def filter_regex_exclude(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Drop rows whose text matches the pattern; rows with NULL text stay."""
    return df.where(~matches(column, pattern))


def filter_regex(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows whose text matches the pattern anywhere (case-sensitive)."""
    return df.where(matches(column, pattern))


def filter_regex_lower(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows whose lower-cased text matches the pattern."""
    return df.where(matches(F.lower(F.col(column)), pattern))


def filter_band(df: DataFrame, column: str, target: float, tolerance: float) -> DataFrame:
    """Keep rows strictly inside ``target * (1 +/- tolerance)``; bounds and NULLs excluded."""
    lo, hi = target * (1 - tolerance), target * (1 + tolerance)
    return df.where((F.col(column) > F.lit(lo)) & (F.col(column) < F.lit(hi)))


def filter_latest(df: DataFrame, column: str) -> DataFrame:
    """Keep every row at the table-wide maximum of ``column``.

    The maximum is a scalar subquery, not an unpartitioned window, so no
    single task sees the whole table.  A NULL anywhere makes it NULL and no
    row is kept.
    """
    latest = df.select(strict_max(column)).scalar()
    return df.where(F.col(column) == latest)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "pos", ranges: int | None = None) -> DataFrame:
    """Add a 1-based position in the given total order, without a global window.

    A window with no partition key would move every row into one task.
    Instead:

    1. The input is materialized, so its rows are read in a fixed order and a
       row's read index is a stable last tie-breaker.  With it every sort key
       is unique, so a value (or a group of identical rows) holding a third of
       the table is still spread over many ranges.
    2. The rows are range-partitioned on the whole order into ``ranges``
       parts (default: one per million rows, at most the shuffle partition
       count), sorted within each range
       and numbered by their place in it.  That numbered table is
       materialized too, so range sizes and numbers come from one fixed
       assignment (range bounds are sampled and would differ between jobs).
    3. A position is the range's offset (the sizes of the earlier ranges,
       from a table of one row per range, broadcast) plus the place.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    numbered = range_numbered(df, order, ranges)
    sizes = numbered.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__range",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    place = F.col("__id") - F.shiftleft(F.col("__range").cast("long"), 33)
    out = numbered.join(F.broadcast(offsets), "__range")
    return out.select((F.col("__offset") + place + F.lit(1)).cast("long").alias(name), *columns)


def with_group_position(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str = "rank", ranges: int | None = None
) -> DataFrame:
    """Add a 1-based position within each group of ``groups`` in the given order.

    A window partitioned by the groups would sort each group in one task, so
    one group holding a third of the rows would hold up the whole job.
    Instead the rows get their ``with_position`` in the order (groups first,
    so each group is a contiguous run), and each group's first position (one
    row per group) is subtracted.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    full_order = [F.col(f"`{g}`").asc_nulls_last() for g in groups] + list(order)
    positioned = with_position(df, full_order, "__pos", ranges)
    starts = positioned.groupBy(*groups).agg(F.min("__pos").alias("__start"))
    joined = join_null_safe(positioned, starts, list(groups), "inner")
    return joined.select(*columns, (F.col("__pos") - F.col("__start") + F.lit(1)).alias(name))


# Rows one range task sorts and numbers when the caller does not fix the range count.
ROWS_PER_RANGE = 1_000_000


def _range_count(df: DataFrame) -> int:
    """Ranges for a materialized table: one per ROWS_PER_RANGE rows, at most the shuffle partitions."""
    limit = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(limit, -(-df.count() // ROWS_PER_RANGE)))


def range_numbered(df: DataFrame, order: Sequence[Column], ranges: int | None = None) -> DataFrame:
    """Steps 1 and 2 of ``with_position``: ``__range``, ``__id`` and the columns, materialized.

    ``__range`` is the row's range in the order and the low 33 bits of
    ``__id`` its 0-based place within that range.  Without ``ranges``, the
    number of ranges follows the row count (see ``ROWS_PER_RANGE``).
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    fixed_input = materialize(df)
    parts = ranges or _range_count(fixed_input)
    full_order = [*order, F.col("__read").asc()]
    ranged = (
        fixed_input.withColumn("__read", F.monotonically_increasing_id())
        .repartitionByRange(parts, *full_order)
        .sortWithinPartitions(*full_order)
    )
    # Both ids are taken in the sorted partition: the id's low 33 bits are the
    # row's place in it, its high bits the partition number.
    return materialize(
        ranged.select(F.spark_partition_id().alias("__range"), F.monotonically_increasing_id().alias("__id"), *columns)
    )
