"""Chart-ready tables: the data work that plotting layers do before drawing.

Drawing itself is out of scope; these operators order, clip, position and
colour the rows so that any plotting front end can render them directly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrates.functions.expressions import lookup
from panelrates.functions.labels import DEFAULT_COLOUR, DODGE_WIDTH, TICK_YEARS, YEAR_LIMITS
from panelrates.operators.joins import attach_totals, join_null_safe


def line_series(df: DataFrame, keys: Sequence[str], x: str = "year", y: str = "rate", name: str = "points") -> DataFrame:
    """One x-ordered list of (x, y) points per group.

    A NULL y stays in the list as a gap.  Points with equal x are ordered by
    y ascending with NULL last.  Each list holds one group's periods, which
    the callers aggregate to one row per period and group first.
    """
    point = F.struct(F.col(x).alias("__x"), F.col(y).isNull().alias("__ynull"), F.col(y).alias("__y"))
    ordered = F.sort_array(F.collect_list(point))
    return df.groupBy(*keys).agg(
        F.transform(ordered, lambda p: F.struct(p["__x"].alias(x), p["__y"].alias(y))).alias(name)
    )


def clip_domain(
    df: DataFrame,
    x: str = "year",
    limits: tuple[int, int] = YEAR_LIMITS,
    ticks: Sequence[int] = TICK_YEARS,
    tick_column: str | None = "tick",
) -> DataFrame:
    """Keep points inside the inclusive x range and flag the tick positions."""
    lo, hi = limits
    out = df.where(F.col(x).between(lo, hi))
    if tick_column:
        out = out.withColumn(tick_column, F.coalesce(F.col(x).isin(list(ticks)), F.lit(False)))
    return out


def mark_end_labels(df: DataFrame, label: str, latest, x: str = "year", name: str = "end_label") -> DataFrame:
    """Add the label on rows at ``latest`` (a Column) and NULL elsewhere."""
    return df.withColumn(name, F.when(F.col(x) == latest, F.col(label)))


def dodged_bars(
    df: DataFrame,
    x: str = "year",
    fill: str = "series",
    width: float = DODGE_WIDTH,
) -> DataFrame:
    """Side-by-side bar positions.

    At each x the bars are ordered by ``fill`` ascending, NULL last.  Bar i of
    n has centre ``x + w * ((i - 0.5) / n - 0.5)`` and width ``w / n``.  The
    window is partitioned by x, so each task holds only the bars of its x.
    """
    by_x = Window.partitionBy(x)
    i = F.row_number().over(by_x.orderBy(F.col(fill).asc_nulls_last()))
    n = F.count(F.lit(1)).over(by_x)
    return df.withColumn("__i", i).withColumn("__n", n).select(
        *[F.col(c) for c in df.columns],
        (F.col(x) + F.lit(width) * ((F.col("__i") - F.lit(0.5)) / F.col("__n") - F.lit(0.5))).alias("x"),
        (F.lit(width) / F.col("__n")).alias("bar_width"),
    )


def panel_numbers(df: DataFrame, category: str, name: str = "panel") -> DataFrame:
    """Number the facet panels: 1-based rank of each row's category, ascending, NULL last.

    Only the distinct categories are ranked (a small table), then joined back
    NULL-safely; the fact rows never pass through a global window.
    """
    ranks = (
        df.select(category)
        .distinct()
        .withColumn(name, F.dense_rank().over(Window.orderBy(F.col(category).asc_nulls_last())).cast("int"))
    )
    return join_null_safe(df, ranks, category, "left")


def facet_panels(df: DataFrame, category: str, x: str = "year", y: str = "rate") -> DataFrame:
    """Panel numbers plus axis ranges shared by every panel."""
    ranges = df.agg(
        F.min(x).alias("x_min"),
        F.max(x).alias("x_max"),
        F.min(y).alias("y_min"),
        F.max(y).alias("y_max"),
    )
    return attach_totals(panel_numbers(df, category), ranges)


def category_colours(
    df: DataFrame, category: str, palette: Mapping[str, str], default: str = DEFAULT_COLOUR, name: str = "colour"
) -> DataFrame:
    """Colour each row by its category; other and NULL categories get ``default``."""
    return df.withColumn(name, lookup(category, palette, default))


def highlight_colours(
    df: DataFrame, category: str, focus: str, focus_colour: str, other_colour: str, name: str = "colour"
) -> DataFrame:
    """One category in its own colour, every other row in the peer colour."""
    return df.withColumn(
        name, F.when(F.col(category) == F.lit(focus), F.lit(focus_colour)).otherwise(F.lit(other_colour))
    )
