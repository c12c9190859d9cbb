"""The tables behind the analysis charts, one function per chart.

Each takes the panel cells and returns exactly the rows a plotting front end
needs: clipped to the year axis, coloured, positioned and labelled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrates.functions.expressions import unit_label
from panelrates.functions.labels import FOCUS_COLOUR, PEER_COLOUR, RATE_SCALE, REGION_COLOURS
from panelrates.operators.chartdata import (
    category_colours,
    clip_domain,
    dodged_bars,
    highlight_colours,
    line_series,
    mark_end_labels,
    panel_numbers,
)
from panelrates.plans import rollups
from panelrates.sources.store import materialize


def region_rate_chart(cells: DataFrame, scale: float = RATE_SCALE) -> DataFrame:
    """Regional rate over time: clipped points, region colour, ticks and end labels.

    The latest year is taken before clipping, so a latest year outside the
    axis gives no label.
    """
    rates = rollups.region_rate(cells, scale).select("year", "region", "rate")
    with_latest = rates.withColumn("__latest", rollups.latest_over(rates))
    clipped = clip_domain(with_latest)
    coloured = category_colours(clipped, "region", REGION_COLOURS)
    return mark_end_labels(coloured, "region", F.col("__latest")).select(
        "year", "region", "rate", "colour", "tick", "end_label", unit_label(scale=scale).alias("unit")
    )


def region_series_lines(cells: DataFrame, regions: Sequence[str], scale: float = RATE_SCALE) -> DataFrame:
    """One line of series rates over time per series in the chosen regions."""
    rates = clip_domain(rollups.region_series_rate(cells, regions, scale), tick_column=None)
    return line_series(rates, ["series"]).select("series", "points", unit_label(scale=scale).alias("unit"))


def region_series_bars(cells: DataFrame, regions: Sequence[str], scale: float = RATE_SCALE) -> DataFrame:
    """Side-by-side bars of series rates per year in the chosen regions (all years)."""
    rates = rollups.region_series_rate(cells, regions, scale).select("year", "series", "rate")
    return dodged_bars(rates).select("year", "series", "rate", "x", "bar_width")


def entity_lines(rates: DataFrame) -> DataFrame:
    """Per-area rate lines, one panel per series, from per-area rate rows.

    The lines are stored before their panels are numbered, which reads them twice.
    """
    lines = materialize(line_series(rates, ["entity", "series", "region"]))
    return panel_numbers(lines, "series").select("entity", "series", "region", "panel", "points")


def region_entity_lines(cells: DataFrame, regions: Sequence[str], scale: float = RATE_SCALE, areas: DataFrame | None = None) -> DataFrame:
    """Per-area rate lines of the chosen regions, one panel per series."""
    return entity_lines(rollups.region_entity_rate(cells, regions, scale, areas))


def cohort_highlight(
    cells: DataFrame, ids: Sequence[int], focus: str, scale: float = RATE_SCALE, areas: DataFrame | None = None
) -> DataFrame:
    """Cohort rates with one area highlighted among grey peers, one panel per series."""
    rates = materialize(clip_domain(rollups.cohort_rate(cells, ids, scale, areas).select("entity", "year", "series", "rate")))
    numbered = panel_numbers(rates, "series")
    coloured = highlight_colours(numbered, "entity", focus, FOCUS_COLOUR, PEER_COLOUR)
    return coloured.select(
        "entity", "year", "series", "rate", "panel", "colour", "tick", unit_label(scale=scale).alias("unit")
    )


def cohort_series_lines(
    cells: DataFrame, ids: Sequence[int], pattern: str, scale: float = RATE_SCALE, areas: DataFrame | None = None
) -> DataFrame:
    """Cohort rate lines of the series matching one pattern (all years)."""
    rates = rollups.cohort_series_rate(cells, ids, [pattern], scale, areas).drop("pattern")
    return entity_lines(rates)
