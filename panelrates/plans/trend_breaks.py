"""Find the years in which an area's rate leaves its trend.

The years with a rate are cut into pieces that each follow a straight line of
their own.  Every possible piece is fitted once; the best cut into a given
number of pieces then follows from the best cuts of what lies behind its first
piece (dynamic programming).  A further piece must lower the error enough to
pay for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrates.functions.labels import RATE_SCALE
from panelrates.plans.reports import yearly_rates
from panelrates.sources.readers import Inputs

SHORTEST = 5  # years of a piece
ROUNDING = 1e-10  # deviations that small, as a share of the largest rate, are none
TIE = 1 + 1e-10
PIECES = "entity_id bigint, series string, piece int, first_year int, last_year int, slope double, jump double"


def fitted_lines(years: np.ndarray, rates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Squared error, slope and mean point of the line through the years i to j - 1, as tables over i and j.

    Pieces that are too short have an infinite error.
    """
    n = len(years)
    error, slope, middle = np.full((n + 1, n + 1), np.inf), np.zeros((n + 1, n + 1)), np.zeros((n + 1, n + 1, 2))
    i, j = np.triu_indices(n + 1, SHORTEST)
    at = np.arange(n)
    inside = ((at >= i[:, None]) & (at < j[:, None])).astype(float)
    means = np.stack([inside @ years, inside @ rates], 1) / (j - i)[:, None]
    x, y = (years - means[:, :1]) * inside, (rates - means[:, 1:]) * inside
    slopes = (x * y).sum(1) / (x * x).sum(1)
    off = y - slopes[:, None] * x
    off[np.abs(off) <= ROUNDING * np.abs(rates).max()] = 0
    error[i, j], slope[i, j], middle[i, j] = (off * off).sum(1), slopes, means
    return error, slope, middle


def best_cut(error: np.ndarray) -> list[int]:
    """Where the pieces of the best cut begin, and the end.  Ties go to fewer pieces, then to earlier breaks."""
    n = len(error) - 1
    # The least error of the years from i on in the present number of pieces, and where the first of these ends.
    rest, ends = error[:, n].copy(), [np.full(n + 1, n)]
    chosen, least = 1, _price(rest[0], n, 1)
    for pieces in range(2, n // SHORTEST + 1):
        total = error + rest[None, :]
        rest = total.min(1)
        ends.append((total <= rest[:, None] * TIE).argmax(1))
        price = _price(rest[0], n, pieces)
        if price < least - 1e-9:
            chosen, least = pieces, price
    cut = [0]
    for pieces in range(chosen, 0, -1):
        cut.append(int(ends[pieces - 1][cut[-1]]))
    return cut


def _price(error: float, n: int, pieces: int) -> float:
    return n * np.log(error / n) + 3 * np.log(n) * (pieces - 1) if error > 0 else -np.inf


def pieces_of(years: np.ndarray, rates: np.ndarray) -> list[tuple]:
    """``piece, first_year, last_year, slope, jump`` of every piece; years must be in order."""
    error, slope, middle = fitted_lines(years, rates)
    cut = best_cut(error)
    line = lambda i, j, year: middle[i, j, 1] + slope[i, j] * (year - middle[i, j, 0])
    out = []
    for number, (i, j) in enumerate(zip(cut, cut[1:]), 1):
        jump = line(i, j, years[i]) - line(cut[number - 2], i, years[i]) if i else None
        out.append((number, int(years[i]), int(years[j - 1]), float(slope[i, j]), jump))
    return out


def trend_breaks(inputs: Inputs, scale: float = RATE_SCALE) -> DataFrame:
    """One row per piece of each area's yearly rates, per series.

    ``slope`` is the piece's change per year; ``jump`` is how far its line lies
    above the previous one in its first year.  Areas and series with fewer than
    five rated years are left out.
    """
    # A group has one entry per year, so it stays small whatever the number of counts.
    rated = yearly_rates(inputs, scale).where("rate IS NOT NULL").groupBy("entity_id", "series")
    curves = rated.agg(F.array_sort(F.collect_list(F.struct(F.col("year").cast("double").alias("year"), "rate"))).alias("curve")).where(F.size("curve") >= SHORTEST)
    curves = curves.select("entity_id", "series", F.col("curve.year").alias("years"), F.col("curve.rate").alias("rates"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(e, s, *piece) for e, s, years, rates in batch.itertuples(index=False) for piece in pieces_of(np.array(years), np.array(rates))]
            yield pd.DataFrame(rows, columns=["entity_id", "series", "piece", "first_year", "last_year", "slope", "jump"])

    return curves.mapInPandas(cut, PIECES)
