"""Give each regional rate an interval that shows how much it hinges on single areas.

A Poisson bootstrap: every area enters a redrawn region zero, one or more times,
a number drawn from the Poisson distribution with mean 1.  Draws of different
areas don't depend on one another, so each task redraws its own areas and only
sums are brought together.  The numbers follow from the area's code, so reruns
agree whatever the order of the rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrates.functions.expressions import combine_strict_sums, scaled_rate
from panelrates.functions.labels import RATE_SCALE
from panelrates.operators.joins import join_null_safe
from panelrates.plans import panel
from panelrates.sources.readers import Inputs
from panelrates.sources.store import materialize

DRAWS = 5000


def redrawn_sums(batches: Iterator[pd.DataFrame], draws: int = DRAWS) -> Iterator[pd.DataFrame]:
    """Sums over the areas of a task for each region, year and draw; the sums without a year are those of the areas' sizes."""
    sums: dict[tuple, np.ndarray] = defaultdict(lambda: np.zeros(draws))
    for batch in batches:
        for entity_id, region, area, years, totals in batch.itertuples(index=False):
            times = np.random.default_rng(entity_id % (1 << 64)).poisson(1, draws)
            sums[region, None] += times * area
            for year, total in zip(years, totals):
                sums[region, year] += times * total
    for (region, year), values in sums.items():
        yield pd.DataFrame({"region": region, "year": pd.array([year] * draws, "Int32"), "draw": np.arange(draws, dtype=np.int32), "value": values})


def rate_uncertainty(inputs: Inputs, scale: float = RATE_SCALE, share: float = 0.95) -> DataFrame:
    """``year, region, n_areas, rate, rate_low, rate_high`` of every year and region with counts.

    Areas of no known size take no part.  The others count with their size in
    every year, and with no counts in years without reports.  The interval
    holds the given share of the redrawn rates.  A missing count makes the rate
    of its year and the interval missing.
    """
    observations, dimension = panel.clean_observations(inputs.counts), panel.build_dimension(inputs.indicators, inputs.codes)
    cells = panel.panel_cells(observations, dimension, by=["entity_id", "year"]).where("area > 0")
    total = combine_strict_sums("n_rows", "n_values", "value_sum").cast("long")
    yearly = materialize(cells.groupBy("entity_id", "year").agg(F.max("region").alias("region"), F.max("area").alias("area"), total.alias("total")))
    # One row per area, with an entry for each of its years.
    present = F.struct("year", F.coalesce("total", F.lit(0)).cast("double").alias("total"))
    areas = materialize(yearly.groupBy("entity_id").agg(F.max("region").alias("region"), F.max("area").alias("area"), F.collect_list(present).alias("counts")))
    sizes = areas.groupBy("region").agg(F.count("*").alias("n_areas"), F.sum("area").alias("area"))
    rates = join_null_safe(
        yearly.groupBy("region", "year").agg(F.when(F.count("total") == F.count("*"), F.sum("total")).alias("total")), sizes, "region", "left"
    )
    chosen = areas.select("entity_id", "region", "area", F.col("counts.year").alias("years"), F.col("counts.total").alias("totals"))
    drawn = chosen.mapInPandas(redrawn_sums, "region string, year int, draw int, value double").groupBy("region", "year", "draw").agg(F.sum("value").alias("value"))
    drawn = materialize(drawn)
    whole = drawn.where("year IS NULL").select("region", "draw", F.col("value").alias("area"))
    redrawn = join_null_safe(drawn.where("year IS NOT NULL"), whole, ["region", "draw"]).withColumn("rate", scaled_rate("value", "area", scale))
    edge = (1 - share) / 2
    bounds = redrawn.groupBy("region", "year").agg(F.percentile("rate", F.array(F.lit(edge), F.lit(1 - edge))).alias("bounds"))
    known = F.col("total").isNotNull()
    return join_null_safe(rates, bounds, ["region", "year"], "left").select(
        "year", "region", "n_areas", scaled_rate("total", "area", scale).alias("rate"),
        F.when(known, F.col("bounds")[0]).alias("rate_low"), F.when(known, F.col("bounds")[1]).alias("rate_high"),
    )
