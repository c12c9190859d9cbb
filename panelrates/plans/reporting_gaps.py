"""What missing reports do to regional counts, and what the counts would be without them.

* ``region_change_causes``: how much of a region's change comes from areas that
  started or stopped reporting.
* ``gap_filled_rates``: regional rates as if every area had reported every year.
* ``fill_missing_counts``: missing counts of a taxon group, estimated from the
  supplied totals.
"""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrates.functions.expressions import combine_strict_sums, scaled_rate, strict_sum
from panelrates.functions.labels import RATE_SCALE
from panelrates.operators.joins import join_null_safe
from panelrates.plans import panel, reports, rollups
from panelrates.sources.readers import Inputs
from panelrates.sources.store import materialize

UNIT = ["entity_id", "series"]


def _unit_totals(observations: DataFrame, dimension: DataFrame) -> DataFrame:
    """``region, entity_id, series, year, total`` of the panel, whatever the display names."""
    cells = panel.panel_cells(observations, dimension, by=[*UNIT, "year"])
    total = combine_strict_sums("n_rows", "n_values", "value_sum").cast("long")
    return cells.groupBy("region", *UNIT, "year").agg(total.alias("total"))


def region_change_causes(inputs: Inputs) -> DataFrame:
    """Each region's change in count since its previous year with reports, by cause.

    ``continued`` comes from areas and series reported in both years,
    ``started`` from those without reports in the previous year and ``stopped``
    from those without reports in this one.  A missing count makes its part and
    the change missing.  A region's first year has no row.
    """
    dimension = panel.build_dimension(inputs.indicators, inputs.codes)
    units = materialize(_unit_totals(panel.clean_observations(inputs.counts), dimension))
    by_year = Window.partitionBy("region").orderBy("year")
    years = units.select("region", "year").distinct().select(
        "region", "year", F.lag("year").over(by_year).alias("previous_year"), F.lead("year").over(by_year).alias("next_year")
    )
    dated = join_null_safe(units, years, ["region", "year"])
    # Every total counts in its own year, and is what the next year is compared with.
    now = dated.where("previous_year IS NOT NULL").select("region", "year", "previous_year", *UNIT, F.lit(True).alias("now"), "total")
    before = dated.where("next_year IS NOT NULL").select(
        "region", F.col("next_year").alias("year"), F.col("year").alias("previous_year"), *UNIT, F.lit(False).alias("now"), (-F.col("total")).alias("total")
    )
    in_both = F.count("*") == 2
    changes = now.union(before).groupBy("region", "year", "previous_year", *UNIT).agg(
        F.when(in_both, "continued").when(F.bool_and("now"), "started").otherwise("stopped").alias("cause"), strict_sum("total").alias("change")
    )

    def part(cause: str) -> Column:
        own = F.col("cause") == cause
        return F.when(F.count_if(own) == F.count(F.when(own, F.col("change"))), F.coalesce(F.sum(F.when(own, F.col("change"))), F.lit(0))).alias(cause)

    causes = ["continued", "started", "stopped"]
    return changes.groupBy("year", "region", "previous_year").agg(*map(part, causes)).select(
        "year", "region", "previous_year", (F.col("continued") + F.col("started") + F.col("stopped")).alias("change"), *causes
    )


def gap_filled_rates(inputs: Inputs, scale: float = RATE_SCALE) -> DataFrame:
    """Regional rates in which every area and series counts in every year.

    Between two known totals a straight line is drawn; before the first and
    after the last one, the nearest holds.  A year's total is unknown if it has
    no reports or if one count is missing.  ``filled`` is the part of the total
    that is estimated.  Counts of unknown series take no part.
    """
    observations, dimension = panel.clean_observations(inputs.counts), panel.build_dimension(inputs.indicators, inputs.codes)
    units = materialize(_unit_totals(observations.where("series IS NOT NULL"), dimension))
    span = units.agg(F.min("year").alias("first"), F.max("year").alias("last"))
    # One unit has a row per year at most.
    by_year = Window.partitionBy("region", *UNIT).orderBy("year")
    known = units.where("total IS NOT NULL").select(
        "region", "year", "total", F.lag("year").over(by_year).alias("before"), F.lead("year").over(by_year).alias("next"), F.lead("total").over(by_year).alias("next_total")
    )
    begin = F.when(F.col("before").isNull(), F.col("first")).otherwise(F.col("year"))
    end = F.coalesce(F.col("next") - 1, F.col("last"))
    yearly = known.crossJoin(F.broadcast(span)).select("*", F.explode(F.sequence(begin, end)).alias("at"))
    later = F.greatest(F.col("at") - F.col("year"), F.lit(0))
    rise = F.coalesce((F.col("next_total") - F.col("total")) / (F.col("next") - F.col("year")), F.lit(0.0))
    number = F.col("total") + rise * later
    totals = yearly.groupBy(F.col("at").alias("year"), "region").agg(
        F.sum(number).alias("total"), F.sum(F.when(F.col("at") == F.col("year"), 0.0).otherwise(number)).alias("filled")
    )
    areas = rollups.region_denominators(panel.reporting_areas(observations, dimension)).select("region", "area")
    return join_null_safe(totals, areas, "region", "left").select(
        "year", "region", "total", "filled", "area", scaled_rate("total", "area", scale).alias("rate")
    )


PARTS = tuple(reports.PARTS)
SUMS = tuple(f"sum_of_{part}" for part in PARTS)


def settled_sums(known: Mapping[str, float], rests: Mapping[tuple[str, ...], float], most_rounds: int = 1_000_000) -> dict[str, float]:
    """The sums of the parts once every rest is shared among its missing parts in proportion to these sums.

    ``known`` has the sum of the known numbers of each part and ``rests`` what
    is left for each set of missing parts.  Sharing in proportion and summing
    again are repeated until the sums no longer change.
    """
    sums = dict(known)
    for _ in range(most_rounds):
        new = dict(known)
        for missing, rest in rests.items():
            whole = sum(sums[part] for part in missing)
            for part in missing:
                new[part] += rest * sums[part] / whole
        if all(abs(new[part] - sums[part]) <= 1e-15 * new[part] for part in known):
            return new
        sums = new
    raise ArithmeticError(f"the shares of missing counts don't settle: {sums}")


def fill_missing_counts(inputs: Inputs) -> DataFrame:
    """The three parts of every supplied total, with missing ones estimated.

    The missing parts of a row share what its total leaves, in proportion to
    the region's sums of these parts, estimates included.  ``status`` tells the
    rows apart: ``negative`` (a count below 0), ``complete`` (nothing is
    missing), ``no_total``, ``no_solution`` (the known parts exceed the total,
    or the region has no positive count of some part) and ``filled``.  Only
    the last are changed.

    Shares depend on sums per region and set of missing parts only, at most
    eight rows per region, however many areas it has.
    """
    listed = inputs.codes.select(F.col("m49_code").alias("entity_id"), "region")
    rows = reports.reconciled_totals(inputs).join(listed, "entity_id")
    known = sum((F.coalesce(part, F.lit(0)) for part in PARTS), F.lit(0))
    missing = F.array_compact(F.array(*[F.when(F.col(part).isNull(), F.lit(part)) for part in PARTS]))
    status = (
        F.when(F.least(*PARTS, "supplied_total") < 0, "negative")
        .when(F.size("missing") == 0, "complete")
        .when(F.col("supplied_total").isNull(), "no_total")
        .when(F.col("rest") < 0, "no_solution")
        .otherwise("filled")
    )
    rows = materialize(rows.withColumns({"missing": missing, "rest": F.col("supplied_total") - known}).withColumn("status", status))
    sums = rows.where("status IN ('complete', 'filled')").groupBy("region", "missing").agg(
        F.sum("rest").cast("double").alias("rest"), *[F.coalesce(F.sum(part), F.lit(0)).cast("double").alias(part) for part in PARTS]
    )

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        known = {part: float(group[part].sum()) for part in PARTS}
        if min(known.values()) <= 0:
            return pd.DataFrame(columns=["region", *SUMS])
        rests = {tuple(m): rest for m, rest in zip(group["missing"], group["rest"]) if len(m)}
        found = settled_sums(known, rests)
        return pd.DataFrame([[group["region"].iloc[0], *(found[part] for part in PARTS)]], columns=["region", *SUMS])

    settled = sums.groupBy("region").applyInPandas(settle, "region string, " + ", ".join(f"{c} double" for c in SUMS))
    joined = join_null_safe(rows, settled, "region", "left")
    filled = (F.col("status") == "filled") & F.col(SUMS[0]).isNotNull()
    whole = sum((F.when(F.col(part).isNull(), F.col(s)).otherwise(0.0) for part, s in zip(PARTS, SUMS)), F.lit(0.0))
    share = lambda part, s: F.coalesce(F.col(part).cast("double"), F.when(filled, F.col("rest") * F.col(s) / whole)).alias(part)
    return joined.select(
        "entity_id", "year", "region", *[share(part, s) for part, s in zip(PARTS, SUMS)], "supplied_total",
        F.when((F.col("status") == "filled") & ~filled, "no_solution").otherwise(F.col("status")).alias("status"),
    )
