"""Find the listed area behind names that the code list spells differently or lacks.

Names are compared by their letters and digits only, without accents and case.
Most differ in nothing else and meet in a plain join.  The others may differ in
up to three characters.  Whatever these are, one half of the name has at most
one of them, so two such names share that half with at most one character left
out: the beginning or the end of a listed name, whose length is known within a
few characters.  Only names that meet so are compared in full.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from panelrates.sources.readers import Inputs
from panelrates.sources.store import materialize

MOST_EDITS = 3


@F.pandas_udf(StringType())
def letters_and_digits(names: pd.Series) -> pd.Series:
    """Names decomposed into base characters and accents, cut down to letters and digits, in lower case."""
    return names.map(lambda name: "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] in "LN").lower(), na_action="ignore")


def _without_one(part: Column) -> Column:
    """The text itself and all texts with one of its characters left out."""
    places = F.sequence(F.lit(1), F.length(part))
    shorter = F.transform(places, lambda at: F.concat(F.substring(part, F.lit(1), at - 1), F.substring(part, at + 1, F.length(part))))
    return F.when(F.length(part) > 0, F.array_append(shorter, part)).otherwise(F.array(part))


def _keys(side: str, parts: Column) -> Column:
    variants = F.flatten(F.transform(parts, _without_one))
    return F.transform(F.array_distinct(variants), lambda text: F.concat(F.lit(side), text))


def near_names(names: DataFrame, listed: DataFrame) -> DataFrame:
    """``spelled, listed, distance`` of all pairs within three edits; both tables have each ``spelled`` name once."""
    half = F.floor(F.length("spelled") / 2).cast("int")
    size = F.length("spelled")
    halves = names.select(
        "spelled",
        F.explode(
            F.concat(
                _keys("<", F.array(F.substring("spelled", F.lit(1), half))), _keys(">", F.array(F.substring("spelled", half + 1, size)))
            )
        ).alias("key"),
    )
    # A half is one character longer or shorter than the part of the listed name that it stands for, at most.
    shortest = F.greatest(F.floor((size - MOST_EDITS) / 2).cast("int") - 1, F.lit(0))
    longest = F.least(F.ceil((size + MOST_EDITS) / 2).cast("int") + 1, size)
    lengths = F.sequence(shortest, longest)
    starts = F.transform(lengths, lambda n: F.substring("spelled", F.lit(1), n))
    ends = F.transform(lengths, lambda n: F.substring("spelled", size - n + 1, size))
    parts = listed.select(F.col("spelled").alias("listed"), F.explode(F.concat(_keys("<", starts), _keys(">", ends))).alias("key"))
    distance = F.levenshtein("spelled", "listed", MOST_EDITS)
    return halves.join(parts, "key").select("spelled", "listed", distance.alias("distance")).where("distance >= 0").distinct()


def match_area_names(inputs: Inputs) -> DataFrame:
    """Every name that the code list lacks, with the listed areas whose names are nearest.

    ``distance`` is the number of characters to insert, delete or replace; the
    nearer of an area's two names counts.  Equally near areas have a row each.
    A name with no area within three edits, or without letters and digits, has
    one row without an area.
    """
    codes = inputs.codes.select("name", "code", "m49_code", F.explode(F.array("name", "alt_name")).alias("known"))
    used = inputs.indicators.select(F.col("country_name").alias("foreign_name")).union(inputs.counts.select("country"))
    foreign = used.where("foreign_name IS NOT NULL").distinct().join(codes, F.col("foreign_name") == F.col("known"), "left_anti")
    foreign = materialize(foreign.withColumn("spelled", letters_and_digits("foreign_name")))
    listed = materialize(codes.withColumn("listed", letters_and_digits("known")).where("listed <> ''").drop("known"))
    names = foreign.select("spelled").where("spelled <> ''").distinct()
    known = listed.select(F.col("listed").alias("spelled")).distinct()
    same = names.join(known, "spelled").select("spelled", F.col("spelled").alias("listed"), F.lit(0).alias("distance"))
    pairs = materialize(reduce(DataFrame.union, [same, near_names(names.join(known, "spelled", "left_anti"), known)]))
    least = pairs.groupBy("spelled").agg(F.min("distance").alias("distance"))
    areas = pairs.join(least, ["spelled", "distance"]).join(listed, "listed").select("spelled", "name", "code", "m49_code", "distance").distinct()
    return foreign.join(areas, "spelled", "left").select("foreign_name", "name", "code", "m49_code", "distance")
