"""Declared schemas of the three raw inputs.

Reading with a declared schema avoids an inference pass over the files and
fails fast when a delivery changes shape.
"""

from __future__ import annotations

from pyspark.sql.types import LongType, IntegerType, StringType, StructField, StructType, TimestampType

# Threatened-taxa counts: one row per delivered count.
THREAT_COUNTS = StructType(
    [
        StructField("iso_country", LongType()),
        StructField("country", StringType()),
        StructField("year", IntegerType()),
        StructField("series", StringType()),
        StructField("value", LongType()),
        StructField("footnotes", StringType()),
        StructField("source", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)

# Code list: one row per area, with its alphabetic code, region and numeric code.
COUNTRY_CODES = StructType(
    [
        StructField("name", StringType()),
        StructField("code", StringType()),
        StructField("region", StringType()),
        StructField("alt_name", StringType()),
        StructField("m49_code", LongType()),
    ]
)

# Area indicators as exported: every value is text with a decimal comma.
COUNTRY_INDICATORS = StructType(
    [
        StructField("country_name", StringType()),
        StructField("country_code", StringType()),
        StructField("series_name", StringType()),
        StructField("series_code", StringType()),
        StructField("yr2019", StringType()),
        StructField("yr2020", StringType()),
        StructField("yr2021", StringType()),
    ]
)

SCHEMAS = {
    "threat_counts": THREAT_COUNTS,
    "country_codes": COUNTRY_CODES,
    "country_indicators": COUNTRY_INDICATORS,
}

# Column names of the cleaned long count table, by position of the raw columns.
OBSERVATION_NAMES = ("entity_id", "entity", "year", "series", "value", "notes", "source", "loaded_at")
