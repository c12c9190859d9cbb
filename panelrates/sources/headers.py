"""Header normalisation: raw header text to unique lower-case snake_case names.

Raw exports carry headers with spaces, punctuation, leading digits, blanks
and repeats.  Spark reads a dot in a column name as struct access, so names
are normalised before any other step.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

_NOT_WORD = re.compile(r"[^a-z0-9]+")


def normalize_header(raw: str) -> str:
    """One header: lower-case, runs of non-alphanumerics to '_', trimmed, no leading digit."""
    name = _NOT_WORD.sub("_", (raw or "").lower()).strip("_")
    if not name:
        return "column"
    if name[0].isdigit():
        return "x_" + name
    return name


def normalize_headers(raw: Sequence[str]) -> list[str]:
    """All headers, with '_2', '_3', ... added to names seen earlier."""
    seen: dict[str, int] = {}
    taken: set[str] = set()
    out = []
    for r in raw:
        base = normalize_header(r)
        n = seen.get(base, 0) + 1
        seen[base] = n
        name = base if n == 1 else f"{base}_{n}"
        while name in taken:
            n += 1
            seen[base] = n
            name = f"{base}_{n}"
        taken.add(name)
        out.append(name)
    return out


def header_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The renaming applied to a table's headers: position, raw header and new name.

    This works on the schema only (one row per column), never on the rows.
    """
    rows = [(i + 1, r, n) for i, (r, n) in enumerate(zip(df.columns, normalize_headers(df.columns)))]
    schema = StructType(
        [
            StructField("position", IntegerType(), False),
            StructField("raw", StringType()),
            StructField("name", StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema).select(
        F.col("position").cast("int"), F.col("raw"), F.col("name")
    )
