"""Readers for the raw inputs: columnar tables and delimited text.

Parquet is the production format; the delimited-text readers cover the exported
CSV files the inputs arrive as.
"""

from __future__ import annotations

import csv
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelrates.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Inputs:
    """The three raw inputs of the analysis."""

    counts: DataFrame
    codes: DataFrame
    indicators: DataFrame


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_inputs(spark: SparkSession, base_dir: str) -> Inputs:
    """Read the counts, the code list and the indicator extract from one folder."""
    return Inputs(
        counts=read_table(spark, base_dir, "threat_counts"),
        codes=read_table(spark, base_dir, "country_codes"),
        indicators=read_table(spark, base_dir, "country_indicators"),
    )


# A marker no text field holds: the parser already reports an empty unquoted
# field as missing, and quoted empty text must stay empty text.
NO_NULL_MARKER = "\uffff"

# Put before quoted text that reads like the marker of a missing value, until the line is parsed.
_KEEP = "\ue000"
_NO_SEPARATOR = "\uffff\uffff"


def _options(sep: str, null_value: str) -> dict[str, str]:
    return {
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "nullValue": null_value,
        "emptyValue": "",
        "mode": "FAILFAST",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    sep: str = ",",
    null_value: str = "NA",
    multi_line: bool = True,
) -> DataFrame:
    """Read delimited text with a header line and quoted fields.

    Quotes inside fields are escaped by doubling them, ``null_value`` written
    unquoted is missing, and quoted empty text stays empty text.  A declared
    schema fixes every column's type.  Without one, the names come from the
    header and the types from all values (see ``with_inferred_types``).

    With ``multi_line`` (the default) a quoted field may span lines, which
    free-text notes can.  Spark then reads each file in one task, so large
    exports should arrive as many files, and it can't tell a quoted
    ``null_value`` from an unquoted one: both are missing.  When no field holds
    a line break, ``multi_line=False`` lets Spark split each file across many
    tasks and keeps the quoted one as text.  Blank lines are no rows.
    """
    if schema is None:
        names = _header(spark, path, sep)
        return with_inferred_types(read_csv(spark, path, text_schema(names), sep, null_value, multi_line))
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not multi_line:
        return _read_lines(spark, path, schema, sep, null_value)
    options = _options(sep, null_value)
    return spark.read.schema(schema).options(header=True, multiLine=True, enforceSchema=False, **options).csv(path)


def _header(spark: SparkSession, path: str, sep: str) -> list[str]:
    first = spark.read.text(path).first()
    if first is None:
        raise ValueError(f"no header line in {path}")
    return next(csv.reader([first["value"]], delimiter=sep))


def _read_lines(spark: SparkSession, path: str, schema: StructType, sep: str, null_value: str) -> DataFrame:
    """Parse line by line, without each file's first line."""
    names = _header(spark, path, sep)
    if names != schema.names:
        raise ValueError(f"the header of {path} is {names}, not {schema.names}")
    line = F.col("value")
    # The reader drops the header by its place in the file; no text holds this separator, so lines stay whole.
    lines = spark.read.schema("value string").options(header=True, sep=_NO_SEPARATOR, quote="").csv(path)
    # A single quote between a separator and other text can only open or close a field.
    edge, marker = re.escape(sep), re.escape(null_value)
    kept = F.regexp_replace(line, f'(?<=^|{edge})"({_KEEP}*{marker})"(?=$|{edge})', f'"{_KEEP}$1"')
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    parsed = lines.select(F.from_csv(kept, columns, _options(sep, null_value)).alias("row"))

    def restored(field: StructField):
        value = F.col("row")[field.name]
        if isinstance(field.dataType, StringType):
            value = F.when(value.rlike(f"^{_KEEP}+{marker}$"), F.substr(value, F.lit(2))).otherwise(value)
        return value.alias(field.name)

    return parsed.select(*[restored(f) for f in schema])


def with_inferred_types(texts: DataFrame) -> DataFrame:
    """Give every text column the narrowest type that all its values fit.

    Whole numbers make a bigint, other numbers a double, and everything else,
    dates and columns without any value included, stays text.  All values
    decide, in one pass before the table is read.
    """

    def fits(column: str, pattern: str, kind: str):
        value = F.col(f"`{column}`")
        present = F.when(value.isNotNull(), value.rlike(pattern) & value.try_cast(kind).isNotNull())
        return F.coalesce(F.bool_and(present), F.lit(False))

    kinds = {"bigint": r"^[+-]?[0-9]+$", "double": r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"}
    tests = [F.struct(*[fits(c, p, k).alias(k) for k, p in kinds.items()]) for c in texts.columns]
    found = texts.agg(F.array(*tests)).first()[0]
    chosen = [next((k for k in kinds if fit[k]), "string") for fit in found]
    return texts.select(*[F.col(f"`{c}`").cast(k).alias(c) for c, k in zip(texts.columns, chosen)])


def text_schema(names) -> StructType:
    """A schema that keeps every named column as text."""
    return StructType([StructField(n, StringType()) for n in names])


def read_semicolon_text(spark: SparkSession, path: str, names, multi_line: bool = True) -> DataFrame:
    """Read semicolon-separated text keeping every value as text.

    Decimal-comma numbers, '..' and empty text come back unchanged; an empty
    unquoted field is NULL.  ``multi_line`` is as in ``read_csv``.
    """
    return read_csv(spark, path, text_schema(names), sep=";", null_value=NO_NULL_MARKER, multi_line=multi_line)
