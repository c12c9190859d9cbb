"""Column expressions: strict aggregates, recoding, number parsing and rates.

Every function returns a native Spark ``Column`` so that the work stays
inside whole-stage code generation; nothing here evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelrates.functions.labels import RATE_SCALE

ColumnOrName = Column | str

# A decimal number after the comma-to-dot translation: optional sign, digits
# with an optional fraction or a fraction alone, optional exponent, blanks
# allowed around it.  Anything else (thousands dots, '..', 'NaN', 'Inf', hex)
# does not read as a number.
DECIMAL_PATTERN = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_sum(c: ColumnOrName) -> Column:
    """Sum that is NULL as soon as one addend is NULL; an empty sum is 0.

    Spark's ``sum`` skips NULLs.  Counting the non-NULL values against the
    rows keeps the aggregate partial (map-side combinable) and exact.
    """
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.coalesce(F.sum(c), F.lit(0)))


def skip_sum(c: ColumnOrName) -> Column:
    """Sum of the non-NULL values, 0 when there are none."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))


def strict_max(c: ColumnOrName) -> Column:
    """Maximum that is NULL when any value is NULL."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.max(c))


def combine_strict_sums(n_rows: ColumnOrName, n_values: ColumnOrName, total: ColumnOrName) -> Column:
    """Re-aggregate partial strict sums.

    Each input row carries the rows it covers, how many of them had a value
    and the sum of those values.  The combined sum is NULL when any covered
    row lacked a value, so strict sums compose across grains.
    """
    return F.when(
        F.sum(_col(n_rows)) == F.sum(_col(n_values)), F.coalesce(F.sum(_col(total)), F.lit(0))
    )


def recode(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Map labels to short names by exact equality; unmapped labels become NULL."""
    c = _col(c)
    out = None
    for raw, short in mapping.items():
        out = F.when(c == F.lit(raw), F.lit(short)) if out is None else out.when(c == F.lit(raw), F.lit(short))
    return out if out is not None else F.lit(None).cast("string")


def translate_chars(c: ColumnOrName, source: str = ",", target: str = ".") -> Column:
    """Replace characters one for one (by default every comma becomes a dot)."""
    return F.translate(_col(c), source, target)


def parse_decimal(c: ColumnOrName) -> Column:
    """Read text as a double; text that is not a plain decimal number is NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), F.regexp_extract(c, DECIMAL_PATTERN, 1).try_cast("double"))


def parse_decimal_comma(c: ColumnOrName) -> Column:
    """Read decimal-comma text: every comma is made a dot, then parsed."""
    return parse_decimal(translate_chars(c))


def contains_text(c: ColumnOrName, fragment: str | Column) -> Column:
    """True when the text contains the fragment (case-sensitive); NULL text is False."""
    frag = F.lit(fragment) if isinstance(fragment, str) else fragment
    return F.coalesce(F.contains(_col(c), frag), F.lit(False))


def matches(c: ColumnOrName, pattern: str) -> Column:
    """Unanchored, case-sensitive regular-expression test; NULL text is False."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def scaled_rate(count: ColumnOrName, denominator: ColumnOrName, scale: float = RATE_SCALE) -> Column:
    """``scale * count / denominator`` in double precision.

    Multiplies first, as the analysis does; NULL when either side is NULL or
    the denominator is zero.  Casting before multiplying avoids bigint overflow.
    """
    d = _col(denominator).cast("double")
    return F.when(d != F.lit(0.0), F.lit(float(scale)) * _col(count).cast("double") / d)


def lookup(c: ColumnOrName, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Exact-match lookup in a literal map, with a default for other and NULL keys."""
    c = _col(c)
    out = None
    for key, value in mapping.items():
        out = F.when(c == F.lit(key), F.lit(value)) if out is None else out.when(c == F.lit(key), F.lit(value))
    if out is None:
        return F.lit(default).cast("string")
    return out.otherwise(F.lit(default)) if default is not None else out


def in_list(c: ColumnOrName, values) -> Column:
    """Membership that never returns NULL: a NULL value is in the list only if NULL is."""
    c = _col(c)
    values = list(values)
    has_null = any(v is None for v in values)
    kept = [v for v in values if v is not None]
    test = c.isin(kept) if kept else F.lit(False)
    return F.when(c.isNull(), F.lit(has_null)).otherwise(F.coalesce(test, F.lit(False)))


def in_list_predicate(c: ColumnOrName, values) -> Column:
    """Membership as a row filter: the same rows as ``in_list`` keeps, written so the scan can apply it.

    In a filter a NULL outcome already drops the row, so the plain ``IN`` (plus
    ``IS NULL`` when NULL is listed) selects exactly the rows ``in_list`` marks
    true, and Parquet can skip row groups with it.
    """
    c = _col(c)
    values = list(values)
    kept = [v for v in values if v is not None]
    test = c.isin(kept) if kept else F.lit(False)
    return (test | c.isNull()) if any(v is None for v in values) else test


def unit_label(prefix: str = "Threatened taxa / ", scale: float = RATE_SCALE, suffix: str = " km2") -> Column:
    """Axis caption with the scale written in plain digits (never 1.0E5)."""
    return unit_caption(F.lit(float(scale)), prefix, suffix)


def plain_digits(number: ColumnOrName) -> Column:
    """A number as text without an exponent, a thousands separator or needless zeros.

    The digits are those of the shortest text that reads back as the same
    double; an exponent only moves the dot between them.
    """
    text = _col(number).cast("double").cast("string")
    shape = r"^-?([0-9]+)\.([0-9]+)(?:E(-?[0-9]+))?$"
    digits = F.concat(F.regexp_extract(text, shape, 1), F.regexp_extract(text, shape, 2))
    dot = F.length(F.regexp_extract(text, shape, 1)) + F.coalesce(F.regexp_extract(text, shape, 3).try_cast("int"), F.lit(0))
    padded = F.concat(F.repeat(F.lit("0"), F.greatest(1 - dot, F.lit(0))), digits, F.repeat(F.lit("0"), F.greatest(dot - F.length(digits), F.lit(0))))
    whole = F.greatest(dot, F.lit(1))
    plain = F.concat(F.substring(padded, F.lit(1), whole), F.lit("."), F.substring(padded, whole + 1, F.length(padded)))
    sign = F.when(text.startswith("-"), "-").otherwise("")
    return F.when(text.rlike(shape), F.concat(sign, F.regexp_replace(plain, r"\.?0*$", ""))).otherwise(text)


def unit_caption(scale: ColumnOrName, prefix: str = "Threatened taxa / ", suffix: str = " km2") -> Column:
    """The caption of ``unit_label`` for a column of scales; a missing scale has none."""
    return F.concat(F.lit(prefix), plain_digits(scale), F.lit(suffix))
