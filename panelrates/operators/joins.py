"""Null-safe equi-joins.

The analysis treats a missing key as equal to another missing key, which a
plain Spark equi-join does not.  ``join_null_safe`` builds ``<=>`` conditions
(which Spark still plans as hash-partitioned equi-joins), aliases both sides
so that tables sharing lineage can be joined, and merges the key columns the
way the join type implies.

No side is forced into a broadcast: dimensions grow with the number of areas,
so the choice is left to the size estimates and to adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_L = "__left"
_R = "__right"


def _q(alias: str, name: str) -> Column:
    return F.col(f"{alias}.`{name}`")


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | str | None = None,
    how: str = "inner",
    right_on: Sequence[str] | str | None = None,
    keep_right_keys: bool = False,
    lookup: bool = False,
) -> DataFrame:
    """Join on keys where NULL matches NULL.

    ``on`` names the left keys and ``right_on`` the right ones (defaults to
    ``on``).  Without ``on`` the keys are all columns that both sides have.  The output holds the left columns in order, then the right
    non-key columns.  For full outer joins each key takes whichever side is
    present; otherwise the left key is kept.  Semi and anti joins return the
    left columns only.  Non-key columns present on both sides must be renamed
    by the caller.

    With ``lookup``, ``right`` has few rows for each key.  They are kept in
    memory and the left rows pass by unsorted, so a key that many left rows
    share takes no more memory than others.
    """
    if on is None:
        on = [c for c in left.columns if c in right.columns]
        if not on:
            raise ValueError("the tables share no column to join on")
    left_keys = [on] if isinstance(on, str) else list(on)
    right_keys = left_keys if right_on is None else ([right_on] if isinstance(right_on, str) else list(right_on))
    if len(left_keys) != len(right_keys):
        raise ValueError("left and right key lists differ in length")
    how = how.lower()
    lhs, rhs = left.alias(_L), (right.hint("shuffle_hash") if lookup else right).alias(_R)
    cond = reduce(
        lambda a, b: a & b,
        [_q(_L, a).eqNullSafe(_q(_R, b)) for a, b in zip(left_keys, right_keys)],
    )
    joined = lhs.join(rhs, cond, how)
    if how in ("semi", "leftsemi", "left_semi", "anti", "leftanti", "left_anti"):
        return joined.select(*[_q(_L, c).alias(c) for c in left.columns])
    full = how in ("full", "outer", "fullouter", "full_outer")
    right_key_set = set(right_keys) if not keep_right_keys else set()
    cols: list[Column] = []
    for c in left.columns:
        if c in left_keys and full:
            r = right_keys[left_keys.index(c)]
            cols.append(F.coalesce(_q(_L, c), _q(_R, r)).alias(c))
        else:
            cols.append(_q(_L, c).alias(c))
    for c in right.columns:
        if c in right_key_set:
            continue
        if c in left.columns:
            raise ValueError(f"column {c!r} is on both sides of the join; rename it first")
        cols.append(_q(_R, c).alias(c))
    return joined.select(*cols)


def semi_join(left: DataFrame, right: DataFrame, on: str, right_on: str | None = None) -> DataFrame:
    """Rows of ``left`` whose key occurs in ``right`` (NULL matching NULL), each kept once."""
    return join_null_safe(left, right.select(right_on or on).distinct(), on, "left_semi", right_on)


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Put the columns of a one-row table of grand totals on every row.

    ``totals`` must be a global aggregate (exactly one row), so broadcasting
    it is bounded by construction.
    """
    return df.crossJoin(F.broadcast(totals))
