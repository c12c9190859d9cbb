"""Cut a collection into shards of nearly equal size that never part equal texts.

Equal texts form a group with one key, and the groups stand in the order of
their keys.  The smallest capacity is sought by binary search: a capacity will
do if filling one shard after the other, group by group, needs no more shards
than there are.  The shards are cut where that filling cuts.

The groups aren't gathered anywhere.  The search sees sums over ranges of keys,
which bound the best capacity from both sides; only ranges in which a cut may
fall are split further, until both bounds meet.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_BUCKETS = 1024


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text and one more for its end."""
    return (F.octet_length(F.coalesce(text, F.lit(""))) + 1).cast("long")


def text_key(text: Column) -> Column:
    """Equal for equal texts; a missing text equals an empty one."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


class _Ranges:
    """Sizes of ranges of keys, in order; a range of one key can't be cut."""

    def __init__(self, low: np.ndarray, high: np.ndarray, size: np.ndarray):
        self.low, self.high, self.size = low, high, size
        self.ends = np.concatenate([[0], np.cumsum(size)])

    def fill(self, capacity: int, shards: int, inside: bool) -> np.ndarray:
        """Where each of the shards ends when filled in turn; ``inside`` lets a cut fall within a range of several keys."""
        cuts, at = [], 0
        for _ in range(shards):
            last = int(np.searchsorted(self.ends, at + capacity, side="right")) - 1
            end = int(self.ends[last])
            if inside and last < len(self.size) and self.low[last] != self.high[last]:
                end = at + capacity
            at = max(at, end)
            cuts.append(at)
        return np.array(cuts)

    def least_capacity(self, shards: int, inside: bool) -> int:
        low, high = 0, int(self.ends[-1])
        while low < high:
            middle = (low + high) // 2
            if self.fill(middle, shards, inside)[-1] >= self.ends[-1]:
                high = middle
            else:
                low = middle + 1
        return low


def _sums(sized: DataFrame, shift: int, within: Column | None = None) -> list[tuple[int, int, int]]:
    rows = sized if within is None else sized.where(within)
    found = rows.groupBy(F.shiftright("key", shift).alias("at")).agg(F.min("key"), F.max("key"), F.sum("size")).collect()
    return sorted(tuple(r)[1:] for r in found)


def cut_keys(sized: DataFrame, shards: int) -> list[int]:
    """First keys of the second and later shards, for rows of ``key, size``.

    The largest shard is as small as any cut between keys allows.  Fewer
    shards are used when fewer suffice for that.
    """
    bits = max(12, (64 * shards).bit_length())
    shift = 64 - bits
    ranges = _sums(sized, shift)
    while ranges:
        known = _Ranges(*np.array(ranges, np.int64).T)
        best, sure = known.least_capacity(shards, True), known.least_capacity(shards, False)
        early, late = known.fill(best, shards, False), known.fill(sure, shards, True)
        near = (known.ends[1:, None] >= early) & (known.ends[:-1, None] <= late)
        split = near.any(1) & (known.low != known.high)
        if best == sure or not split.any():
            cuts = np.searchsorted(known.ends, known.fill(sure, shards, False)[:-1])
            return [int(known.low[c]) for c in cuts if c < len(known.low)]
        shift = max(0, shift - 12)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], split, [False]]).astype(int)))
        within = F.lit(False)
        for a, b in zip(edges[::2], edges[1::2]):
            within = within | F.col("key").between(int(known.low[a]), int(known.high[b - 1]))
        whole = [r for r, s in zip(ranges, split) if not s]
        ranges = sorted(whole + _sums(sized, shift, within))
    return []


def assign_shards(
    docs: DataFrame, size: Column, key: Column, shards: int = 8, id_column: str = "doc_id", slots: bool = True
) -> DataFrame:
    """All rows with their ``shard`` from 0 and, if asked for, a ``slot`` that numbers each shard's rows from 0.

    Rows with equal keys share a shard.  The table is read once for the sums
    and once for the result.  Repeated ids and rows get slots of their own.
    Columns named ``shard`` or ``slot``, in any case, are replaced.
    """
    cuts = cut_keys(docs.select(key.alias("key"), size.alias("size")), shards)
    shard = F.lit(0)
    for cut in cuts:
        shard = shard + (F.col("key") >= F.lit(cut)).cast("int")
    named = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    # The rows are kept whole, so that no column of theirs can clash with the ones used here.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("key"), F.col(id_column).alias("id"))
    placed = rows.withColumn("shard", shard)
    if not slots:
        return placed.select(*named, "shard")
    placed = placed.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(SLOT_BUCKETS)))
    counts = placed.groupBy("shard", "bucket").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "bucket", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    order = Window.partitionBy("shard", "bucket").orderBy(F.col("id").asc_nulls_last(), "key")
    # One row per shard and bucket, whatever the number of documents.
    joined = placed.join(F.broadcast(counts), ["shard", "bucket"])
    slot = F.col("before") + F.row_number().over(order) - 1
    return joined.withColumn("slot", slot.cast("long")).select(*named, "shard", "slot")
