"""Group the spelling variants of words: find each word's more frequent neighbour, one edit away.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  The shorter word of a pair (either one, if they are equally long)
contributes two disjoint chunks, its halves; the other contributes its
positional grams of the same lengths.  A single edit leaves one of the halves
whole, and moves it by one place at most, so near words share a chunk and a
gram within one place of it.  Only grams that lie so are made.

Very many words can share a half, such as a common beginning.  Their other
halves then differ by one edit, which is the same problem again: words of a
crowded group are cut further, until no group is crowded.  So pairs are not
formed within a large group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrates.sources.store import materialize

RUN = r"[A-Za-zÀ-ÿ]+"
CROWD = 10_000  # pairs that a group may form before it is cut further
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def find_words(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, word``: every run of Latin letters of every text, the letters A to Z in lower case.

    Missing and empty texts have no words.
    """
    word = F.explode(F.regexp_extract_all(F.col(text_column), F.lit(RUN), F.lit(0)))
    found = docs.select(F.col(id_column).alias("id"), word.alias("word"))
    # Other letters keep their case, which lower() would change.
    ascii_only = F.octet_length("word") == F.length("word")
    return found.withColumn("word", F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", _UPPER, _LOWER)))


def count_words(words: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """``word, n`` of the words that are long and frequent enough."""
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def _halves(items: DataFrame) -> DataFrame:
    """Cut the rest of each item in two: one part joins the key, the other stays as the rest.

    ``extra`` is how many letters an item has more than the words it is
    compared with, so its second half starts that much later.
    """
    rest, extra = F.col("rest"), F.col("extra")
    half = F.floor((F.length(rest) - extra) / 2).cast("int")

    def part(number: int, shared: Column, left: Column) -> Column:
        return F.struct(F.xxhash64("key", F.lit(number), shared).alias("key"), left.alias("rest"))

    end = F.length(rest)
    first = part(1, F.substring(rest, F.lit(1), half), F.substring(rest, half + 1, end))
    second = part(2, F.substring(rest, half + extra + 1, end), F.substring(rest, F.lit(1), half + extra))
    return items.select("word", "n", "extra", F.inline(F.array(first, second)))


def near_pairs(counted: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``a, n_a, b, n_b`` of all pairs of near words, each pair once; ``counted`` has each ``word, n`` once."""
    sides = counted.select("word", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("extra"), F.col("word").alias("rest"))
    items = _halves(sides.withColumn("key", (F.length("word") - F.col("extra")).cast("long")))
    found = []
    while True:
        items = materialize(items)
        chunks = F.count_if(F.col("extra") == 0)
        met = items.groupBy("key").agg(chunks.alias("chunks"), F.count("*").alias("members"), F.max(F.length("rest") - F.col("extra")).alias("left"))
        met = met.where("chunks > 0 AND members > 1").select("key", ((F.col("chunks") * F.col("members") > crowd) & (F.col("left") > 1)).alias("crowded"))
        placed = materialize(items.join(met, "key"))
        calm = placed.where(~F.col("crowded"))
        one = calm.where("extra = 0").select("key", F.col("word").alias("a"), F.col("n").alias("n_a"))
        other = calm.select("key", "extra", F.col("word").alias("b"), F.col("n").alias("n_b"))
        pairs = one.join(other, "key").where(((F.col("extra") == 1) | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
        found.append(pairs.select("a", "n_a", "b", "n_b"))
        crowded = placed.where("crowded")
        if crowded.isEmpty():
            # A letter next to its equal can be inserted in two places, so a pair may be found twice.
            return reduce(DataFrame.union, found).dropDuplicates(["a", "b"])
        items = _halves(crowded)


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of forms from each word ends.  Every pass doubles the steps taken."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(onward, "root", "left"))
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next IS NOT NULL").isEmpty():
            return roots


def spelling_variants(words: DataFrame, shortest: int = 5, least: int = 3, ratio: float = 2, crowd: int = CROWD) -> DataFrame:
    """One row per word: ``word, form, root, n, n_near, form_n``.

    ``words`` has a row for every occurrence of a ``word``; missing words,
    words of fewer than ``shortest`` letters and those that occur less than
    ``least`` times are left out.  ``form`` is the most frequent near word (of
    equally frequent ones the first in code-point order), if it is at least
    ``ratio`` times as frequent as the word itself, and ``root`` is the word
    that is reached by going from form to form.  A word without a form is its
    own root.  ``ratio`` must be above 1, or chains would not end.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its variant")
    counted = materialize(count_words(words, shortest, least))
    pairs = near_pairs(counted, crowd)
    both = pairs.union(pairs.select("b", "n_b", "a", "n_a"))
    near = both.groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("n"), F.col("b").alias("word"))).alias("best")
    )
    chosen = F.col("n_near").isNotNull() & (-F.col("best.n") >= ratio * F.col("n"))
    table = materialize(
        counted.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(chosen, F.col("best.word")).alias("form"), F.when(chosen, -F.col("best.n")).alias("form_n"),
        )
    )
    roots = _roots(table.where("form IS NOT NULL"))
    return table.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
