"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrates.sources.store import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of the links ``a, b``; the component is its smallest node.

    Each pass hangs the larger neighbours of every node, then its smaller ones,
    on the smallest node it knows, until nothing changes; the passes grow with
    the logarithm of a component's length.  Only minima are gathered per node,
    so a node with very many links is no special case.  Links with a missing
    end are ignored; a link from a node to itself makes it a component.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b")
    own = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        edges = _hang(both, edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = materialize(_hang(edges, edges))
        after = _state(edges)
        if after == before:
            break
        before = after
    return own.join(edges.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def _hang(known: DataFrame, moved: DataFrame) -> DataFrame:
    """Link every ``b`` of ``moved`` to the smallest neighbour that its ``a`` has in ``known``."""
    least = known.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = moved.join(least, "a")
    return (
        joined.select(F.col("b").alias("x"), "least")
        .union(least.select(F.col("a").alias("x"), "least"))
        .where("x <> least")
        .select(F.greatest("x", "least").alias("a"), F.least("x", "least").alias("b"))
        .distinct()
    )


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(xxhash64(b) % 1000003)")).first())
