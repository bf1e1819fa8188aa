"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import materialize


def _lowest(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with the smallest b of its a."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("low")), "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (a long, b long) to the smallest node it is connected to: node, root.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to its smallest neighbour.  The number of
    steps grows with the logarithm of a component's length.  A node with very many
    neighbours is only ever aggregated or joined, never gathered.  Loops are
    ignored; an empty table gives an empty one.
    """
    edges = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _lowest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        large = large.where("a != b").distinct()
        small = _lowest(large)
        edges = small.select("a", F.col("low").alias("b")).union(small.where("b != low").select("b", "low")).distinct()
        edges = materialize(edges)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
