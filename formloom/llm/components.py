"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (columns a, b); component is its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours move to its
    smallest neighbour, then its smaller ones do.  Each step keeps the graph connected and
    halves long chains, so the number of rounds grows with the logarithm of a chain's length.
    Minima are found by aggregation and joined back, so no node's neighbours gather in one task.
    Each round is written to the shared folder.  NULL ends and links of a node to itself link nothing.
    """
    edges = stored(_ordered(links), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (
            both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        )
        large = _ordered(large)
        lowest = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(lowest, "b").select(F.col("a"), "b", "m")
        moved = small.select(F.col("a"), F.col("m").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("m").alias("b")))
        edges = stored(_ordered(moved), "links")
        # Rows, and sums of both ends' hashes: equal only when no link has moved.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    leaves = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return leaves.unionByName(edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Different links with the smaller end first."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
