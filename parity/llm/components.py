"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from parity.llm.storage import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (only larger, or only smaller ones) to the least of them and itself."""
    near = _both_ways(edges)
    if not larger:
        near = near.where("b < a")
    least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    linked = near.join(least, "a").where("b > a" if larger else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked if larger else linked.unionByName(least.select("a", F.col("least").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: the least node reachable, for every node with an edge.

    ``edges`` holds pairs ``a, b`` in any direction.  Each round links larger
    neighbours, then smaller ones, to the least node in sight, until nothing
    changes; that takes about as many rounds as the logarithm of the longest path.
    """
    # Edges are distinct, so equal counts and 128 equal bits of their hashes mean equal edges.
    summary = lambda df: df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a", F.lit(1)))).first()
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before, now = None, summary(edges)
    while now != before:
        edges = stored(_to_least(_to_least(edges, larger=True), larger=False).where("a <> b").distinct(), "edges")
        before, now = now, summary(edges)
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
