"""Connected components of a large graph by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lowest_neighbour(edges: DataFrame) -> DataFrame:
    """For every ``u`` the lowest of itself and its ``v``."""
    return edges.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))


def large_star(edges: DataFrame) -> DataFrame:
    """Hang the higher neighbours of every node on its lowest neighbour."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.join(lowest_neighbour(both), "u").where("v > u") \
        .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Hang every node, with its lower neighbours, on the lowest of them; expects u > v."""
    low = lowest_neighbour(edges)
    return edges.join(low, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v")) \
        .union(low.select("u", F.col("low").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (u, v), without the roots: root is the lowest node reachable.

    Each round leaves the components as they are and brings them closer to stars; the rounds
    needed grow with the logarithm of the longest path.  Rounds are cut off by checkpoints in
    the shared folder, so a lost executor costs one round at most.  Groups of any size are
    spread over all tasks: minimums are combined before the shuffle, and only node pairs move.
    Nulls and self-links are ignored.
    """
    stars = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")) \
        .where("u > v").distinct().checkpoint()
    known = None
    while True:
        stars = small_star(large_star(stars)).checkpoint()
        state = stars.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == known:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
        known = state
