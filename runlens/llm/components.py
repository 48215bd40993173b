"""Connected components of a graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.session import shared_scratch


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node among the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of these."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).where("a > b")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked with, for every node of an edge.

    ``edges`` has two columns of comparable ids; direction, repeated edges, loops and
    NULLs play no part, so a node that has only loops is left out.  Every step is
    checkpointed, and the work ends once a pair of steps changes nothing.
    """
    shared_scratch(edges.sparkSession)
    a, b = edges.columns
    whole = edges.dropna()
    current = whole.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        current = _small_star(_large_star(current).distinct()).distinct().checkpoint()
        summary = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if summary == state:
            break
        state = summary
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
