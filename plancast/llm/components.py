"""Connected components of a large, sparse graph as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.session import materialize


def _point_larger_at_least(edges: DataFrame) -> DataFrame:
    """Every neighbour larger than a node gets linked to the least node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _point_smaller_at_least(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours get linked to the least of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node that each linked node can reach.

    ``edges`` has long columns ``u`` and ``v``; direction, repeats and loops do not matter.  Returns
    ``node`` and ``component`` for every node that has an edge to another one and is not itself the
    least of its component.  Two alternating steps shorten all paths to the least node; the number of
    rounds grows with the logarithm of the longest path.  Links are only ever grouped by minimum
    (summed before the shuffle) and joined, so a node with very many neighbours is no bottleneck.
    """
    tidy = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    state = materialize(tidy.distinct())
    mark = None
    while True:
        found = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(found) == mark or not found[0]:
            return state.select(F.col("u").alias("node"), F.col("v").alias("component"))
        mark = tuple(found)
        larger = _point_larger_at_least(state).where("u <> v").distinct()
        state = materialize(_point_smaller_at_least(larger).where("u <> v").distinct())
