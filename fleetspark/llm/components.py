"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for the nodes of ``links`` (``a``, ``b``).

    Links are rewired in turn to each node's smallest neighbour, first those to
    larger nodes and then those to smaller ones, until every node points at the
    smallest of its component.  The number of passes grows with the logarithm
    of the longest path.  Nodes that are the smallest of their component, and
    nodes without links to others, are left out.
    """
    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first())

    stars = scratch.save(links.filter("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    seen = state(stars)
    while seen[0]:
        both = stars.union(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        nearest = both.groupBy("high").agg(F.min("low").alias("least"))
        upward = both.join(nearest, "high").filter("low > high").select(
            F.col("low").alias("high"), F.least("high", "least").alias("low")).distinct()
        lowest = upward.groupBy("high").agg(F.min("low").alias("least"))
        following = scratch.save(upward.join(lowest, "high").select(
            F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("least").alias("low")).distinct())
        scratch.drop(stars)
        stars, before, seen = following, seen, state(following)
        if seen == before:
            break
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
