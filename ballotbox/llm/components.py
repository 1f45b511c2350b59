"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotbox.llm.common import written


def both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or its other) neighbours to the smallest node around it.

    ``edges`` has a > b. The smallest neighbour is a partial aggregate and comes
    back by a join that Spark can split, so a node with very many links is no burden
    to one task.
    """
    near = both_ways(edges) if larger else edges
    least = written(near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")), "least-neighbours")
    joined = near.join(least, "a")
    moved = joined.where("b > a" if larger else "b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not larger:
        moved = moved.unionByName(least.select("a", F.col("root").alias("b")))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``a``, ``root`` for every linked node: the smallest node it can reach. A root has no row of its own.

    ``edges`` has columns a and b of one integer type; loops, repeats and either
    direction are fine. Each round halves the depth of the trees, so the number
    of rounds grows with the logarithm of the longest chain.
    """
    now = written(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    mark = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark or not seen[0]:
            return now.select("a", F.col("b").alias("root"))
        mark = seen
        now = written(star(star(now, larger=True), larger=False), "links")
