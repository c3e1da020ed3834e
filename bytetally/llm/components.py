"""Connected components of a large edge list by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytetally.llm.staging import Workspace


def _to_lowest_neighbour(edges: DataFrame, large: bool) -> DataFrame:
    """Link nodes to the lowest id around each node.

    ``large`` moves the higher neighbours of a node, otherwise the node itself
    and its lower neighbours move. Both keep the components as they are.
    """
    if large:
        edges = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    lowest = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    around = edges.join(lowest, "high").withColumn("lowest", F.least("high", "lowest"))
    if large:
        moved = around.where("low > high").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    else:
        moved = around.where("low > lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
        moved = moved.unionByName(lowest.select("high", F.col("lowest").alias("low")))
    return moved.where("high > low").distinct()


def components(edges: DataFrame, work: Workspace) -> DataFrame:
    """``(node, root)`` for every node of ``edges(high, low)``, high > low.

    ``root`` is the lowest id that a node can reach; the roots themselves have
    no row. Each round is written, so a lost executor costs one round at most.
    """
    mark = None
    while True:
        edges = work.keep(_to_lowest_neighbour(_to_lowest_neighbour(edges, True), False), "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if now == mark:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        mark = now
