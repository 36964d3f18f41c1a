"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachwise.session import materialize


def _star(neighbours: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest one: the larger ones, or all smaller ones."""
    lowest = neighbours.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("low", "node"))
    linked = neighbours.join(lowest, "node")
    if larger:
        moved = linked.where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
    else:
        moved = linked.select(F.col("other").alias("node"), F.col("low").alias("other")).union(lowest.select("node", "low"))
    return moved.where("node > other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has a link.

    ``links`` holds pairs (node, other) of longs in any direction; loops are ignored. Each round
    links a node's neighbours to the smallest of them, first the larger and then the smaller
    ones, until nothing changes: a number of rounds that grows with the logarithm of the
    graph. A node with very many links is only ever aggregated, not gathered.
    """
    ordered = links.where("node != other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    edges, state = materialize(ordered.distinct()), None
    while True:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _star(both, larger=True)
        edges = materialize(_star(large, larger=False))
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
    component = edges.select("node", F.col("other").alias("component"))
    return component.union(edges.select("other", "other").distinct())
