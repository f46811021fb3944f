"""Connected components of a graph that is only ever held as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.operators.materialize import materialize


def _towards_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the least node of each neighbourhood.

    ``larger``: the neighbours above each node, seen from all its neighbours;
    else the node and its neighbours below, seen from those below only.
    """
    near = edges.select("a", "b")
    if larger:
        near = near.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = near.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    # Stored before the join, so that the neighbours of one node can be split over tasks there.
    least = materialize(near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")))
    joined = near.join(least, "a")
    if larger:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select("b", "least").union(least.select("a", "least")).toDF("a", "b")
    return moved.filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node in ``links`` of columns a and b.

    Alternates two steps that pull every node towards the least one it can
    see, until all point at it.  The number of rounds grows with the logarithm
    of the graph's size, and no step gathers a component in one place.
    """
    edges = materialize(links.select("a", "b").filter("a != b").distinct())
    before = None
    while True:
        edges = materialize(_towards_least(materialize(_towards_least(edges, True)), False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
