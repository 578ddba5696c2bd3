"""Connected components of a graph kept as a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.session import written


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or the others and itself) to its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = both.filter("b < a")
    # Written first: Spark splits a join at a node with very many neighbours only if no aggregation is left to do in it.
    least = written(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")).withColumnRenamed("a", "node"), "least")
    near = both if larger else both.unionByName(edges.select("a", F.col("a").alias("b")).filter("a is not null"))
    joined = near.join(least, F.col("a") == F.col("node"))
    if larger:
        joined = joined.filter("b > a")
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with an edge to another.

    ``edges`` has two columns ``a`` and ``b`` of one type, numbers or text; direction, repeats and self-links do
    not matter. Alternating star contraction keeps at most as many edges as it was given and
    ends after a number of steps that grows with the logarithm of the graph's size. Every step
    is written to shared storage, so a lost executor costs one step, not the chain before it.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .filter("a <> b").distinct(), "edges")
    mark = None
    while True:
        edges = written(_stars(_stars(edges, True), False), "edges")
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        mark = seen
