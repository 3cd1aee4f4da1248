"""Connected components of a graph by alternating star contraction.

Edges are rewired towards the smallest node they can see until every component
is a star around its smallest node. All work is joins and groupings of the edge
table, which never grows; each round is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medreg.llm.frames import cut


def _hook(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link neighbours of a node to the smallest node next to it: the larger
    neighbours if ``both_ways``, else the smaller ones and the node itself."""
    seen = edges.union(edges.select("low", "high")).toDF("node", "other") if both_ways else edges.toDF("node", "other")
    least = seen.groupBy("node").agg(F.min("other").alias("low"))
    if both_ways:
        linked = seen.join(least, "node").filter("other > node").select(
            F.col("other").alias("high"), F.least("low", "node").alias("low"))
    else:
        linked = (seen.join(least, "node").select(F.col("other").alias("high"), "low")
                  .union(least.select(F.col("node").alias("high"), "low")))
    return linked.filter("high > low").distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node that can reach a smaller one.
    ``edges``: two long columns, in any order of the ends; loops are ignored."""
    a, b = (F.col(c) for c in edges.columns)
    edges = cut(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                .filter("high > low").distinct())
    state = None
    while True:
        edges = cut(_hook(_hook(edges, True), False))
        # a sum of hashes tells whether the set of edges is still the same
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = now
