"""Connected components of a bipartite graph (groups linked through shared
members) by min-label propagation with pointer jumping.

Each round sends every group's label to its members (min per member), back to
the groups (min per group), then lets each group adopt the label of its label
(pointer jumping), which shortens long chains geometrically. Rounds repeat
until no label changes; the labels are checkpointed every round so the plan's
lineage stays short and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cut(df: DataFrame) -> DataFrame:
    """Materialise a frame and cut its lineage, in the session's shared
    checkpoint folder (``spark.checkpoint.dir``)."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("spark.checkpoint.dir is not set; clustering needs a shared folder")
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def group_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes``: column ``node``. ``edges``: columns ``node``, ``member``.
    Returns ``node`` and ``component``: the smallest node of its component, where
    two nodes are connected when they share a member."""
    edges = edges.select("node", "member").distinct()
    # only members of several groups link any
    links = edges.groupBy("member").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("member")
    edges = cut(edges.join(links, "member", "left_semi").select("node", "member"))
    labels = cut(nodes.select("node").distinct().withColumn("label", F.col("node")))
    while True:
        # adaptive execution splits the join of a group that holds a large share of all members
        member_label = (edges.join(labels, "node")
                        .groupBy("member").agg(F.min("label").alias("label")))
        pulled = (edges.join(member_label, "member")
                  .groupBy("node").agg(F.min("label").alias("pulled")))
        merged = (labels.join(pulled, "node", "left")
                  .select("node", F.col("label").alias("old"),
                          F.least("label", F.coalesce("pulled", "label")).alias("label")))
        # pointer jumping: adopt the label of the label
        hop = merged.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        jumped = (merged.join(hop, "label", "left")
                  .select("node", "old",
                          F.least("label", F.coalesce("hop", "label")).alias("label")))
        step = cut(jumped.withColumn("changed", F.col("label") != F.col("old")))
        labels = step.select("node", "label")
        if step.filter("changed").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
