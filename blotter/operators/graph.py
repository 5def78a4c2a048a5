"""Connected components of an undirected graph held as an edge DataFrame.

Min-label propagation with pointer jumping: every node starts with its own
id as label, then repeatedly takes the least label among itself and its
neighbours, and jumps to the label of its label. Labels only decrease and
are always ids of the same component, so at the fixed point every node of a
component holds the component's least id. Each round is a few joins and one
aggregate; its result is checkpointed into the cluster's checkpoint folder so
lineage stays one round long and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node on an edge; component is the least node id."""
    both = (
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
        .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
        .where(F.col("a") != F.col("b"))
        .distinct()
        .checkpoint()
    )
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")).checkpoint()
    while True:  # labels only decrease, so this ends
        offered = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("label").alias("offer"))
        lowered = labels.join(offered.withColumnRenamed("a", "node"), "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        parent = lowered.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = lowered.join(parent, "label", "left").select(
            "node", F.least("label", F.coalesce("grand", "label")).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        labels = jumped
        if changed.isEmpty():
            return labels.withColumnRenamed("label", "component")
