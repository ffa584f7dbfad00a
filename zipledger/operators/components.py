"""Connected components of a large, sparse graph with DataFrames.

Each round (1) lets every node take the smallest label among itself and its
neighbours, (2) passes that label on to the node its former label names, so
that whole parts merge at once, and (3) jumps every label to its own label's
label (pointer jumping).  So the number of rounds grows with the logarithm of
a component's size, also along chains.  Rounds stop when no label changes;
whether one did is the only value brought to the driver.  Labels are
checkpointed each round (reliable checkpoint in the session's checkpoint
folder) so lineage stays short and a lost executor costs one round, not the
whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipledger.sources.storage import cut_lineage


def group_edges(members: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """Edges linking each member of a group to the group's smallest node.

    A group of n members gives n - 1 edges (a star), never all pairs.
    """
    present = members.where(F.col(node).isNotNull() & F.col(group).isNotNull())
    hubs = present.groupBy(group).agg(F.min(node).alias("hub"))
    return (
        present.join(hubs, group)
        .where(F.col(node) != F.col("hub"))
        .select(F.col(node).alias("src"), F.col("hub").alias("dst"))
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst``
    (undirected).  Returns ``node, component``.
    """
    both_ways = cut_lineage(
        edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    )
    labels = cut_lineage(nodes.select("node").distinct().withColumn("component", F.col("node")))
    unknown = F.lit(None).cast(labels.schema["component"].dataType)
    for _ in range(max_rounds):
        from_neighbours = both_ways.join(
            labels.withColumnRenamed("node", "dst").withColumnRenamed("component", "offered"), "dst"
        ).groupBy(F.col("src").alias("node")).agg(F.min("offered").alias("offered"))
        smallest = F.least("component", "offered").alias("component")
        lowered = (
            labels.join(from_neighbours, "node", "left")
            .select(
                F.inline(
                    F.array(
                        F.struct("node", F.col("component").alias("before"), smallest),
                        F.struct(F.col("component").alias("node"), unknown.alias("before"), smallest),
                    )
                )
            )
            .groupBy("node")
            .agg(F.max("before").alias("before"), F.min("component").alias("component"))
        )
        jumped = lowered.join(
            lowered.select(F.col("node").alias("component"), F.col("component").alias("through")),
            "component",
            "left",
        ).select("node", "before", F.least("component", "through").alias("component"))
        updated = cut_lineage(jumped)
        labels = updated.select("node", "component")
        if updated.where("component != before").isEmpty():
            return labels
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
