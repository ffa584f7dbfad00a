"""Position of each row within its group, without gathering a large group in one task.

Groups are dealt out whole, each is sorted and numbered by one task, and a
join by the group can follow without another shuffle.  That would fail when
one group holds a large share of all rows, so the groups are counted first.

Rows of large groups are range partitioned by (group, order), so that a group
spans many partitions; each partition numbers its rows per group, and a
group's offset in a partition is the number of its rows in earlier partitions
(a small window over at most one row per partition).  Range bounds come from
sampling, so the partitioned rows are checkpointed with their partition id
once and both branches read that copy; the ids cannot disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipledger.functions.sizing import SMALL_DIMENSION_ROWS, bounded_frames, broadcast_if
from zipledger.sources.storage import cut_lineage

# More rows than that are not sorted by one task.
LARGE_GROUP = 100_000


def position_within(
    df: DataFrame, group: str, order: str, name: str = "position", large_group: int = LARGE_GROUP
) -> DataFrame:
    """Add ``name``: 1-based position of the row in its ``group`` by ``order``.

    ``order`` must be unique within a group for positions to be unique; a
    null group is a group of its own.
    """
    counts = df.groupBy(F.col(group).alias("_large")).agg(F.count(F.lit(1)).alias("_rows"))
    large = cut_lineage(counts.where(F.col("_rows") > large_group).select("_large"))
    position = F.row_number().over(Window.partitionBy(group).orderBy(order))
    if large.isEmpty():
        return df.withColumn(name, position)
    large = broadcast_if(large, bounded_frames({"large": large}, SMALL_DIMENSION_ROWS)["large"])
    in_large = F.col(group).eqNullSafe(F.col("_large"))
    others = df.join(large, in_large, "left_anti").withColumn(name, position)
    return others.unionByName(_position_across_tasks(df.join(large, in_large, "left_semi"), group, order, name))


def _position_across_tasks(df: DataFrame, group: str, order: str, name: str) -> DataFrame:
    ranged = cut_lineage(df.repartitionByRange(group, order).withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", group).orderBy(order))
    )
    counts = ranged.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_part").alias("_o_part"),
        F.col(group).alias("_o_group"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
    )
    matched = local.join(
        offsets,
        (F.col("_part") == F.col("_o_part")) & F.col(group).eqNullSafe(F.col("_o_group")),
    )
    return matched.withColumn(name, (F.col("_local") + F.col("_offset")).cast("int")).drop(
        "_part", "_local", "_offset", "_o_part", "_o_group"
    )
