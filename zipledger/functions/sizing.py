"""Size-checked broadcast joins.

A lookup is broadcast only after a job has proven that it has at most
``max_rows`` rows: each candidate is read through ``limit(max_rows + 1)``,
so the check stops reading as soon as a bound is exceeded, and all
candidates of a job are checked together in one Spark job.  Beyond the bound
the lookup is left to Spark's planner, which shuffles both sides into a
sort-merge join and lets adaptive execution split skewed partitions.

Addresses and order accounts are not hinted at all: Spark
broadcasts them by itself only while its own size estimate stays under
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-plans
from the sizes it measures at run time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fixed dimensions (products, categories, territories) are far below this.
SMALL_DIMENSION_ROWS = 200_000


def bounded_frames(frames: dict[str, DataFrame], max_rows: int) -> dict[str, bool]:
    """For each named frame, whether it has at most ``max_rows`` rows (one job)."""
    probes = [
        df.select(F.lit(name).alias("frame")).limit(max_rows + 1) for name, df in frames.items()
    ]
    counted = reduce(DataFrame.unionByName, probes).groupBy("frame").count().collect()
    found = {row["frame"]: row["count"] for row in counted}
    return {name: found.get(name, 0) <= max_rows for name in frames}


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df
