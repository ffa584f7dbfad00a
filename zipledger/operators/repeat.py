"""Expand counted rows back into copies without overloading one task.

A row counted ``n`` times becomes ``n`` output rows.  Exploding a large
``n`` in place would leave one task producing all of them, so rows are
first cut into chunks of at most ``chunk`` copies, the chunks are spread
over tasks by a hash shuffle, and each task expands only its chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 100_000


def repeat_rows(df: DataFrame, count: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Each row of ``df`` repeated ``count`` times (rows with count <= 0 vanish)."""
    columns = [c for c in df.columns if c != count]
    positive = df.where(F.col(count) > 0)
    pieces = positive.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(count) - 1) / F.lit(chunk)).cast("long")))
    )
    spread = pieces.repartition(F.xxhash64(*[F.col(c) for c in columns], F.col("_chunk")))
    size = F.least(F.lit(chunk).cast("long"), F.col(count) - F.col("_chunk") * F.lit(chunk))
    return spread.select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("_copy")).drop(
        "_copy"
    )
