"""Nearest neighbours by a block matrix join of quantised vectors.

Vectors and queries are dealt into blocks, and each pair of blocks meets in
one task.  There, tiles of 8-bit products give every distance with a bound on
its quantisation error.  Pairs whose lower bound exceeds a query's k-th
smallest upper bound cannot be among its k nearest.  The others are computed
again from the original vectors in double precision, and heaps keep the
nearest, first of a task and then of all.  So the result is exact.

Vectors take no part when null, empty, all zero, or with a null or non-finite
component, nor do rows without an id.  Queries meet only vectors of their own
length.  Repeated ids are separate candidates, never their own id's
neighbours, and one query.  Further columns are ignored.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from zipledger.llm.batches import map_rows

NEAREST = 10
QUERY_EVERY = 100
# Components in one block: 50,000 vectors of 64 numbers.
BLOCK_VALUES = 3_200_000
TILE_ROWS = 4096
TILE_QUERIES = 512
# Products of 8-bit values up to this length add up exactly in single precision.
EXACT_LENGTH = (1 << 24) // 127**2
# Relative room for the rounding of the bounds themselves.
ROUNDING = 1e-5


def usable_vectors(table: DataFrame, vector_id: str, vector: str) -> DataFrame:
    """``id, vector, size`` of the rows that take part; single precision stays as it is."""
    stored = table.schema[vector].dataType.elementType
    values = F.col(vector) if isinstance(stored, FloatType) else F.col(vector).cast("array<double>")

    def unusable(value: Column) -> Column:
        return value.isNull() | F.isnan(value) | (F.abs(value) == float("inf"))

    rows = table.select(F.col(vector_id).cast("long").alias("id"), values.alias("vector"), F.size(values).alias("size"))
    return rows.where(
        F.col("id").isNotNull()
        & (F.col("size") > 0)
        & ~F.coalesce(F.exists("vector", unusable), F.lit(True))
        & F.exists("vector", lambda value: value != 0)
    )


class Quantised:
    """Rows as 8-bit integers with a scale each, and the length of what that loses."""

    def __init__(self, rows: np.ndarray):
        self.scales = np.abs(rows).max(axis=1) / 127
        steps = np.rint(rows / self.scales[:, None])
        self.lost = np.linalg.norm(rows - steps * self.scales[:, None], axis=1)
        self.squares = (steps**2).sum(axis=1) * self.scales**2
        self.steps = steps.astype(np.int8)

    def tile(self, start: int, count: int) -> tuple[np.ndarray, ...]:
        part = slice(start, start + count)
        kind = np.float32 if self.steps.shape[1] <= EXACT_LENGTH else np.float64
        return self.steps[part].astype(kind), self.scales[part], self.lost[part], self.squares[part]


def distance_bounds(queries: tuple[np.ndarray, ...], rows: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all distances between two tiles."""
    (a, a_scale, a_lost, a_square), (b, b_scale, b_lost, b_square) = queries, rows
    products = (a @ b.T) * np.outer(a_scale, b_scale)
    sums = a_square[:, None] + b_square[None, :]
    # Rounding of the sums matters most where large squares cancel out.
    room = ROUNDING * np.sqrt(sums) + a_lost[:, None] + b_lost[None, :]
    middle = np.sqrt(np.maximum(sums - 2 * products, 0))
    return middle - room, middle + room


def nearest_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, nearest: int
) -> Iterator[tuple[int, int, float]]:
    """``query, id, distance`` of each query's nearest rows in one pair of blocks."""
    coded_queries, coded_rows = Quantised(queries), Quantised(rows)
    for first in range(0, len(queries), TILE_QUERIES):
        tile = coded_queries.tile(first, TILE_QUERIES)
        heaps: list[list[tuple[float, int]]] = [[] for _ in range(len(tile[0]))]
        limits = np.full(len(heaps), np.inf)
        for start in range(0, len(rows), TILE_ROWS):
            low, high = distance_bounds(tile, coded_rows.tile(start, TILE_ROWS))
            own = query_ids[first : first + len(heaps), None] == ids[None, start : start + TILE_ROWS]
            low[own] = high[own] = np.inf
            if high.shape[1] >= nearest:
                limits = np.minimum(limits, np.partition(high, nearest - 1, axis=1)[:, nearest - 1])
            for at in np.flatnonzero((low <= limits[:, None]).any(axis=1)).tolist():
                close = start + np.flatnonzero((low[at] <= limits[at]) & ~own[at])
                distances = np.sqrt(((rows[close] - queries[first + at]) ** 2).sum(axis=1))
                heaps[at] = heapq.nsmallest(nearest, [*heaps[at], *zip(distances.tolist(), ids[close].tolist())])
                if len(heaps[at]) == nearest:
                    limits[at] = min(limits[at], heaps[at][-1][0])
        for query, heap in zip(query_ids[first:].tolist(), heaps):
            yield from ((query, found, distance) for distance, found in heap)


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest vectors of each query, by Euclidean distance.

    Both tables have the columns of :func:`usable_vectors`.  Equal distances
    rank by the smaller id.  A block holds about ``block_values`` components,
    so longer vectors make blocks of fewer rows.
    """
    queries = queries.dropDuplicates(["id"])

    def blocks_of(table: DataFrame) -> int:
        return max(1, math.ceil((table.agg(F.sum("size")).first()[0] or 0) / block_values))

    row_blocks, query_blocks = blocks_of(vectors), blocks_of(queries)

    def everywhere(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def dealt(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    left = queries.withColumn("query_block", dealt(query_blocks)).withColumn("row_block", everywhere(row_blocks))
    right = vectors.withColumn("row_block", dealt(row_blocks)).withColumn("query_block", everywhere(query_blocks))
    keys = ["query_block", "row_block", "size"]

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found: Iterable[tuple] = ()
        if len(asked) and len(block):
            found = nearest_in_block(
                asked["id"].to_numpy(),
                np.stack(asked["vector"].to_list()).astype(float),
                block["id"].to_numpy(),
                np.stack(block["vector"].to_list()).astype(float),
                nearest,
            )
        return pd.DataFrame(list(found), columns=["query_id", "vec_id", "score"]).astype(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"}
        )

    partial = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double"
    )

    def merge(rows: Iterable[tuple]) -> Iterator[tuple]:
        for query, found in groupby(rows, itemgetter(0)):
            best = heapq.nsmallest(nearest, ((score, vec_id) for _, vec_id, score in found))
            yield from ((query, rank, vec_id, score) for rank, (score, vec_id) in enumerate(best, 1))

    together = partial.repartition("query_id").sortWithinPartitions("query_id")
    return map_rows(together, merge, "query_id long, rank int, vec_id long, score double")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one."""
    vectors = usable_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where(F.col("id") % QUERY_EVERY == 0))
