"""Hard negatives: rows of another label that score nearly as high as a positive.

Vectors become integers, and a row's score is its exact inner product with the
anchor (:mod:`residue_products`).  Anchors and rows are dealt into blocks, and
each pair of blocks meets in one task.  A first pass finds the positives of
every anchor, a second one the negatives whose score lies in the window below
each positive's.  A task passes on the best few of each, and these are merged.

Rows without a label, an id or a vector, or with a null or non-finite
component, take no part.  Anchors meet only vectors of their own length.
Repeated ids are separate rows, never their own id's positives or negatives,
and one anchor, the one with the smallest label.  Equal scores rank by the
smaller id.  Further columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipledger.llm.batches import map_rows
from zipledger.llm.residue_products import ResidueMatrix, moduli_for
from zipledger.sources.storage import cut_lineage

POSITIVES = 5
NEGATIVES = 10
# A negative scores between 30 and 90 percent of the positive.
LOWEST_PERCENT, HIGHEST_PERCENT = 30, 90
STEPS_PER_UNIT = 256
# Numbers in a block of vectors; it has fewer rows the longer the vectors are.
BLOCK_NUMBERS = 3_200_000
TILE_ROWS = 8192
TILE_ANCHORS = 256


def integer_vectors(table: DataFrame, steps_per_unit: int = STEPS_PER_UNIT) -> DataFrame:
    """``id, label, vector, size`` of the rows of ``vec_id, embedding, label`` that take part.

    Components are rounded down to whole steps.
    """
    values = F.col("embedding").cast("array<double>")

    def unusable(value: Column) -> Column:
        return value.isNull() | F.isnan(value) | (F.abs(value) == float("inf"))

    usable = table.where(
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & (F.size("embedding") > 0)
        & ~F.coalesce(F.exists(values, unusable), F.lit(True))
    )
    return usable.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("long").alias("label"),
        F.transform(values, lambda value: F.floor(value * steps_per_unit)).alias("vector"),
        F.size("embedding").alias("size"),
    )


class Blocks:
    """Rows and anchors dealt into blocks that meet pair by pair."""

    def __init__(self, rows: DataFrame, anchors: DataFrame):
        square = F.aggregate("vector", F.lit(0.0), lambda total, value: total + value.cast("double") * value)
        counts = rows.agg(F.count("*"), F.max("size"), F.max(square)).first()
        # No inner product exceeds the largest square; one more for rounding.
        self.moduli = moduli_for(math.ceil((counts[2] or 0) * (1 + 1e-9)) + 1)
        per_block = max(1, BLOCK_NUMBERS // (counts[1] or 1))
        self.row_blocks = max(1, math.ceil(counts[0] / per_block))
        self.anchor_blocks = max(1, math.ceil(anchors.count() / per_block))
        self.rows = self.dealt(rows, "row_block", self.row_blocks, "anchor_block", self.anchor_blocks)

    @staticmethod
    def dealt(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        everywhere = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        return table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int")).withColumn(other, everywhere)

    def search(self, anchors: DataFrame, choose: Callable, schema: str) -> DataFrame:
        """Rows that ``choose`` yields for each anchor and tile of scores, from all blocks.

        ``choose`` gets one anchor as a named tuple, the scores, ids and
        labels of the tile's rows, and yields tuples of ``schema``.
        """
        moduli = self.moduli
        columns = [field.split()[0] for field in schema.split(", ")]
        keys = ["anchor_block", "row_block", "size"]
        asked = self.dealt(anchors, "anchor_block", self.anchor_blocks, "row_block", self.row_blocks)

        def meet(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
            found: list[tuple] = []
            if len(asked) and len(block):
                rows = ResidueMatrix(np.stack(block["vector"].to_list()), moduli)
                ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
                for start in range(0, len(asked), TILE_ANCHORS):
                    tile = asked.iloc[start : start + TILE_ANCHORS]
                    anchors = ResidueMatrix(np.stack(tile["vector"].to_list()), moduli)
                    for first in range(0, len(ids), TILE_ROWS):
                        stop = min(first + TILE_ROWS, len(ids))
                        scores = anchors.times(rows, first, stop)
                        for anchor, own in zip(tile.itertuples(), scores):
                            found.extend(choose(anchor, own, ids[first:stop], labels[first:stop]))
            return pd.DataFrame(found, columns=columns).astype("int64")

        return asked.groupBy(*keys).cogroup(self.rows.groupBy(*keys)).applyInPandas(meet, schema)


def best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, count: int) -> Iterator[tuple[int, int]]:
    """``id, score`` of the highest scores among the allowed rows, ties by smaller id."""
    places = np.flatnonzero(allowed)
    if len(places) > count:
        own = scores[places]
        places = places[own >= np.partition(own, -count)[-count]]
    order = places[np.lexsort([ids[places], -scores[places]])][:count]
    yield from zip(ids[order].tolist(), scores[order].tolist())


def merged(found: DataFrame, keys: list[str], count: int, schema: str) -> DataFrame:
    """The first ``count`` of each key's ``id, score`` from all blocks, with their rank."""

    def merge(rows: Iterable[tuple]) -> Iterator[tuple]:
        for key, own in groupby(rows, itemgetter(*range(len(keys)))):
            for rank, row in zip(range(1, count + 1), own):
                yield *(key if isinstance(key, tuple) else (key,)), rank, *row[len(keys) :]

    together = found.select(*keys, "id", "score").repartition(*keys)
    return map_rows(together.sortWithinPartitions(*keys, F.desc("score"), "id"), merge, schema)


def hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest_percent: int = LOWEST_PERCENT,
    highest_percent: int = HIGHEST_PERCENT,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` and ``anchors`` come from :func:`integer_vectors`.  The positives
    are an anchor's best rows of its own label.  Each gets the best rows of
    other labels whose score lies within the two percentages of its own.
    """
    anchors = anchors.groupBy("id").agg(F.min_by(F.struct("label", "vector", "size"), F.struct("label", "size", "vector")).alias("row"))
    anchors = cut_lineage(anchors.select("id", "row.*"))
    blocks = Blocks(rows, anchors)

    def same_label(anchor, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
        for found, score in best(scores, ids, (labels == anchor.label) & (ids != anchor.id), positives):
            yield anchor.id, found, score

    def in_window(anchor, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
        other = (labels != anchor.label) & (ids != anchor.id)
        for score in dict.fromkeys(anchor.positive_scores.tolist()):
            near = other & (100 * scores >= lowest_percent * score) & (100 * scores <= highest_percent * score)
            for found, found_score in best(scores, ids, near, negatives):
                yield anchor.id, score, found, found_score

    partial = blocks.search(anchors, same_label, "anchor_id long, id long, score long")
    chosen = cut_lineage(
        merged(partial, ["anchor_id"], positives, "anchor_id long, place int, positive_id long, positive_score long")
    )
    windows = chosen.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("positive_scores"))
    asked = anchors.join(windows, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    partial = blocks.search(asked, in_window, "anchor_id long, positive_score long, id long, score long")
    ranked = merged(
        partial,
        ["anchor_id", "positive_score"],
        negatives,
        "anchor_id long, positive_score long, rank int, negative_id long, negative_score long",
    )
    return chosen.join(ranked, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
