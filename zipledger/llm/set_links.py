"""Comparing sets of hash values, or bottom-k sketches of them, in groups.

A sketch holds the ``k`` smallest values of a set.  The values of two
sketches up to the smaller of their largest values are a random sample of the
union of both sets, and the part of them that both sketches hold estimates the
sets' similarity: intersection over union.  A set of at most ``k`` values is
its own sketch, and two such sketches give the exact similarity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipledger.llm.batches import map_rows
from zipledger.llm.gray_index import join_sets
from zipledger.sources.storage import cut_lineage

# A task compares at most two parts of a group, each of so many sets and values.
MOST_SETS = 1500
MOST_VALUES = 2_000_000
# Columns of the membership matrix that are multiplied together.
COLUMNS_AT_ONCE = 4096
# Standard deviations by which an estimate may fall short of the similarity.
DEVIATIONS = 5
NO_LIMIT = np.uint64((1 << 64) - 1)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each pair of sets has in common, as a matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(values) for values in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    owner, column = owner[shared], (np.cumsum(uses > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    counts = np.zeros((len(sets), len(sets)), np.float32)
    columns = int((uses > 1).sum())
    for start in range(0, columns, COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS_AT_ONCE]))
        holds = np.zeros((len(sets), min(COLUMNS_AT_ONCE, columns - start)), np.float32)
        holds[owner[part], column[part] - start] = 1
        counts += holds @ holds.T
    return counts


def similar_pairs(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs that are, or by their sketches may be, similar enough.

    ``sets`` are ascending values; ``sizes`` tells how many the whole sets have.
    """
    shared = shared_counts(sets)
    held = np.array([len(values) for values in sets])
    whole = held == sizes
    limits = np.array([NO_LIMIT if all_held else values[-1] for values, all_held in zip(sets, whole)], np.uint64)
    if whole.all():
        below = np.broadcast_to(held[:, None].astype(np.float32), shared.shape)
    else:
        below = np.stack([np.searchsorted(values, limits, side="right") for values in sets]).astype(np.float32)
    union = below + below.T - shared
    share = percent / 100
    room = DEVIATIONS * np.sqrt(share * (1 - share) * union)
    room[np.ix_(whole, whole)] = 0
    return np.nonzero(np.triu(100 * shared >= percent * union - 100 * room, 1))


def in_parts(members: DataFrame, group: str) -> DataFrame:
    """The members of groups of two or more, with the ``part`` and ``partner`` they are compared in.

    Every two members of a group meet at least once.  A group of bounded size
    is one part; a larger one is split, and its parts meet pair by pair.  Of
    groups with the same members, one stands for all.
    ``members`` has ``node`` and ``held``, the number of values it brings.
    """
    needed = F.greatest(F.ceil(F.count("*") / MOST_SETS), F.ceil(F.sum("held") / MOST_VALUES))
    # Two independent hashes tell which groups have the same members.
    alike = [F.bit_xor(F.xxhash64("node")).alias("one"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("other")]
    totals = members.groupBy(group).agg(F.count("*").alias("members"), needed.alias("parts"), *alike)
    first = F.min(F.struct(group, "parts")).alias("first")
    distinct = totals.where("members > 1").groupBy("members", "one", "other").agg(first)
    # Written out, so that Spark can split the join at groups that hold many members.
    parts = cut_lineage(distinct.select("first.*"))
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda part: part != F.col("own"))
    return (
        members.join(parts, group)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.when(F.col("parts") == 1, F.array("own")).otherwise(others)))
        .withColumns({"part": F.least("own", "other"), "partner": F.greatest("own", "other")})
        .drop("own", "other", "parts")
    )


def link_similar(members: DataFrame, group: str, percent: int) -> DataFrame:
    """Links ``src, dst`` that join similar sets of each group, directly or in steps.

    ``members`` comes from :func:`in_parts` and has ``size`` and ``values``,
    ascending unsigned 64-bit integers.  A task passes on one link per set at
    most, never all pairs.
    """

    def link(rows: Iterable[tuple]) -> Iterator[tuple]:
        for _, together in groupby(rows, itemgetter(0, 1, 2)):
            *_, nodes, sizes, contents = zip(*together)
            sets = [np.frombuffer(content, "<u8") for content in contents]
            left, right = similar_pairs(sets, np.array(sizes), percent)
            parents = join_sets(np.arange(len(nodes)), left, right)
            for at in np.flatnonzero(parents != np.arange(len(nodes))).tolist():
                yield nodes[at], nodes[parents[at]]

    keys = [group, "part", "partner"]
    together = members.select(*keys, "node", "size", "values").repartition(*keys).sortWithinPartitions(*keys)
    return map_rows(together, link, "src long, dst long").distinct()
