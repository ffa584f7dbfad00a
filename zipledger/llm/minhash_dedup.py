"""Near-duplicate documents by bottom-k sketches of their word shingles.

A document's set consists of the hashes of its distinct shingles.  One hash
function serves for everything: the smallest values of a set are its sketch,
and sets that retain a value meet in that value's inverted list.

1. Equal sets become one.
2. Each set enters the lists of some values of its sketch, as few as a similar
   set cannot miss but by a chance of one in a million.  Values that very many
   sets retain, such as those of a license text, come last.
3. The sketches of a list's members estimate their similarity.  Those that may
   be similar enough form clusters.
4. Within each cluster the whole sets are compared exactly.

Letters A-Z are lower-cased, words are what ASCII white space separates.  A
text with fewer words than a shingle is one shingle; one without words has an
empty set, which is linked with nothing.  Rows without a ``doc_id`` are linked
like others but never name a component; one with only such rows has the id
null, and keeps them.  Repeated rows share a component.  Further columns are
ignored, an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipledger.llm.batches import map_rows, read_documents, text_rows
from zipledger.llm.repeats import packed_texts
from zipledger.llm.set_links import DEVIATIONS, in_parts, link_similar
from zipledger.operators.components import connected_components
from zipledger.sources.storage import cut_lineage

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 80
SKETCH_VALUES = 128
# Retained values are counted in so many buckets.
BUCKETS = 1 << 20
# Values of buckets with so many more uses than the average are indexed last.
CROWDED_USES = 5000
LEAST_CHANCE = 1e-9


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """The distinct shingles' hashes, ascending."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[at:] for at in range(size))))
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, shingles), "<u8", len(words) - size + 1))


def document_sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, copy, name, size, values``: a digest of each document's set, its size and its sketch."""

    def sketch(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text, copy in rows:
            hashes = shingle_hashes(text, shingle_words)
            name = xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None
            yield doc_id, copy, name, len(hashes), hashes[:SKETCH_VALUES].tobytes()

    texts = text_rows(docs).withColumn("copy", F.xxhash64("text"))
    return map_rows(texts, sketch, "doc_id long, copy long, name binary, size long, values binary")


@functools.lru_cache(maxsize=100_000)
def lists_needed(held: int, unshared: int, uncrowded: int) -> int:
    """How many values of a sketch to index so that a similar set has one of them.

    At most ``unshared`` of the ``held`` values are missing in the other set.
    One more than that always suffices.  The uncrowded ones come in random
    order, so mostly far fewer do.
    """
    chance = 1.0
    for taken in range(min(unshared, uncrowded)):
        chance *= min(1.0, (unshared - taken) / (uncrowded - taken))
        if chance <= LEAST_CHANCE:
            return taken + 1
    return min(held, unshared + 1)


def crowded_buckets(sets: DataFrame) -> np.ndarray:
    """For each bucket of values, whether very many sets retain one of them."""

    def buckets(rows: Iterable[tuple]) -> Iterator[tuple]:
        uses = np.zeros(BUCKETS, np.int64)
        for (values,) in rows:
            uses[np.frombuffer(values, "<u8") % BUCKETS] += 1
        for bucket in np.flatnonzero(uses).tolist():
            yield bucket, int(uses[bucket])

    uses = cut_lineage(
        map_rows(sets.select("values"), buckets, "bucket int, uses long").groupBy("bucket").agg(F.sum("uses").alias("uses"))
    )
    average = (uses.agg(F.sum("uses")).first()[0] or 0) / BUCKETS
    crowded = np.zeros(BUCKETS, bool)
    # Fewer than half of the buckets can have more than twice the average.
    crowded[[row["bucket"] for row in uses.where(F.col("uses") > CROWDED_USES + 2 * average).collect()]] = True
    return np.packbits(crowded)


def inverted_lists(sets: DataFrame, percent: int) -> DataFrame:
    """``value, node, held``: the values under which each set is found."""
    crowded = crowded_buckets(sets)
    share = percent / 100

    def enter(rows: Iterable[tuple]) -> Iterator[tuple]:
        is_crowded = np.unpackbits(crowded).astype(bool)
        for node, size, content in rows:
            values = np.frombuffer(content, "<u8")
            held = len(values)
            unshared = held * (100 - percent) // 100
            if size > share * SKETCH_VALUES:  # similar sets may be larger than their sketches
                unshared = min(held - 1, math.floor((1 - share) * held + DEVIATIONS * math.sqrt(share * (1 - share) * held)))
            last = is_crowded[values % BUCKETS]
            count = lists_needed(held, unshared, held - int(last.sum()))
            for value in np.concatenate([values[~last], values[last]])[:count].view(np.int64).tolist():
                yield value, node, held

    return map_rows(sets.select("node", "size", "values"), enter, "value long, node long, held long")


def candidate_clusters(sets: DataFrame, percent: int) -> DataFrame:
    """``node, component`` of the sets whose sketches are similar to another one's."""
    lists = in_parts(inverted_lists(sets, percent), "value")
    members = lists.join(sets.select("node", "size", "values"), "node")
    return linked_components(link_similar(members, "value", percent))


def linked_components(links: DataFrame) -> DataFrame:
    kept = cut_lineage(links)
    return connected_components(kept.select(F.explode(F.array("src", "dst")).alias("node")).distinct(), kept)


def whole_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """``node`` and all ``values`` of the wanted sets, from the text of one document that has each."""

    def compute(rows: Iterable[tuple]) -> Iterator[tuple]:
        decompressor = zstandard.ZstdDecompressor()
        for node, packed in rows:
            yield node, shingle_hashes(decompressor.decompress(packed), shingle_words).tobytes()

    texts = packed_texts(text_rows(docs).select("doc_id", F.xxhash64("text").alias("copy"), "text"))
    same = (texts["copy"] == wanted["copy"]) & texts["doc_id"].eqNullSafe(wanted["doc_id"])
    found = texts.join(wanted, same).select("node", "packed")
    return map_rows(found, compute, "node long, values binary").dropDuplicates(["node"])


def similar_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Documents are linked if ``100 * intersection >= percent * union`` of their
    sets.  ``component_id`` is the smallest ``doc_id`` that links lead to,
    itself included; the document of that id is the one to keep.
    """
    sketches = cut_lineage(document_sketches(docs, shingle_words))
    example = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "copy")).alias("example")
    distinct = sketches.where("size > 0").groupBy("name").agg(
        example, F.first("size").alias("size"), F.first("values").alias("values")
    )
    sets = cut_lineage(
        distinct.select("name", "example.doc_id", "example.copy", "size", "values", F.monotonically_increasing_id().alias("node"))
    )
    clusters = candidate_clusters(sets, percent)
    wanted = cut_lineage(sets.join(clusters, "node").select("node", "component", "size", "doc_id", "copy"))
    members = in_parts(wanted.select("component", "node", "size", F.col("size").alias("held")), "component")
    members = members.join(whole_sets(docs, wanted.select("node", "doc_id", "copy"), shingle_words), "node")
    components = linked_components(link_similar(members, "component", percent))

    joined = sets.select("name", "node", "doc_id").join(components, "node", "left")
    joined = joined.withColumn("set", F.coalesce("component", "node"))
    smallest = joined.groupBy("set").agg(F.min("doc_id").alias("component_id"))
    named = cut_lineage(joined.join(smallest, "set").select("name", "component_id", F.lit(True).alias("known")))
    found = sketches.select("doc_id", "size", "name").join(named, "name", "left")
    component = F.when(F.col("known"), F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select(
        "doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def minhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return similar_documents(read_documents(spark, folder))
