"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most ``max_bits`` of 64 bits are equal in
at least one of ``max_bits + 1`` blocks of bits.  So each distinct
fingerprint is dealt once per block, by the block's value, and every task
searches what it was dealt with a :mod:`gray_index`.  A task passes on one
link per fingerprint and set, never all pairs.  Values that very many
fingerprints share are dealt over a grid of tasks, of which each compares two
parts of them; no pair is lost.

Letters A-Z are lower-cased, words are what ASCII white space separates.  A
null or empty text has the fingerprint zero, which links like any other.
Repeated rows share a component.  Rows without a ``doc_id`` are kept; they
never name a component, and one with only such rows has the id null.  Further
columns are ignored, an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipledger.llm.batches import map_rows, read_documents, text_rows
from zipledger.llm.gray_index import GrayIndex, gray_rank, join_sets
from zipledger.operators.components import connected_components
from zipledger.sources.storage import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
SHINGLES_AT_ONCE = 100_000
# Fingerprints with one block value that a single task compares.
MOST_TOGETHER = 200_000
# Fingerprints that a task gathers before it searches the groups complete so far.
ROWS_AT_ONCE = 200_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Each bit is 1 if it is set in over half of the shingles' XXH64 values."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[at:] for at in range(size))))
    total = len(words) - size + 1
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        count = min(SHINGLES_AT_ONCE, total - start)
        hashes = np.fromiter((digest(next(shingles), HASH_SEED) for _ in range(count)), "<u8", count)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * set_bits > total, bitorder="little").view("<u8")[0])


def document_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``simhash``, the 64 bits as a signed integer."""

    def compute(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            value = fingerprint(text, shingle_words)
            yield doc_id, value - (value >> 63 << 64)

    return map_rows(text_rows(docs), compute, "doc_id long, simhash long")


def starts_group(keys: list[np.ndarray]) -> np.ndarray:
    """Whether each row differs from the one before it in any key."""
    return np.append(True, np.logical_or.reduce([key[1:] != key[:-1] for key in keys]))


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[list[np.ndarray]]:
    """The columns of sorted batches in parts of about ``rows``, cut only where a key after the first column changes."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        columns = [column.to_numpy() for column in pa.Table.from_batches(held).columns]
        last = int(np.flatnonzero(starts_group(columns[1:]))[-1])
        if last:
            yield [column[:last] for column in columns]
        held = [pa.RecordBatch.from_arrays([pa.array(column[last:]) for column in columns], schema=batch.schema)]
        count = 0
    columns = [column.to_numpy() for column in pa.Table.from_batches(held).columns] if held else []
    if columns and len(columns[0]):
        yield columns


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, most_together: int = MOST_TOGETHER) -> DataFrame:
    """Links ``src, dst`` that join all distinct ``simhash`` values within ``max_bits``, directly or in steps."""
    blocks = max_bits + 1
    bounds = [64 * block // blocks for block in range(blocks + 1)]
    values = F.array(
        *(
            F.shiftrightunsigned("simhash", low).bitwiseAND(F.lit((1 << high - low) - 1))
            for low, high in zip(bounds, bounds[1:])
        )
    )
    dealt = prints.select("simhash", F.posexplode(values).alias("block", "value"))
    parts = dealt.groupBy("block", "value").agg(F.ceil(F.count("*") / most_together).alias("parts"))
    crowded = parts.where("parts > 1")
    own_part = F.pmod(F.xxhash64("simhash"), F.col("parts"))
    paired = (
        dealt.join(crowded, ["block", "value"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("own", own_part)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select(
            "simhash",
            "block",
            "value",
            F.least("own", "other").alias("part"),
            F.greatest("own", "other").alias("partner"),
        )
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for simhash, *keys in whole_groups(batches):
            simhash = simhash.view(np.uint64)
            order = np.lexsort([gray_rank(simhash), *keys[::-1]])
            simhash, keys = simhash[order], [key[order] for key in keys]
            parents = np.arange(len(simhash))
            for left, right in GrayIndex(simhash, np.cumsum(starts_group(keys))).close_pairs(max_bits):
                parents = join_sets(parents, left, right)
            linked = np.flatnonzero(parents != np.arange(len(parents)))
            ends = simhash.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[linked]), pa.array(ends[parents[linked]])], ["src", "dst"])

    group = ["block", "value", "part", "partner"]
    keyed = paired.repartition(*group).sortWithinPartitions(*group)
    return keyed.mapInArrow(link, "src long, dst long").distinct()


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id``, ``simhash`` and ``component_id``: the smallest ``doc_id`` it is linked to, itself included."""
    prints = cut_lineage(document_fingerprints(docs, shingle_words))
    distinct = prints.groupBy("simhash").agg(F.min("doc_id").alias("first"))
    links = cut_lineage(close_fingerprints(distinct.select("simhash"), max_bits))
    linked = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    components = connected_components(linked, links).withColumnRenamed("node", "simhash")
    sets = distinct.join(components, "simhash", "left").withColumn("set", F.coalesce("component", "simhash"))
    smallest = sets.groupBy("set").agg(F.min("first").alias("component_id"))
    named = sets.join(smallest, "set").select("simhash", "component_id")
    return prints.join(named, "simhash").select("doc_id", "simhash", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents, in their own columns, with one of each near-duplicate component.

    The one with the smallest ``doc_id`` stays, one without an id only if no
    other has one.  A row is known by its id and a hash of its text, so
    different texts that share an id are different documents.
    """
    key = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    rows = docs.select(F.struct("*").alias("document"), "doc_id", "text", key.alias("key"))
    components = near_duplicate_components(rows.select(F.col("key").alias("doc_id"), "text"), shingle_words, max_bits)
    members = components.select(F.col("doc_id").alias("key"), "component_id").distinct()
    named = rows.select("doc_id", "key").distinct().join(members, "key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first")
    staying = named.groupBy("component_id").agg(first).select("first.key")
    kept = rows.select("document", "key").join(staying, "key", "left_semi")
    return kept.dropDuplicates(["key"]).select("document.*")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicate_components(read_documents(spark, folder))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )
