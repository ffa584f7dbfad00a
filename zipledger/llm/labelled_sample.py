"""A bounded, repeatable sample of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most labelled documents that any model here is fitted on.
SAMPLE_ROWS = 20_000
FOLDS = 5


def held_out(doc_id: Column | str) -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    digits = F.coalesce(column.cast("string"), F.lit("")).cast("binary")
    return F.crc32(digits) % FOLDS == 0


def lowest_hashes(table: DataFrame, keys: list[str], rows: int, total: int) -> DataFrame:
    """The ``rows`` of a table of ``total`` rows whose keys have the smallest hashes.

    Rows that are almost surely not among them are left out first, so that
    tasks sort and pass on little more than ``rows`` together.
    """
    hashed = F.xxhash64(*keys)
    share = (1.2 * rows + 1000) / max(total, 1)
    near = table if share >= 1 else table.where(hashed < int(share * 2**64) - 2**63)
    return near.orderBy(hashed, *keys).limit(rows)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id, text, label`` of at most ``rows`` labelled documents outside the held-out fifth.

    Which ones is decided by a hash of the id.  Rows without an id or label
    are left out, as are documents labelled both ways.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out("doc_id"))
    agreed = known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("highest")
    )
    usable = agreed.where("label = highest").select("doc_id", "label")
    chosen = lowest_hashes(usable, ["doc_id"], rows, usable.count())
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")
