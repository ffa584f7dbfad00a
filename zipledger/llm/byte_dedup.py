"""Removing byte strings that the corpus repeats, found by hashing windows.

Every window of 200 bytes is marked by the smallest hash of the shorter
strings in it, so equal windows have equal marks.  Only where marks agree are
hashes of longer stretches compared, and where those leave it open, hashes of
the windows themselves.  No suffix array is built: only strings of one length
matter here, and their order does not.  :mod:`repeats` has the steps.

A null text counts as empty.  Texts shorter than a window are kept whole.
Further columns are ignored; repeated rows are copies of each other, so they
lose every byte a window covers; an empty table gives an empty result.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from zipledger.llm.batches import read_documents
from zipledger.llm.repeats import remove_repeats, removed_tokens
from zipledger.llm.span_hashes import byte_tokens

WINDOW_BYTES = 200
MARK_BYTES = 64


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``document, n_tokens`` (bytes), ``removed`` spans and the ``kept`` bytes of every document."""
    return remove_repeats(docs, byte_tokens, b"", WINDOW_BYTES, MARK_BYTES)


@F.pandas_udf(StringType())
def whole_characters(contents: pd.Series) -> pd.Series:
    """UTF-8 text without the characters of which a byte is missing."""
    return contents.map(lambda content: bytes(content).decode(errors="ignore"))


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """The documents in their own columns, ``text`` reduced to what no other place repeats."""
    kept = remove_repeated_bytes(docs).select("document.*", whole_characters("kept").alias("text"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses to repeated strings of 200 bytes, with a digest of the rest."""
    return remove_repeated_bytes(read_documents(spark, folder)).select(
        F.col("document.doc_id").cast("long").alias("doc_id"),
        F.col("n_tokens").alias("n_bytes"),
        removed_tokens().alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
