"""Removing passages of words that the corpus repeats, found by hashing windows.

Every window of 35 words is marked by the smallest hash of the strings of 9
words in it, and whole stretches of windows with one mark are compared first.
Only where those leave it open are strings compared at 9, 18 and then 35
words, each length only where the shorter one occurs again.  :mod:`repeats`
has the steps.

Words are what ASCII white space separates, compared unchanged.  A null text
has none.  Texts shorter than a passage are kept whole.  Further columns are
ignored; repeated rows are copies of each other; an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipledger.llm.batches import read_documents
from zipledger.llm.repeats import remove_repeats, removed_tokens
from zipledger.llm.span_hashes import word_tokens

PASSAGE_WORDS = 35
FIRST_WORDS = 9


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``document, n_tokens`` (words), ``removed`` spans and the ``kept`` words of every document."""
    doubled = [FIRST_WORDS]
    while 2 * doubled[-1] < PASSAGE_WORDS:
        doubled.append(2 * doubled[-1])
    return remove_repeats(docs, word_tokens, b" ", PASSAGE_WORDS, doubled[0], doubled[1:])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses to repeated passages of 35 words, with a digest of the rest."""
    return remove_repeated_passages(read_documents(spark, folder)).select(
        F.col("document.doc_id").cast("long").alias("doc_id"),
        F.col("n_tokens").alias("n_words"),
        removed_tokens().alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
