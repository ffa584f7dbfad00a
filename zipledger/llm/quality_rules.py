"""Filtering documents by counts of their text and learned threshold rules.

Two fixed rules reject texts of under 20 words and texts of which more than
30 % lies in repeated windows of 8 words.  The others are learned from
labelled documents (:mod:`decision_list`) and applied as one conditional
expression over shares of the same counts.

A null text counts as empty and fails the fixed rules.  Further columns are
ignored, repeated rows are each judged, an empty table gives an empty result.
Without usable labels only the fixed rules hold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from zipledger.llm.batches import read_documents
from zipledger.llm.decision_list import Rule, accepted, learn_rules
from zipledger.llm.labelled_sample import SAMPLE_ROWS, labelled_sample
from zipledger.llm.text_statistics import (
    CAPITALS,
    CONTINUATION,
    SYMBOLS,
    WHITE,
    occurrences,
    repeated_lines,
    repeated_window_words,
)

FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FURTHER_COUNTS = ("n_distinct_words", "n_capitals", "n_exclamations", "n_bars")
COUNTS = BASE_COUNTS + FURTHER_COUNTS


def text_counts(text: bytes) -> tuple[int, ...]:
    """The :data:`COUNTS` of a whole text."""
    words = text.split()
    return (
        len(words),
        len(text.translate(None, WHITE + CONTINUATION)),
        occurrences(text, SYMBOLS),
        repeated_lines(text),
        repeated_window_words(words),
        len(set(words)),
        occurrences(text, CAPITALS),
        text.count(b"!"),
        text.count(b"|"),
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def counts_of(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_counts((text or "").encode()) for text in texts], columns=list(COUNTS))


def counted_documents(docs: DataFrame) -> DataFrame:
    """Each row as ``document``, with the ``counts`` of its text beside it."""
    return docs.select(F.struct("*").alias("document"), counts_of(F.col("text").cast("string")).alias("counts"))


def count_of(name: str) -> Column:
    return F.col(f"counts.{name}")


def shares() -> list[Column]:
    """What the learned rules compare with thresholds."""
    words, characters = (F.greatest(count_of(name), F.lit(1)) for name in ("n_words", "word_chars"))
    return [
        count_of("n_words").cast("double"),
        count_of("word_chars") / words,
        count_of("n_symbols") / characters,
        count_of("n_dup_lines") / words,
        count_of("n_repeat_words") / words,
        count_of("n_distinct_words") / words,
        count_of("n_capitals") / characters,
        count_of("n_exclamations") / words,
        count_of("n_bars") / words,
    ]


def base_failed() -> Column:
    return (count_of("n_words") < FEWEST_WORDS) | (
        100 * count_of("n_repeat_words") > MOST_REPEATED_PERCENT * count_of("n_words")
    )


def train_rules(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn from at most ``rows`` labelled documents that pass the fixed rules."""
    counted = counted_documents(labelled_sample(docs, labels, "quality", rows))
    # A filter on the counts would move below the join and count every document.
    chosen = counted.select("document.doc_id", "document.label", F.array(*shares()), base_failed())
    learnt = sorted(tuple(row[:3]) for row in chosen.collect() if not row[3])
    features = np.array([row[2] for row in learnt]).reshape(-1, len(shares()))
    return learn_rules(features, np.array([row[1] == 0 for row in learnt], bool))


def keeps(rules: list[Rule]) -> Column:
    """Whether neither a fixed nor a learned rule rejects a counted document."""
    return ~base_failed() & accepted(rules, shares())


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, in their own columns, that no rule rejects."""
    return counted_documents(docs).where(keeps(train_rules(docs, labels))).select("document.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_documents(spark, folder)
    rules = train_rules(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return counted_documents(docs.select("doc_id", "text")).select(
        "document.doc_id",
        *(f"counts.{name}" for name in BASE_COUNTS),
        base_failed().alias("base_failed"),
        keeps(rules).alias("kept"),
        *(f"counts.{name}" for name in FURTHER_COUNTS),
    )
