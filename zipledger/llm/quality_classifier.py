"""Scoring documents for quality with an additive model of their form.

The model (:mod:`additive_model`) sees only statistics of the text itself.
It is fitted on a bounded sample of labelled documents, without the fifth
that is held out to measure it, and scores every document in one pass over
the table.

A null or empty text is scored as one without words.  Further columns are
ignored, repeated rows are each scored, an empty table gives an empty result.
Without any usable label every score is one half.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipledger.llm.additive_model import AdditiveModel, fit_additive
from zipledger.llm.batches import map_rows, read_documents, text_rows
from zipledger.llm.labelled_sample import SAMPLE_ROWS, held_out, labelled_sample
from zipledger.llm.text_statistics import FORM_FIELDS, form_statistics

ACCEPTED_SCORE = 0.3


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on at most ``rows`` documents with a quality label of 0 or 1."""

    def describe(samples: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text, label in samples:
            yield doc_id, label, list(form_statistics(text))

    sample = labelled_sample(docs, labels, "quality", rows)
    described = map_rows(text_rows(sample, "label"), describe, "doc_id long, label int, features array<double>")
    learnt = sorted(tuple(row) for row in described.collect())  # the same fit, whatever order tasks end in
    features = np.array([row[2] for row in learnt]).reshape(-1, len(FORM_FIELDS))
    return fit_additive(features, np.array([row[1] for row in learnt], np.float64))


def quality_score(model: AdditiveModel) -> Callable[[str], Column]:
    """A column function: the chance that a text is good, by its whole text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        features = [form_statistics((text or "").encode()) for text in texts]
        return pd.Series(model.scores(np.array(features).reshape(-1, len(FORM_FIELDS))))

    return score


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, in their own columns, that the classifier accepts."""
    score = quality_score(train_quality_model(docs, labels))
    return docs.where(score("text") >= ACCEPTED_SCORE)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read_documents(spark, folder)
    model = train_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.select("doc_id", quality_score(model)("text").alias("score")).select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"),
    )
