"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, and its result is written as
Parquet and read again, so a stage that fails can start from files.
``python corpus_pipeline.py TABLES`` runs all stages over a folder of tables
and writes the sequences beside the session's other tables.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession

from zipledger.llm import byte_dedup, packing, quality_classifier, quality_rules, simhash_dedup
from zipledger.llm.vocabulary import BYTE_VOCABULARY, tokenizer_file
from zipledger.session import build_session
from zipledger.sources.storage import table_location, write_table


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores too low."""
    return quality_classifier.accepted_documents(docs, read_labels(spark, sf_dir))


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a fixed or learned rule rejects."""
    return quality_rules.accepted_documents(docs, read_labels(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dedup.one_of_each(docs)


def drop_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long strings that occur more than once out of the texts."""
    return byte_dedup.without_repeated_bytes(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Join the documents' tokens to training sequences of bounded length."""
    return packing.pack_pieces(packing.cut_pieces(docs, tokenizer_file(BYTE_VOCABULARY)))


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", drop_repeated_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    this_run = f"corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), spark, name.replace(" ", "_"), table_location(spark, this_run))
    return docs


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), sys.argv[1]).groupBy().count().show()
