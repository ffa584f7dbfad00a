"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import sample
from tests.llm.corpus import documents, invented_texts

import corpus_pipeline


def test_stages_hand_on_documents(spark, scratch_dir):
    folder = sample("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for at, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        path = f"{scratch_dir}/{at}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns and 0 < docs.count() <= count
        count = docs.count()
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select(F.explode("pieces.doc_id")).distinct().count() == count
    assert packed.where("octet_length(ids) = 0 or ids is null").count() == 0


def test_stages_bear_odd_and_missing_rows(spark):
    folder = sample("sf0.001")
    for texts in (invented_texts(1, 10), []):
        docs = documents(spark, texts)
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, folder).count() >= 0
