"""Quality classifier and learned rules: accuracy on labels they never saw."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import sample
from tests.llm.corpus import documents, invented_texts, plain
from zipledger.llm.additive_model import fit_additive
from zipledger.llm.decision_list import covered, learn_rules
from zipledger.llm.labelled_sample import held_out
from zipledger.llm.quality_classifier import accepted_documents as classified
from zipledger.llm.quality_classifier import quality_scores
from zipledger.llm.quality_rules import accepted_documents as ruled
from zipledger.llm.quality_rules import quality_verdicts, text_counts, train_rules


def labels_of(spark, folder):
    return spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").where("quality is not null")


@pytest.fixture(scope="module")
def folder():
    return sample("sf0.1")


def test_classifier_is_accurate_on_held_out_documents(spark, folder):
    scored = quality_scores(spark, folder).where("held_out").join(labels_of(spark, folder), "doc_id")
    by_label = {
        row["quality"]: row["share"] for row in scored.groupBy("quality").agg(F.avg("predicted").alias("share")).collect()
    }
    assert by_label[1] > 0.97 and by_label[0] < 0.1


def test_rules_reject_bad_and_keep_clean_documents(spark, folder):
    judged = quality_verdicts(spark, folder).where(held_out("doc_id") & ~F.col("base_failed"))
    shares = judged.join(labels_of(spark, folder), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
    kept = dict(tuple(row) for row in shares.collect())
    assert kept[1] > 0.97 and kept[0] < 0.2


def test_only_sampled_documents_are_counted_for_training(spark, folder, monkeypatch):
    plans = []

    def collected(table):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return []

    monkeypatch.setattr(type(spark.range(1)), "collect", collected)
    train_rules(spark.read.parquet(f"{folder}/documents.parquet"), labels_of(spark, folder))
    (plan,) = plans
    assert plan.count("ArrowEvalPython") == 1
    assert plan.index("ArrowEvalPython") < plan.index("Join")


def brute_repeats(words: list[bytes], size: int = 8) -> int:
    windows = [tuple(words[at : at + size]) for at in range(len(words) - size + 1)]
    inside = {at + step for at, window in enumerate(windows) if windows.count(window) > 1 for step in range(size)}
    return len(inside)


def test_counts_equal_their_definition():
    for text in [text for text in invented_texts(2, 10) if len(plain(text)) < 3000] + ["a\n\na b\na\n a\n", "x " * 9]:
        content = plain(text).encode()
        words = content.split()
        lines = [line for line in content.split(b"\n") if line.split()]
        expected = (
            len(words),
            sum(len(word.decode()) for word in words),
            sum(plain(text).count(symbol) for symbol in "#*$%&|<>"),
            sum(line in lines[:at] for at, line in enumerate(lines)),
            brute_repeats(words),
        )
        assert text_counts(content)[:5] == expected


def test_filters_bear_odd_rows_and_missing_labels(spark):
    docs = documents(spark, invented_texts(8, 20))
    none = spark.createDataFrame([(None, None), (1, None), (2, 0), (2, 1)], "doc_id long, quality int")
    kept = classified(docs, none)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    ruled_ids = {row["doc_id"] for row in ruled(docs, none).collect()}
    counts = {at: text_counts(plain(text).encode()) for at, text in enumerate(invented_texts(8, 20))}
    assert ruled_ids == {at for at, found in counts.items() if found[0] >= 20 and 100 * found[4] <= 30 * found[0]}
    empty = documents(spark, [])
    assert classified(empty, none).count() == ruled(empty, none).count() == 0


def test_additive_model_learns_single_features_and_pairs():
    chosen = np.random.default_rng(1)
    rows = chosen.random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)
    model = fit_additive(rows[:3000], labels[:3000])
    assert (0, 1) in model.pairs
    assert ((model.scores(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.9
    assert fit_additive(rows[:0], labels[:0]).scores(rows[:2]).tolist() == [0.5, 0.5]


def test_decision_list_finds_planted_rules():
    chosen = np.random.default_rng(2)
    rows = chosen.random((3000, 4))
    rejected = (rows[:, 2] > 0.8) | ((rows[:, 0] < 0.3) & (rows[:, 1] > 0.6))
    rules = learn_rules(rows, rejected)
    found = np.logical_or.reduce([covered(rule, rows) for rule in rules])
    assert (found == rejected).mean() > 0.95
    assert learn_rules(rows, np.zeros(len(rows), bool)) == learn_rules(rows[:0], rejected[:0]) == []
