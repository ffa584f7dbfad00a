"""SimHash components against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, invented_texts, plain
from zipledger.llm.gray_index import GrayIndex, gray_rank
from zipledger.llm.simhash_dedup import (
    close_fingerprints,
    fingerprint,
    near_duplicate_components,
    one_of_each,
    whole_groups,
)


def components(values: list[int], limit: int = 3) -> list[int]:
    """The smallest position that each one reaches in steps of at most ``limit`` bits."""
    prints = np.array(values, np.uint64)
    close = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= limit
    labels = np.arange(len(prints))
    while True:
        lower = np.where(close, labels[None, :], len(prints)).min(axis=1)
        if np.array_equal(lower, labels):
            return labels.tolist()
        labels = lower


def clustered_prints(count: int) -> list[int]:
    """Random fingerprints with a few bits changed around some centres."""
    chosen = np.random.default_rng(4)
    centres = chosen.integers(0, 1 << 63, count // 8, np.uint64)
    flips = [np.uint64(1) << chosen.integers(0, 64, count, np.uint64) for _ in range(3)]
    return (chosen.choice(centres, count) ^ flips[0] ^ flips[1] ^ flips[2]).tolist()


def test_documents_equal_a_comparison_of_all_pairs(spark):
    texts = invented_texts(9, 40)
    near = " ".join(f"w{at}" for at in range(400))
    texts += [near, near.replace("w7 ", "v7 "), near.upper()]
    rows = {row["doc_id"]: row for row in near_duplicate_components(documents(spark, texts)).collect()}
    values = [fingerprint(plain(text).encode()) for text in texts]
    assert [rows[at]["simhash"] % (1 << 64) for at in range(len(texts))] == values
    assert [rows[at]["component_id"] for at in range(len(texts))] == components(values)


@pytest.mark.parametrize("most_together", [200_000, 5])
def test_links_join_what_is_close_however_they_are_dealt(spark, most_together):
    values = sorted(set(clustered_prints(400)))
    table = spark.createDataFrame([(value - (value >> 63 << 64),) for value in values], "simhash long")
    places = {value - (value >> 63 << 64): at for at, value in enumerate(values)}
    labels = list(range(len(values)))
    links = [(places[row["src"]], places[row["dst"]]) for row in close_fingerprints(table, 3, most_together).collect()]
    for _ in values:
        before = list(labels)
        for one, other in links:
            labels[one] = labels[other] = min(labels[one], labels[other])
        if labels == before:
            break
    assert labels == components(values)


def test_groups_are_gathered_over_batches_without_nulls():
    schema = pa.schema([pa.field("value", pa.int64()), pa.field("key", pa.int32(), nullable=False)])
    table = pa.table([range(40), [at // 5 for at in range(40)]], schema=schema)
    parts = list(whole_groups(iter(table.to_batches(max_chunksize=4)), 7))
    assert len(parts) > 1
    assert np.concatenate([part[0] for part in parts]).tolist() == list(range(40))
    assert sum(len(set(part[1].tolist())) for part in parts) == 8


@pytest.mark.parametrize("rows", [1, 7, 1000])
def test_groups_are_searched_whole(rows):
    keys = np.repeat(np.arange(9), [1, 2, 30, 1, 5, 1, 1, 12, 2])
    table = pa.table({"value": np.arange(len(keys)), "key": keys})
    parts = list(whole_groups(iter(table.to_batches(max_chunksize=4)), rows))
    assert np.concatenate([part[0] for part in parts]).tolist() == list(range(len(keys)))
    assert sum(len(set(part[1].tolist())) for part in parts) == 9
    assert list(whole_groups(iter([]), rows)) == []


def test_index_finds_every_close_pair():
    values = np.array(sorted(set(clustered_prints(600))), np.uint64)
    values = values[np.argsort(gray_rank(values))]
    found = [pair for pairs in GrayIndex(values, np.zeros(len(values), int)).close_pairs(3) for pair in zip(*pairs)]
    close = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3
    assert sorted(found) == sorted(zip(*np.nonzero(np.triu(close, 1))))


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{at}" for at in range(300))
    docs = documents(spark, [text, text, "other words here", None, "", text, text], [5, 3, 4, 8, 9, None, 3])
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.where("doc_id is not null").collect()) in ([3, 4, 8], [4, 8])
    assert kept.count() == 3


def test_different_texts_that_share_an_id_all_stay(spark):
    texts = [" ".join(f"{name}{at}" for at in range(200)) for name in "abcd"]
    docs = documents(spark, [*texts, texts[1], texts[2]], [7, 7, 7, None, 7, 2])
    kept = {(row["doc_id"], row["text"]) for row in one_of_each(docs).collect()}
    assert kept == {(7, texts[0]), (7, texts[1]), (2, texts[2]), (None, texts[3])}
    assert one_of_each(docs).count() == 4


def test_empty_table(spark):
    assert near_duplicate_components(documents(spark, [])).count() == 0
