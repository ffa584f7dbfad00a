"""Near duplicates by sketches against a comparison of all pairs of sets."""

from __future__ import annotations

import random

import pytest

from tests.llm.corpus import documents, invented_texts, plain
from zipledger.llm import set_links
from zipledger.llm.minhash_dedup import lists_needed, similar_documents


def shingles(text: str | None, size: int = 4) -> set[tuple]:
    words = plain(text).encode().lower().split()
    return {tuple(words[at : at + size]) for at in range(max(1, len(words) - size + 1))} if words else set()


def expected(texts: list[str | None], ids: list[int]) -> dict[int, tuple]:
    sets = [shingles(text) for text in texts]
    labels = list(ids)
    links = [
        (one, other)
        for one in range(len(sets))
        for other in range(one)
        if sets[one] and 100 * len(sets[one] & sets[other]) >= 80 * len(sets[one] | sets[other])
    ]
    for _ in texts:
        for one, other in links:
            labels[one] = labels[other] = min(labels[one], labels[other])
    return {doc_id: (len(own), label, label == doc_id) for doc_id, own, label in zip(ids, sets, labels)}


def edited(chosen: random.Random, text: str, edits: int) -> str:
    words = text.split()
    for _ in range(edits):
        words[chosen.randrange(len(words))] = f"edit{chosen.randrange(10**6)}"
    return " ".join(words)


def edited_texts(seed: int) -> list[str | None]:
    """Invented texts with copies that differ in some words, so that many lie close to the limit."""
    chosen = random.Random(seed)
    texts = invented_texts(seed, 20)
    for length, most in ((30, 3), (150, 9), (700, 40), (3000, 150)):
        base = " ".join(f"w{chosen.randrange(5000)}" for _ in range(length))
        texts += [edited(chosen, base, chosen.randrange(most + 1)) for _ in range(25)]
    return texts + [texts[-1].upper(), "one two", "ONE  two\n", "two one"]


def found(docs) -> dict[int, tuple]:
    return {row[0]: tuple(row[1:]) for row in similar_documents(docs).collect()}


def test_components_equal_a_comparison_of_all_pairs(spark):
    texts = edited_texts(3)
    ids = random.Random(1).sample(range(10_000), len(texts))
    assert found(documents(spark, texts, ids)) == expected(texts, ids)


def test_groups_of_many_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(set_links, "MOST_SETS", 7)
    texts = edited_texts(4)
    assert found(documents(spark, texts)) == expected(texts, list(range(len(texts))))


def test_missing_and_repeated_ids(spark):
    text, other = " ".join(f"w{at}" for at in range(300)), "some other words in here"
    docs = documents(spark, [text, text, text + " end", other, other, None, ""], [None, 5, 3, None, None, None, 8])
    rows = sorted(map(tuple, similar_documents(docs).collect()), key=str)
    assert rows == sorted(
        [(None, 297, 3, False), (5, 297, 3, False), (3, 298, 3, True), (8, 0, 8, True), (None, 0, None, True)]
        + [(None, 2, None, True)] * 2,
        key=str,
    )


def test_empty_table(spark):
    assert similar_documents(documents(spark, [])).count() == 0


@pytest.mark.parametrize("held, unshared, uncrowded", [(128, 49, 128), (100, 20, 100), (100, 20, 10), (3, 0, 3), (1, 0, 0)])
def test_lists_are_few_but_enough(held, unshared, uncrowded):
    count = lists_needed(held, unshared, uncrowded)
    assert 1 <= count <= unshared + 1 <= held
