"""Removal of repeated bytes and passages against a search of all windows."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.corpus import documents, invented_texts, plain
from zipledger.llm import repeats
from zipledger.llm.byte_dedup import WINDOW_BYTES, remove_repeated_bytes, without_repeated_bytes
from zipledger.llm.passage_dedup import PASSAGE_WORDS, remove_repeated_passages


def expected(sequences: list, window: int) -> list[tuple[int, list]]:
    """Length and kept tokens of each sequence, by counting every window."""
    windows = Counter(
        tuple(tokens[at : at + window]) for tokens in sequences for at in range(len(tokens) - window + 1)
    )
    found = []
    for tokens in sequences:
        covered = [False] * len(tokens)
        for at in range(len(tokens) - window + 1):
            if windows[tuple(tokens[at : at + window])] > 1:
                covered[at : at + window] = [True] * window
        found.append((len(tokens), [token for token, gone in zip(tokens, covered) if not gone]))
    return found


@pytest.fixture(scope="module")
def texts():
    return [text for text in invented_texts(5, 30) if len(plain(text)) < 5000]


@pytest.fixture(params=["compared together", "counted"])
def way(request, monkeypatch):
    """Both ways of deciding runs at the edges of repeated passages."""
    if request.param == "counted":
        monkeypatch.setattr(repeats, "MOST_TOGETHER", 1)


def test_bytes_equal_a_search_of_all_windows(spark, texts, way):
    rows = {row["document"]["doc_id"]: row for row in remove_repeated_bytes(documents(spark, texts)).collect()}
    wanted = expected([plain(text).encode() for text in texts], WINDOW_BYTES)
    assert any(len(kept) < total for total, kept in wanted)
    for at, (total, kept) in enumerate(wanted):
        row = rows[at]
        assert (row["n_tokens"], bytes(row["kept"])) == (total, bytes(kept))
        assert sum(span["stop"] - span["start"] for span in row["removed"]) == total - len(kept)


def test_passages_equal_a_search_of_all_windows(spark, texts, way):
    rows = {row["document"]["doc_id"]: row for row in remove_repeated_passages(documents(spark, texts)).collect()}
    wanted = expected([plain(text).encode().split() for text in texts], PASSAGE_WORDS)
    assert any(len(kept) < total for total, kept in wanted)
    assert {at: (row["n_tokens"], bytes(row["kept"])) for at, row in rows.items()} == {
        at: (total, b" ".join(kept)) for at, (total, kept) in enumerate(wanted)
    }


def test_repeated_rows_are_copies_of_each_other(spark):
    # Invented text; the two rows are equal in every column.
    text = " ".join(f"word{at}" for at in range(80))
    kept = remove_repeated_bytes(documents(spark, [text, text], [7, 7])).collect()
    assert [bytes(row["kept"]) for row in kept] == [b"", b""]


def test_documents_keep_their_columns_and_whole_characters(spark):
    shared = "é" * 150  # ü begins with the same byte as é, so it loses that one
    docs = documents(spark, ["ab" + shared + "ü", "c" + shared, None])
    rows = {row["doc_id"]: row for row in without_repeated_bytes(docs).collect()}
    assert without_repeated_bytes(docs).columns == docs.columns
    assert (rows[0]["text"], rows[1]["text"], rows[2]["text"]) == ("ab", "c", "")
    assert rows[0]["n_chars"] == 2


def test_empty_table(spark):
    assert remove_repeated_bytes(documents(spark, [])).count() == 0
