"""Encoding, counting and packing against the tokenizer libraries."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import documents, invented_texts, plain
from zipledger.llm.bpe_encoding import decode_documents, encode_documents
from zipledger.llm.packing import compact, cut_pieces, expand, first_fit, pack_pieces, piece_digests
from zipledger.llm.token_counts import PIECE_VOCABULARY, count_tokens
from zipledger.llm.transducer import NO_WORD, compile_words
from zipledger.llm.vocabulary import BYTE_VOCABULARY, tokenizer_file
from zipledger.llm.word_counts import frequent_words

# Invented strings that cross the borders at which texts are cut.
CROSSING = [
    "a  b\n\n c \t d",
    " leading and trailing  ",
    "don't we'll  'tis",
    "x<|endoftext|>y<|endoftext|>",
    "<s> </s> <unk> <0x0A>",
    "non breaking　wide\x1cseparator",
    "▁ ▁▁a",
    "é" * 300,
    "a" * 5000,
    " " * 600,
    "😀 👩‍👩‍👧 ﬁ ①",
]


@pytest.fixture(scope="module")
def texts():
    return invented_texts(3, 40) + CROSSING


@pytest.fixture(scope="module")
def wanted_ids(texts):
    library = Tokenizer.from_file(tokenizer_file(BYTE_VOCABULARY))
    return [found.ids for found in library.encode_batch([plain(text) for text in texts], add_special_tokens=False)]


@pytest.mark.parametrize("lexicon_words", [0, 500])
def test_encoding_equals_the_library_and_decodes_to_the_text(spark, texts, wanted_ids, lexicon_words):
    path = tokenizer_file(BYTE_VOCABULARY)
    rows = decode_documents(encode_documents(documents(spark, texts), path, lexicon_words), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert np.frombuffer(row["ids"], "<u4").tolist() == wanted_ids[row["doc_id"]]
        assert row["text"] == plain(texts[row["doc_id"]])


@pytest.mark.parametrize("compiled_words", [0, 500])
def test_counts_equal_the_library(spark, texts, compiled_words):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECE_VOCABULARY))
    rows = count_tokens(documents(spark, texts), tokenizer_file(PIECE_VOCABULARY), compiled_words).collect()
    found = {row["doc_id"]: (row["n_bytes"], row["n_tokens"]) for row in rows}
    assert found == {
        at: (len(plain(text).encode()), len(library.encode(plain(text)))) for at, text in enumerate(texts)
    }


def test_words_spread_thinly_over_tasks_are_counted(spark):
    spread = spark.range(0, 5, 1, 5).select(F.lit("spread").alias("text"))
    dense = spark.range(0, 1, 1, 1).select(F.lit("dense dense dense once").alias("text"))
    assert frequent_words(spread.union(dense), 3) == ["spread", "dense", "once"]


def test_packing_places_every_token_once(spark, texts, wanted_ids):
    packed = pack_pieces(cut_pieces(documents(spark, texts), tokenizer_file(BYTE_VOCABULARY), 256), 256, 20)
    pieces = piece_digests(packed).collect()
    sequences, covered = defaultdict(list), defaultdict(int)
    for piece in pieces:
        ids = [*wanted_ids[piece["doc_id"]], 1]
        own = ids[piece["start"] : piece["start"] + piece["length"]]
        assert len(own) == piece["length"] and piece["doc_tokens"] == len(ids)
        assert zlib.crc32(np.array(own, "<u4").tobytes()) == piece["ids_crc32"]
        covered[piece["doc_id"]] += piece["length"]
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    assert covered == {at: len(ids) + 1 for at, ids in enumerate(wanted_ids)}
    for placed in sequences.values():
        ends = np.cumsum([length for _, length in sorted(placed)])
        assert [offset for offset, _ in sorted(placed)] == [0, *ends[:-1].tolist()] and ends[-1] <= 256


def test_sequences_hold_the_token_ids_of_their_pieces(spark, texts, wanted_ids):
    cut = cut_pieces(documents(spark, texts), tokenizer_file(BYTE_VOCABULARY), 256)
    sequences = pack_pieces(cut, 256, 20).collect()
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        wanted = []
        for piece in sequence["pieces"]:
            assert piece["offset"] == len(wanted)
            wanted += [*wanted_ids[piece["doc_id"]], 1][piece["start"] : piece["start"] + piece["length"]]
        assert np.frombuffer(sequence["ids"], "<u4").tolist() == wanted
    assert sum(len(sequence["ids"]) // 4 for sequence in sequences) == sum(len(ids) + 1 for ids in wanted_ids)


@pytest.mark.parametrize("largest, size", [(65_535, 2), (65_536, 4)])
def test_compact_ids_expand_to_the_same(largest, size):
    ids = np.array([0, 7, largest], "<u4").tobytes()
    assert len(compact(ids)) == 3 * size and expand(compact(ids), 3) == ids


def test_first_fit_takes_the_first_bin_with_room():
    assert first_fit([7, 6, 3, 2, 2], 10) == ([0, 1, 0, 1, 1], [0, 0, 7, 6, 8])
    assert first_fit([], 10) == ([], [])


def test_empty_table_gives_empty_results(spark):
    docs = documents(spark, [])
    assert encode_documents(docs, tokenizer_file(BYTE_VOCABULARY)).count() == 0
    assert count_tokens(docs, tokenizer_file(PIECE_VOCABULARY)).count() == 0
    assert pack_pieces(cut_pieces(docs, tokenizer_file(BYTE_VOCABULARY))).count() == 0


@pytest.mark.parametrize("push", [True, False])
def test_transducer_adds_up_to_each_value_and_shares_suffixes(push):
    words = {b"": 4, b"bring": 9, b"king": 2, b"ring": 2, b"rings": 7, b"sing": 2}
    automaton = compile_words(sorted(words.items()), push)

    def value(word: bytes) -> int | None:
        state, total = automaton.root, automaton.base
        for byte in word:
            edges = range(automaton.first[state], automaton.first[state + 1])
            edge = next((edge for edge in edges if automaton.labels[edge] == byte), None)
            if edge is None:
                return None
            state, total = automaton.targets[edge], total + automaton.outputs[edge]
        return None if automaton.finals[state] == NO_WORD else int(total + automaton.finals[state])

    assert {word: value(word) for word in words} == words
    assert value(b"rin") is None and value(b"ringer") is None
    assert len(automaton.finals) < sum(map(len, words))
