"""Byte-pair encoding and decoding of whole documents.

The words that the corpus uses most are merged once, on the driver, and
compiled into a minimal acyclic transducer: suffixes are shared, and the
outputs along a word's path add up to its number, under which its token ids
are stored.  Executors memory-map the file, so all their workers share one
copy.  Every other word is merged exactly where it occurs; the list of
frequent words changes only the speed.

A null text counts as empty and gives no ids.  Further columns of the input
are ignored, repeated rows are each encoded, an empty table gives an empty
result.
"""

from __future__ import annotations

import functools
import mmap
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipledger.llm.batches import map_rows, read_documents, ship_file
from zipledger.llm.transducer import NO_WORD, compile_words
from zipledger.llm.vocabulary import (
    BYTE_VOCABULARY,
    ByteVocabulary,
    exact_merging,
    packed_special,
    read_byte_vocabulary,
    tokenizer_file,
)
from zipledger.llm.word_counts import frequent_words
from zipledger.llm.word_ids import WordIds
from zipledger.llm.word_parts import WORD_PARTS

LEXICON_WORDS = 60_000
PARTS = regex.compile(WORD_PARTS)


def build_lexicon(words: Iterable[str], vocabulary: ByteVocabulary) -> bytes:
    """The transducer of all parts of ``words`` with their ids, as one file."""
    parts = sorted({part.encode() for word in words for part in PARTS.findall(" " + word)})
    automaton = compile_words((part, number) for number, part in enumerate(parts))
    ids = list(map(exact_merging(vocabulary), (part.decode() for part in parts)))
    arrays = [
        automaton.first,
        automaton.targets,
        automaton.outputs,
        automaton.finals,
        np.cumsum([0, *map(len, ids)]).astype(np.int32),
    ]
    header = [automaton.root, automaton.base, len(automaton.labels), *map(len, arrays)]
    return b"".join(
        [np.array(header, np.int32).tobytes(), *(a.tobytes() for a in arrays), automaton.labels.tobytes(), *ids]
    )


class Lexicon:
    """A memory-mapped file of :func:`build_lexicon`."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.file = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        self.root, self.base, edges, *lengths = memoryview(self.file)[:32].cast("i")
        at, views = 32, []
        for length in lengths:
            views.append(memoryview(self.file)[at : at + 4 * length].cast("i"))
            at += 4 * length
        self.first, self.targets, self.outputs, self.finals, self.bounds = views
        self.labels_at, self.ids_at = at, at + edges

    def ids(self, part: bytes) -> bytes | None:
        """Packed ids of a word part, or None if the lexicon lacks it."""
        state, number = self.root, self.base
        for at in range(len(part)):
            first, last = self.first[state], self.first[state + 1]
            edge = self.file.find(part[at : at + 1], self.labels_at + first, self.labels_at + last)
            if edge < 0:
                return None
            edge -= self.labels_at
            number += self.outputs[edge]
            state = self.targets[edge]
        if self.finals[state] == NO_WORD:
            return None
        number += self.finals[state]
        return self.file[self.ids_at + self.bounds[number] : self.ids_at + self.bounds[number + 1]]


@functools.lru_cache(maxsize=2)
def load_vocabulary(name: str) -> ByteVocabulary:
    with open(SparkFiles.get(name), "rb") as file:
        return read_byte_vocabulary(file.read())


@functools.lru_cache(maxsize=1)
def load_word_ids(vocabulary_name: str, lexicon_name: str) -> WordIds:
    """One worker's encoder, kept from task to task."""
    vocabulary = load_vocabulary(vocabulary_name)
    lexicon = Lexicon(SparkFiles.get(lexicon_name))

    merge = exact_merging(vocabulary)

    def encode_word(word: str) -> bytes:
        found = [lexicon.ids(part.encode()) for part in PARTS.findall(word)]
        return merge(word) if None in found else b"".join(found)

    return WordIds(encode_word, packed_special(vocabulary))


def encode_documents(docs: DataFrame, vocabulary_path: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``doc_id`` and ``ids``: token ids as little-endian unsigned 32-bit integers."""
    spark = docs.sparkSession
    with open(vocabulary_path, "rb") as file:
        content = file.read()
    vocabulary_name = ship_file(spark, f"vocabulary-{uuid.uuid4().hex}.json", content)
    lexicon = build_lexicon(frequent_words(docs, lexicon_words), read_byte_vocabulary(content))
    lexicon_name = ship_file(spark, f"lexicon-{uuid.uuid4().hex}.bin", lexicon)

    def encode(rows: Iterable[tuple]) -> Iterator[tuple]:
        words = load_word_ids(vocabulary_name, lexicon_name)
        for doc_id, text in rows:
            yield doc_id, words.encode(text or "")

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_rows(texts, encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``text``, decoded from ``ids``, to the result of :func:`encode_documents`.

    Bytes that are no valid UTF-8 become replacement characters.
    """
    with open(vocabulary_path, "rb") as file:
        vocabulary_name = ship_file(encoded.sparkSession, f"vocabulary-{uuid.uuid4().hex}.json", file.read())

    def decode(rows: Iterable[tuple]) -> Iterator[tuple]:
        vocabulary = load_vocabulary(vocabulary_name)
        tokens = {number: token for token, number in vocabulary.ids.items()}
        tokens |= {number: token.encode() for token, number in vocabulary.special.items()}
        for doc_id, ids in rows:
            content = b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))
            yield doc_id, ids, content.decode(errors="replace")

    return map_rows(encoded.select("doc_id", "ids"), decode, "doc_id long, ids binary, text string")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    path = tokenizer_file(BYTE_VOCABULARY)
    decoded = decode_documents(encode_documents(read_documents(spark, folder), path), path)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
