"""Packing documents into training sequences of bounded length.

A document's tokens, with an end token behind them, are cut into pieces of at
most one sequence.  Pieces are dealt at random into groups of bounded size.
In each group they are placed by first-fit decreasing: the longest first,
each into the first sequence that still has room.  A tournament tree over the
sequences' free room finds that one in logarithmic time.  Only lengths are
needed for that; the token ids, compressed, then follow to their sequences.

A sequence holds its tokens without gaps and is not filled up at its end.  A null or empty text is a document of the end token alone.  Further columns
are ignored, repeated rows are packed each, an empty table gives no pieces.
"""

from __future__ import annotations

import functools
import math
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import zstandard
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipledger.llm.batches import map_rows, read_documents, ship_file
from zipledger.llm.vocabulary import (
    BYTE_VOCABULARY,
    exact_merging,
    packed_special,
    read_byte_vocabulary,
    tokenizer_file,
)
from zipledger.llm.word_ids import WordIds
from zipledger.sources.storage import cut_lineage

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
GROUP_PIECES = 50_000


@functools.lru_cache(maxsize=1)
def load_word_ids(vocabulary_name: str) -> WordIds:
    """One worker's encoder, kept from task to task."""
    with open(SparkFiles.get(vocabulary_name), "rb") as file:
        vocabulary = read_byte_vocabulary(file.read())
    return WordIds(exact_merging(vocabulary), packed_special(vocabulary))


def cut_pieces(docs: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of every document: ``doc_id, start, length, doc_tokens`` and the compressed ids, ``packed``."""
    with open(vocabulary_path, "rb") as file:
        name = ship_file(docs.sparkSession, f"vocabulary-{uuid.uuid4().hex}.json", file.read())
    end = np.array(END_TOKEN, "<u4").tobytes()

    def cut(rows: Iterable[tuple]) -> Iterator[tuple]:
        words = load_word_ids(name)
        compressor = zstandard.ZstdCompressor(level=1)
        for doc_id, text in rows:
            ids = words.encode(text or "") + end
            total = len(ids) // 4
            for start in range(0, total, capacity):
                piece = ids[4 * start : 4 * (start + capacity)]
                yield doc_id, start, len(piece) // 4, total, compressor.compress(compact(piece))

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_rows(texts, cut, "doc_id long, start long, length long, doc_tokens long, packed binary")


def compact(ids: bytes) -> bytes:
    """Packed ids in 16 bits each where all of them fit, else in 32."""
    numbers = np.frombuffer(ids, "<u4")
    return numbers.astype("<u2").tobytes() if numbers.max() < 1 << 16 else ids


def expand(content: bytes, length: int) -> bytes:
    """The ``length`` ids given to :func:`compact`."""
    return np.frombuffer(content, f"<u{len(content) // length}").astype("<u4").tobytes()


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The bin and the offset in it of each length, placed in the given order.

    Leaf ``i`` of the tree holds the free room of bin ``i``, every other node
    the larger of its two children.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins.append(node - leaves)
        offsets.append(capacity - room[node])
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def place_pieces(lengths: DataFrame, capacity: int, group_pieces: int) -> DataFrame:
    """``row, sequence_id, offset`` for the ``row`` and ``length`` of every piece."""
    groups = max(1, math.ceil(lengths.count() / group_pieces))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        ordered = group.sort_values(["length", "row"], ascending=[False, True])
        bins, offsets = first_fit(ordered["length"].tolist(), capacity)
        sequence = ordered["group"].astype("int64") * (1 << 32) + np.array(bins, np.int64)
        return ordered[["row"]].assign(sequence_id=sequence, offset=offsets)

    dealt = lengths.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(place, "row long, sequence_id long, offset long")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """The sequences: ``sequence_id``, ``ids`` and the ``pieces`` they consist of.

    ``ids`` are little-endian unsigned 32-bit integers.  Every piece names its
    document, its ``start`` there and its ``offset`` in the sequence, in
    tokens.  Groups hold ``group_pieces`` pieces on average, however many
    there are in all.
    """
    # Row numbers make the random groups repeatable after the loss of a task.
    numbered = cut_lineage(pieces.withColumn("row", F.monotonically_increasing_id()))
    placed = numbered.join(place_pieces(numbered.select("row", "length"), capacity, group_pieces), "row")

    def assemble(rows: Iterable[tuple]) -> Iterator[tuple]:
        decompressor = zstandard.ZstdDecompressor()
        for sequence_id, group in groupby(rows, itemgetter(0)):
            ids, held = [], []
            for _, piece, packed in group:
                ids.append(expand(decompressor.decompress(packed), piece["length"]))
                held.append(piece)
            yield sequence_id, b"".join(ids), held

    piece = F.struct("doc_id", "start", "length", "offset", "doc_tokens").alias("piece")
    together = placed.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")
    described = "doc_id: long, start: long, length: long, offset: long, doc_tokens: long"
    return map_rows(
        together.select("sequence_id", piece, "packed"),
        assemble,
        f"sequence_id long, ids binary, pieces array<struct<{described}>>",
    )


def piece_digests(sequences: DataFrame) -> DataFrame:
    """One row per piece of the sequences, with a checksum of its ids there."""

    def digest(piece: Column) -> Column:
        first, size = (4 * piece["offset"] + 1).cast("int"), (4 * piece["length"]).cast("int")
        return piece.withField("ids_crc32", F.crc32(F.substring("ids", first, size)))

    found = sequences.select("sequence_id", F.explode(F.transform("pieces", digest)).alias("piece"))
    return found.select(
        "piece.doc_id", "piece.start", "piece.length", "piece.ids_crc32", "piece.doc_tokens", "sequence_id", "piece.offset"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's pieces lie in sequences of 2,048 tokens, with digests of their ids."""
    return piece_digests(pack_pieces(cut_pieces(read_documents(spark, folder), tokenizer_file(BYTE_VOCABULARY))))
