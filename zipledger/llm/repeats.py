"""Finding every window of tokens that a corpus holds twice or more.

The search narrows down in three steps, each exact for what it decides:

1. Texts fall into runs of windows with one mark (:mod:`span_hashes`).  Runs
   whose mark occurs once cannot hold a repeated window and are dropped.
2. A run whose whole stretch of text occurs again is repeated as a whole.
3. What is left are runs at the edge of a repeated passage.  One of each kind
   fetches its stretch of text, and runs with the same mark are compared
   window by window.  Marks with very many such runs are compared by a
   distributed count of their windows instead of within one task.

Stretches count as equal when two independent 64-bit hashes agree.  Counts
and lookups are aggregations and joins that Spark splits, so a passage that a
third of all documents share does not end up in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from zipledger.llm.batches import map_rows, text_rows
from zipledger.llm.span_hashes import SECOND_VALUES, SpanHasher, Tokens, marked_runs
from zipledger.sources.storage import cut_lineage

Tokenize = Callable[[bytes], Tokens]

# Windows of one text that are hashed together.
WINDOWS_AT_ONCE = 1 << 20
# Runs with one mark that a single task compares.
MOST_TOGETHER = 20_000


def signed(values: np.ndarray) -> list[int]:
    return values.view(np.int64).tolist()


def text_runs(text: bytes, tokenize: Tokenize, window: int, inner: int) -> Iterator[tuple]:
    """``mark, stretch, first, last`` of every run; long texts go in slices."""
    tokens = tokenize(text)
    for start in range(0, len(tokens) - window + 1, WINDOWS_AT_ONCE):
        part = slice_tokens(tokens, start, start + WINDOWS_AT_ONCE + window - 1)
        marks, first, last = marked_runs(SpanHasher(part), window, inner)
        stretches = SpanHasher(part, SECOND_VALUES).spans(first, last + window - 1)
        yield from zip(signed(marks), signed(stretches), (first + start).tolist(), (last + start).tolist())


def slice_tokens(tokens: Tokens, first: int, stop: int) -> Tokens:
    """The tokens ``first`` to ``stop - 1`` as a text of their own."""
    starts, ends = tokens.starts[first:stop], tokens.ends[first:stop]
    begin = starts[0]
    return Tokens(tokens.content[begin : ends[-1]], starts - begin, ends - begin)


def shared_runs(texts: DataFrame, tokenize: Tokenize, window: int, inner: int) -> DataFrame:
    """The runs whose mark occurs more than once: ``key, mark, stretch, first, last``."""

    def all_runs(rows: Iterable[tuple]) -> Iterator[tuple]:
        for key, text in rows:
            for run in text_runs(text, tokenize, window, inner):
                yield key, *run

    def all_marks(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (text,) in rows:
            for mark, *_ in text_runs(text, tokenize, window, inner):
                yield (mark,)

    # Hashing the texts twice costs less than keeping every run.
    marks = map_rows(texts.select("text"), all_marks, "mark long")
    repeated = marks.groupBy("mark").count().where("count > 1").select("mark")
    runs = map_rows(texts.select("key", "text"), all_runs, "key long, mark long, stretch long, first long, last long")
    return runs.join(repeated, "mark")


def repeated_starts(hashers: Sequence[SpanHasher], window: int, lengths: Sequence[int]) -> list[np.ndarray]:
    """For each text, the starts of windows that occur twice or more in all of them.

    Hashes of the strings at the starts still alive are sorted, and neighbours
    compared, first at the shorter ``lengths`` and then at the window's own.
    """
    counts = [len(hasher.tokens) - window + 1 for hasher in hashers]
    alive = [np.arange(count) for count in counts]
    for length in (*lengths, window):
        names = np.concatenate([hasher.spans(own, own + length - 1) for hasher, own in zip(hashers, alive)])
        ordered = np.sort(names)
        twice = np.isin(names, ordered[1:][ordered[1:] == ordered[:-1]])
        alive = [own[kept] for own, kept in zip(alive, np.split(twice, np.cumsum([len(own) for own in alive])[:-1]))]
    return alive


def edge_windows(edges: DataFrame, tokenize: Tokenize, window: int, lengths: Sequence[int]) -> DataFrame:
    """Repeated windows of runs that are compared mark by mark: ``key, first, last``."""

    def compare(rows: Iterable[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, itemgetter(0)):
            runs = list(group)
            hashers = [SpanHasher(tokenize(content)) for *_, content in runs]
            for (_, key, first, _), starts in zip(runs, repeated_starts(hashers, window, lengths)):
                for start in starts.tolist():
                    yield key, first + start, first + start

    together = edges.select("mark", "key", "first", "content").repartition("mark").sortWithinPartitions("mark")
    return map_rows(together, compare, "key long, first long, last long")


def crowded_windows(edges: DataFrame, tokenize: Tokenize, window: int) -> DataFrame:
    """As :func:`edge_windows`, by a distributed count of all windows."""

    def name(rows: Iterable[tuple]) -> Iterator[tuple]:
        for key, offset, content in rows:
            tokens = tokenize(content)
            names = [SpanHasher(tokens).windows(window), SpanHasher(tokens, SECOND_VALUES).windows(window)]
            for at, (one, other) in enumerate(zip(*map(signed, names))):
                yield key, offset + at, one, other

    windows = map_rows(edges.select("key", "first", "content"), name, "key long, first long, one long, other long")
    repeated = windows.groupBy("one", "other").count().where("count > 1").select("one", "other")
    return windows.join(repeated, ["one", "other"]).select("key", "first", F.col("first").alias("last"))


def packed_texts(texts: DataFrame) -> DataFrame:
    """The same columns, the last one ``packed`` instead of ``text``: compressed for joins that move every text."""
    *others, _ = texts.schema.fields

    def pack(rows: Iterable[tuple]) -> Iterator[tuple]:
        compressor = zstandard.ZstdCompressor(level=1)
        for *values, text in rows:
            yield *values, compressor.compress(text)

    return map_rows(texts, pack, StructType([*others, StructField("packed", BinaryType())]))


def repeated_windows(
    texts: DataFrame, tokenize: Tokenize, window: int, inner: int, lengths: Sequence[int] = ()
) -> DataFrame:
    """Ranges of repeated windows: ``key, first, last`` by the windows' first tokens.

    ``texts`` has ``text`` as bytes and ``key``, which only rows equal in text
    and id share.  ``inner`` is the length of the
    strings that mark a window.
    """
    shared = cut_lineage(shared_runs(texts, tokenize, window, inner))
    kinds = shared.groupBy("mark", "stretch").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "first", "last")).alias("example")
    )
    whole = shared.join(kinds.where("copies > 1").select("mark", "stretch"), ["mark", "stretch"])

    mixed = kinds.groupBy("mark").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest"))
    mixed = mixed.where("kinds > 1 and fewest = 1").select("mark", "kinds")
    wanted = kinds.join(mixed, "mark").groupBy("example.key").agg(
        F.collect_list(F.struct("mark", "kinds", "example.first", "example.last")).alias("runs")
    )

    def cut_out(rows: Iterable[tuple]) -> Iterator[tuple]:
        decompressor = zstandard.ZstdDecompressor()
        for key, packed, runs in rows:
            tokens = tokenize(decompressor.decompress(packed))
            for run in runs:
                first, last = run["first"], run["last"]
                content = tokens.content[tokens.starts[first] : tokens.ends[last + window - 1]]
                yield run["mark"], run["kinds"], key, first, content

    fetched = packed_texts(texts.select("key", "text")).join(wanted, "key").select("key", "packed", "runs")
    edges = cut_lineage(map_rows(fetched, cut_out, "mark long, kinds long, key long, first long, content binary"))
    together = F.col("kinds") <= MOST_TOGETHER
    return (
        whole.select("key", "first", "last")
        .unionByName(edge_windows(edges.where(together), tokenize, window, lengths))
        .unionByName(crowded_windows(edges.where(~together), tokenize, window))
    )


def covered_tokens(count: int, ranges: Iterable, window: int) -> np.ndarray:
    """Which of ``count`` tokens lie in a window that starts in one of the ranges."""
    edges = np.zeros(count + 1, np.int64)
    bounds = np.array([(row["first"], row["last"]) for row in ranges], np.int64).reshape(-1, 2)
    np.add.at(edges, bounds[:, 0], 1)
    np.add.at(edges, bounds[:, 1] + window, -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeats(
    docs: DataFrame, tokenize: Tokenize, joiner: bytes, window: int, inner: int, lengths: Sequence[int] = ()
) -> DataFrame:
    """Every document without the tokens that repeated windows cover.

    Returns ``document`` (the input row without its text), ``n_tokens``,
    ``removed`` (spans of tokens as ``start, stop``) and ``kept``, the other
    tokens' bytes joined by ``joiner``.
    """
    document = F.struct(*(docs[name] for name in docs.columns if name != "text"))
    texts = text_rows(docs, document.alias("document")).withColumn("key", F.xxhash64("doc_id", "text"))
    ranges = repeated_windows(texts, tokenize, window, inner, lengths)
    by_text = ranges.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))

    def cut(rows: Iterable[tuple]) -> Iterator[tuple]:
        decompressor = zstandard.ZstdDecompressor()
        for row, packed, found in rows:
            tokens = tokenize(decompressor.decompress(packed))
            covered = covered_tokens(len(tokens), found or (), window)
            changes = np.flatnonzero(np.diff(covered, prepend=False, append=False)).tolist()
            removed = [{"start": start, "stop": stop} for start, stop in zip(changes[::2], changes[1::2])]
            bounds = [0, *changes, len(tokens)]
            kept = [
                tokens.content[tokens.starts[start] : tokens.ends[stop - 1]]
                for start, stop in zip(bounds[::2], bounds[1::2])
                if stop > start
            ]
            yield row, len(tokens), removed, joiner.join(kept)

    joined = packed_texts(texts.select("document", "key", "text")).join(by_text, "key", "left")
    span = StructType([StructField("start", LongType()), StructField("stop", LongType())])
    result = [
        texts.schema["document"],
        StructField("n_tokens", LongType()),
        StructField("removed", ArrayType(span)),
        StructField("kept", BinaryType()),
    ]
    return map_rows(joined.select("document", "packed", "ranges"), cut, StructType(result))


def removed_tokens() -> Column:
    """Tokens in the spans of the column ``removed``."""
    return F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
