"""Counting tokens with a compiled transducer.

The corpus' frequent words are compiled into a deterministic transducer over
bytes.  The transition that leaves a word is annotated with the number of
tokens the word gives.  Texts are cut into chunks of equal length that all
step through the transducer at once.  What a chunk does is a map from the
state it is entered in to the state it ends in and the tokens it emits.
Behind a chunk's first word end that map no longer depends on the entry, and
a chunk without a word end is longer than every compiled word.  So the maps
compose in one scan: each chunk's entry state is the one the chunk before it
ends in, and only the bytes up to its first word end are stepped again.

Words that were not compiled are marked where they end and merged exactly.

A null or empty text has no tokens.  Further columns are ignored, repeated
rows each give a row, an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import io
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipledger.llm.batches import map_rows, read_documents, ship_file
from zipledger.llm.transducer import NO_WORD, compile_words
from zipledger.llm.vocabulary import tokenizer_file
from zipledger.llm.word_counts import frequent_words

PIECE_VOCABULARY = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
COMPILED_WORDS = 30_000

CHUNK = 256  # bytes; longer than every compiled word
AT_ONCE = 8 << 20  # bytes of text that step through the transducer together
SPACE, END = 0x20, 0xFF  # no byte of a text is 0xFF
UNKNOWN = 255  # annotation of a word end whose word was not compiled
SPACE_MARK = "▁"
MOST_REMEMBERED = 400_000


class PieceCounts(dict):
    """Exact token counts of words with the spaces before them, remembered."""

    def __init__(self, model: bytes):
        super().__init__()
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)

    def __missing__(self, word: bytes) -> int:
        # The library puts the first space before a text itself.
        text = word[1:].decode()
        count = len(self.pieces.encode(text)) if text else 1
        if len(word) <= 64:
            if len(self) >= MOST_REMEMBERED:
                self.clear()
            self[word] = count
        return count


def compile_counts(words: Iterable[str], counts: PieceCounts) -> bytes:
    """Tables of the transducer for the given words, as one file.

    ``step`` has the next state and ``emit`` the annotation by state and byte
    class.  Behind the automaton's own states come the start of a text and
    the two states of words it does not have, within and before their text.
    """
    counted = {b" " + word.encode(): 0 for word in words if word and " " not in word and SPACE_MARK not in word}
    items = sorted((word, counts[word]) for word in counted if len(word) < CHUNK)
    automaton = compile_words([item for item in items if item[1] < UNKNOWN], push=False)
    own = len(automaton.finals)
    start, other_word, other_space = own, own + 1, own + 2

    classes = np.zeros(256, np.int32)
    used = np.unique(np.append(automaton.labels, [SPACE, END]).astype(np.int64))
    classes[used] = np.arange(1, len(used) + 1)
    space, end = classes[SPACE], classes[END]

    sources = np.repeat(np.arange(own), np.diff(automaton.first))
    step = np.full((own + 3, len(used) + 1), other_word, np.int32)
    step[sources, classes[automaton.labels]] = automaton.targets
    after_space = step[automaton.root, space] if len(items) else other_space
    step[:, space] = after_space
    step[[after_space, other_space], space] = other_space
    step[:, end] = start

    emit = np.zeros(step.shape, np.uint8)
    closing = np.where(automaton.finals == NO_WORD, UNKNOWN, automaton.finals)
    for boundary in (space, end):
        emit[:own, boundary] = closing
        emit[[other_word, other_space], boundary] = UNKNOWN
    emit[[after_space, other_space], space] = 0
    file = io.BytesIO()
    np.savez(file, classes=classes, step=step, emit=emit, start=start, other_word=other_word, other_space=other_space)
    return file.getvalue()


class TokenCounter:
    """Token counts of texts by the tables of :func:`compile_counts`."""

    def __init__(self, tables: dict[str, np.ndarray], counts: PieceCounts):
        self.classes, self.counts = tables["classes"], counts
        self.width = tables["step"].shape[1]
        self.step = tables["step"].ravel() * self.width  # states are kept as row offsets
        self.emit = tables["emit"].ravel()
        self.start, self.other_word, self.other_space = (
            int(tables[name]) * self.width for name in ("start", "other_word", "other_space")
        )

    def count(self, texts: list[bytes]) -> np.ndarray:
        """One count for each text; an empty text has none."""
        marked = [b" " + text.replace(SPACE_MARK.encode(), b" ") + b"\xff" if text else b"\xff" for text in texts]
        content = b"".join(marked)
        content += b"\xff" * (-len(content) % CHUNK)
        emitted = self.annotations(np.frombuffer(content, np.uint8))
        unknown = np.flatnonzero(emitted == UNKNOWN)
        starts = self.word_starts(content)
        begins = starts[np.searchsorted(starts, unknown) - 1]
        emitted = emitted.astype(np.int64)
        emitted[unknown] = [self.counts[content[a:b]] for a, b in zip(begins.tolist(), unknown.tolist())]
        sums = np.cumsum(emitted)
        return np.diff(sums[np.cumsum([len(text) for text in marked]) - 1], prepend=0)

    @staticmethod
    def word_starts(content: bytes) -> np.ndarray:
        """Where words begin: at a space that follows none."""
        is_space = np.frombuffer(content, np.uint8) == SPACE
        is_space[1:] &= ~is_space[:-1]
        return np.flatnonzero(is_space)

    def annotations(self, content: np.ndarray) -> np.ndarray:
        """What the transducer emits at each byte."""
        before = np.append(np.uint8(END), content[:-1])
        word_ends = ((content == SPACE) & (before != SPACE)) | (content == END)
        chunks = np.ascontiguousarray(self.classes[content].reshape(-1, CHUNK).T)
        emitted = np.zeros(chunks.shape, np.uint8)
        state = np.where(before[::CHUNK] == SPACE, self.other_space, self.other_word)
        for at in range(CHUNK):
            place = state + chunks[at]
            emitted[at] = self.emit[place]
            state = self.step[place]
        # Each chunk is entered in the state that the chunk before it ends in.
        entry = np.append(self.start, state[:-1])
        ends = word_ends.reshape(-1, CHUNK)
        heads = np.where(ends.any(axis=1), ends.argmax(axis=1) + 1, CHUNK)
        open_chunks = np.arange(len(heads))
        for at in range(CHUNK):
            still = heads[open_chunks] > at
            open_chunks, entry = open_chunks[still], entry[still]
            if not len(open_chunks):
                break
            place = entry + chunks[at, open_chunks]
            emitted[at, open_chunks] = self.emit[place]
            entry = self.step[place]
        return emitted.T.ravel()


@functools.lru_cache(maxsize=1)
def load_counter(model_name: str, tables_name: str) -> TokenCounter:
    """One worker's counter, kept from task to task."""
    with open(SparkFiles.get(model_name), "rb") as file:
        counts = PieceCounts(file.read())
    return TokenCounter(dict(np.load(SparkFiles.get(tables_name))), counts)


def count_tokens(docs: DataFrame, model_path: str, compiled_words: int = COMPILED_WORDS) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document."""
    spark = docs.sparkSession
    with open(model_path, "rb") as file:
        model = file.read()
    tables = compile_counts(frequent_words(docs, compiled_words), PieceCounts(model))
    model_name = ship_file(spark, f"pieces-{uuid.uuid4().hex}.model", model)
    tables_name = ship_file(spark, f"transducer-{uuid.uuid4().hex}.npz", tables)

    def count(rows: Iterable[tuple]) -> Iterator[tuple]:
        counter = load_counter(model_name, tables_name)

        def counted(held: list[tuple]) -> Iterator[tuple]:
            totals = counter.count([text for _, text in held]).tolist()
            return ((doc_id, len(text), total) for (doc_id, text), total in zip(held, totals))

        held, size = [], 0
        for doc_id, text in rows:
            held.append((doc_id, text or b""))
            size += len(held[-1][1])
            if size >= AT_ONCE:
                yield from counted(held)
                held, size = [], 0
        if held:
            yield from counted(held)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return map_rows(texts, count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 4,096 tokens."""
    counted = count_tokens(read_documents(spark, folder), tokenizer_file(PIECE_VOCABULARY))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
