"""Numbers that describe a text's form, computed from the whole text."""

from __future__ import annotations

import operator
import zlib
from collections import Counter

import numpy as np

WHITE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))  # bytes of a UTF-8 character behind its first
DIGITS = bytes(range(0x30, 0x3A))
CAPITALS = bytes(range(0x41, 0x5B))
MARKS = b"!?.,;:"
WINDOW_WORDS = 8
# Odd factor by which a window's word hashes are combined, modulo 2^64.
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def occurrences(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def repeated_window_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Words inside windows of ``size`` words that the text has twice or more."""
    count = len(words) - size + 1
    if count < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(count, np.uint64)
    for at in range(size):
        windows = windows * FACTOR + hashes[at : at + count]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


#: The statistics of :func:`form_statistics`, in order.
FORM_FIELDS = (
    "log_words",
    "word_length",
    "distinct_words",
    "top_word",
    "adjacent_repeats",
    "repeated_lines",
    "line_words",
    "symbols",
    "capitals",
    "digits",
    "marks",
    "exclamations",
    "bars",
    "brackets",
    "non_ascii",
    "compressed",
)
COMPRESSED_BYTES = 4096


def form_statistics(text: bytes) -> tuple[float, ...]:
    """Shares and means over the whole text; all 0 for a text without words.

    ``compressed`` is the mean share of its size that each block of the text
    keeps when compressed.
    """
    words = text.split()
    if not words:
        return (0.0,) * len(FORM_FIELDS)
    count, size = len(words), len(text)
    characters = size - occurrences(text, CONTINUATION)
    inked = characters - occurrences(text, WHITE)
    counts = Counter(words)
    lines = text.count(b"\n") + 1
    kept = sum(len(zlib.compress(text[at : at + COMPRESSED_BYTES], 1)) for at in range(0, size, COMPRESSED_BYTES))
    return (
        float(np.log1p(count)),
        inked / count,
        len(counts) / count,
        max(counts.values()) / count,
        sum(map(operator.eq, words, words[1:])) / count,
        repeated_lines(text) / lines,
        count / lines,
        occurrences(text, SYMBOLS) / inked,
        occurrences(text, CAPITALS) / inked,
        occurrences(text, DIGITS) / inked,
        occurrences(text, MARKS) / inked,
        text.count(b"!") / inked,
        text.count(b"|") / count,
        occurrences(text, b"<>{}[]()") / inked,
        1 - (size - occurrences(text, bytes(range(0x80, 0x100)))) / size,
        kept / size,
    )
