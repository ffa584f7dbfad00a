"""Hashes of all windows of a text, and the places that stand for them.

A text is a sequence of tokens, bytes or words; a window is a fixed number of
consecutive tokens.  Every window has a *mark*: the smallest hash among the
shorter strings in it.  Equal windows have equal marks, wherever they stand,
and neighbouring windows mostly owe theirs to the same place.  So a text falls
into a few *runs* of windows, and only runs with equal marks can hold equal
windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
INVERSE = pow(FACTOR, -1, 1 << 64)


def random_values(seed: int, count: int = 256) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 1 << 64, count, np.uint64)


FIRST_VALUES, SECOND_VALUES = random_values(1), random_values(2)


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count - 1``, modulo 2^64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


class Powers:
    """Powers of the factor and of its inverse, as many as the longest text needed."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def grow(self, count: int) -> None:
        if len(self.up) < count:
            self.up, self.down = powers(FACTOR, 2 * count), powers(INVERSE, 2 * count)


POWERS = Powers()


@dataclass
class Tokens:
    """A text's bytes with the first and the end byte of every token."""

    content: bytes
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)


def byte_tokens(text: bytes) -> Tokens:
    places = np.arange(len(text) + 1)
    return Tokens(text, places[:-1], places[1:])


def word_tokens(text: bytes) -> Tokens:
    """Words between ASCII white space, joined by one space."""
    content = b" ".join(text.split())
    spaces = np.flatnonzero(np.frombuffer(content, np.uint8) == 0x20)
    if not content:
        return Tokens(content, spaces, spaces)
    return Tokens(content, np.append(0, spaces + 1), np.append(spaces, len(content)))


class SpanHasher:
    """Hashes of any spans of one text in constant time each."""

    def __init__(self, tokens: Tokens, values: np.ndarray = FIRST_VALUES):
        self.tokens = tokens
        size = len(tokens.content)
        POWERS.grow(size + 1)
        self.sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[np.frombuffer(tokens.content, np.uint8)] * POWERS.up[:size], out=self.sums[1:])

    def spans(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of the tokens ``first`` to ``last``, both included."""
        begin, end = self.tokens.starts[first], self.tokens.ends[last]
        return (self.sums[end] - self.sums[begin]) * POWERS.down[begin]

    def windows(self, size: int) -> np.ndarray:
        """Hash of every window of ``size`` tokens."""
        count = max(0, len(self.tokens) - size + 1)
        begin, end = self.tokens.starts[:count], self.tokens.ends[size - 1 :][:count]
        return (self.sums[end] - self.sums[begin]) * POWERS.down[begin]


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbouring values."""
    covered = 1
    while covered < size:
        shift = min(covered, size - covered)
        values = np.minimum(values[:-shift], values[shift:])
        covered += shift
    return values


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Scrambled, so that the smallest is not the smallest by content."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


# Low bits of a hash that make room for its position in the text.
PLACE_BITS = 24


def marked_runs(hasher: SpanHasher, window: int, inner: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that owe their mark to one place: ``mark``, first and last window.

    The mark is the smallest hash of ``inner`` tokens within the window, the
    leftmost among equals.  Texts may have up to 2^24 tokens.
    """
    if len(hasher.tokens) < window:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none
    hashes = mixed(hasher.windows(inner))
    low = np.uint64((1 << PLACE_BITS) - 1)
    placed = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    places = (sliding_minimum(placed, window - inner + 1) & low).astype(np.int64)
    first = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
    return hashes[places[first]], first, np.append(first[1:], len(places)) - 1
