"""Minimal acyclic transducers: words in, integers out, suffixes shared.

Words are added in sorted order.  As soon as no later word can extend a
state, it is frozen: the smallest output below it moves up to the edge that
leads there, and a state equal to a frozen one is replaced by it.  What is
left is the smallest automaton for the words and their values.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

NO_WORD = -1


@dataclass
class Transducer:
    """States are numbered; state ``s`` owns the edges ``first[s]`` to ``first[s + 1]``."""

    first: np.ndarray
    labels: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    finals: np.ndarray
    root: int
    base: int


def compile_words(items: Iterable[tuple[bytes, int]], push: bool = True) -> Transducer:
    """A transducer for sorted, distinct ``(word, value)`` pairs, values from 0.

    With ``push`` false, outputs stay where words end.
    """
    known: dict[tuple, int] = {}

    def freeze(node: list) -> tuple[int, int]:
        final, edges = node
        outputs = [output for _, _, output in edges] + ([final] if final != NO_WORD else [])
        low = min(outputs, default=0) if push else 0
        state = (
            final - low if final != NO_WORD else NO_WORD,
            tuple((label, target, output - low) for label, target, output in edges),
        )
        return known.setdefault(state, len(known)), low

    path: list[list] = [[NO_WORD, []]]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            node = path.pop()
            path[-1][1].append((last[len(path) - 1], *freeze(node)))

    for word, value in items:
        shared = len(os.path.commonprefix([last, word]))
        close(shared)
        path.extend([NO_WORD, []] for _ in word[shared:])
        path[-1][0] = value
        last = word
    close(0)
    root, base = freeze(path[0])

    states = list(known)
    edges = [edge for _, own in states for edge in own]
    columns = np.array(edges, np.int32).reshape(-1, 3)
    return Transducer(
        first=np.cumsum([0, *(len(own) for _, own in states)]).astype(np.int32),
        labels=columns[:, 0].astype(np.uint8),
        targets=columns[:, 1].copy(),
        outputs=columns[:, 2].copy(),
        finals=np.array([final for final, _ in states], np.int32),
        root=root,
        base=base,
    )
