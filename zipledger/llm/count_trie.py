"""Finding words one edit apart in a trie of letter-group counts.

Letters fall into a few groups, and a word is described by how many letters of
each group it has.  The trie branches on the first group's count, then on the
second's, and so on.  One inserted letter is a surplus of one, a deleted one a
deficit of one, and a replaced one at most one of each.  A search goes down
with a budget of one surplus and one deficit, and compares letters only in the
leaves it reaches.

Once the budget is spent, only one leaf can match, and its number tells where
it is.  Two words are near in both directions, so each pair is found from one
side only: the side that spends a surplus, and spends it first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

GROUPS = 23
# What a letter of each group adds to the number of a leaf.  Leaves that share
# a number by chance cost comparisons but lose nothing.
STEPS = [pow(1_000_003, group, (1 << 61) - 1) for group in range(GROUPS)]


def letter_counts(word: str) -> list[int]:
    """Letters of ``word`` in each group.

    Letters 23 code points apart share a group.  The first groups have frequent
    letters, so that the upper branches are many and alike in size.
    """
    counts = [0] * GROUPS
    for letter in word:
        counts[(ord(letter) - ord("r")) % GROUPS] += 1
    return counts


def one_edit_apart(one: str, other: str) -> bool:
    """Whether inserting, deleting or replacing one code point turns ``one`` into ``other``."""
    longer, shorter = (one, other) if len(one) >= len(other) else (other, one)
    if one == other or len(longer) - len(shorter) > 1:
        return False
    same = 0
    while same < len(shorter) and longer[same] == shorter[same]:
        same += 1
    return longer[same + 1 :] == shorter[same + (len(longer) == len(shorter)) :]


def reachable_counts(counts: list[int]) -> Iterator[list[int]]:
    """The first groups' counts of all words that a word with ``counts`` may find."""
    yield counts
    for more in range(len(counts)):
        raised = [*counts[:more], counts[more] + 1, *counts[more + 1 :]]
        yield raised
        for fewer in range(more + 1, len(counts)):
            if counts[fewer]:
                yield [*raised[:fewer], counts[fewer] - 1, *raised[fewer + 1 :]]


class CountTrie:
    def __init__(self, words: Iterable[str]):
        self.root: dict[int, dict] = {}
        self.leaves: dict[int, list[str]] = {}
        for word in words:
            node, leaf = self.root, 0
            for count, step in zip(letter_counts(word), STEPS):
                node = node.setdefault(count, {})
                leaf += count * step
            self.leaves.setdefault(leaf, []).append(word)

    def near(self, word: str) -> list[str]:
        """The words one edit from ``word`` that do not find it themselves."""
        counts = letter_counts(word)
        own = sum(count * step for count, step in zip(counts, STEPS))
        reached = [other for other in self.leaves.get(own, ()) if word < other]
        node = self.root
        for level, count in enumerate(counts):
            below, leaf = node.get(count + 1), own + STEPS[level]
            for later in range(level + 1, GROUPS):
                if below is None:
                    break
                if counts[later] - 1 in below:
                    reached += self.leaves.get(leaf - STEPS[later], ())
                below = below.get(counts[later])
            if below is not None:
                reached += self.leaves.get(leaf, ())
            node = node.get(count)
            if node is None:
                break
        # One edit leaves the first or the last half as it is.
        half = len(word) // 2
        start, end = word[:half], word[len(word) - half :]
        return [
            other
            for other in reached
            if (other.startswith(start) or other.endswith(end)) and one_edit_apart(word, other)
        ]
