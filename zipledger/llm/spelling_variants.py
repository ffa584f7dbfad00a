"""Grouping the spelling variants of a corpus's words.

Words are runs of Latin letters, counted over all texts.  A word whose near
word, one edit apart, is far more frequent is taken for a variant of it; its
*form* is the most frequent near word.  Following forms leads to the *root*.

Near words are found with a :mod:`count_trie`.  Its upper branches are dealt
to different tasks: every word lives in one branch and visits those where it
may find near words.  Crowded branches are split, and visitors go to all
parts.

Only A-Z are lower-cased.  Texts may be null, empty or very long, and repeated
rows count each.  Further columns are ignored, an empty table gives no words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipledger.llm.batches import map_rows
from zipledger.llm.count_trie import CountTrie, letter_counts, reachable_counts
from zipledger.sources.storage import cut_lineage

LETTER_RUN = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LETTERS = 6
LEAST_USES = 5
# A form is at least so many times as frequent as its variant.
TIMES_AS_FREQUENT = 5
# Letter groups whose counts name a branch, and the largest count told apart.
BRANCH_GROUPS = 4
LARGEST_COUNT = 63
# Words of one branch that a single task holds.
MOST_TOGETHER = 20_000
WORDS_PER_TASK = 5000
# A task passes its counts on and starts afresh when it holds this many pieces of text.
MOST_COUNTED = 500_000
ASCII_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def word_uses(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_uses: int = LEAST_USES) -> DataFrame:
    """``word, n`` of the words that are long and frequent enough."""

    def count(rows: Iterable[tuple]) -> Iterator[tuple]:
        # Runs never cross white space, so equal pieces are taken apart once.
        pieces: Counter[str] = Counter()
        for (text,) in rows:
            pieces.update(text.split())
            if len(pieces) > MOST_COUNTED:
                yield from long_words(pieces)
                pieces.clear()
        yield from long_words(pieces)

    def long_words(pieces: Counter[str]) -> Iterator[tuple]:
        uses: Counter[str] = Counter()
        for piece, n in pieces.items():
            for word in LETTER_RUN.findall(piece):
                if len(word) >= least_letters:
                    uses[word.translate(ASCII_LOWER)] += n
        return iter(uses.items())

    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")))
    totals = map_rows(texts, count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return totals.where(F.col("n") >= least_uses)


def branch(counts: list[int]) -> int:
    """The number of the trie's branch for the first groups' counts."""
    return sum(min(count, LARGEST_COUNT) * (LARGEST_COUNT + 1) ** at for at, count in enumerate(counts))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, near, near_n``: how many near words each one has, and the most frequent."""

    def deal(rows: Iterable[tuple]) -> Iterator[tuple]:
        for word, n in rows:
            counts = letter_counts(word)[:BRANCH_GROUPS]
            yield word, n, branch(counts), list({branch(reachable) for reachable in reachable_counts(counts)})

    dealt = cut_lineage(map_rows(words.select("word", "n"), deal, "word string, n long, home long, visited array<long>"))
    places = F.transform("visited", lambda visited: F.struct(F.lit(True).alias("visits"), visited.alias("branch")))
    home = F.array(F.struct(F.lit(False).alias("visits"), F.col("home").alias("branch")))
    present = dealt.select("word", "n", F.inline(F.concat(home, places)))
    needed = F.ceil(F.count("*") / MOST_TOGETHER).alias("parts")
    parts = cut_lineage(dealt.groupBy(F.col("home").alias("branch")).agg(needed))
    every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    own = F.array(F.pmod(F.xxhash64("word"), F.col("parts")))
    placed = present.join(parts, "branch").withColumn("part", F.explode(F.when(F.col("visits"), every).otherwise(own)))

    def search(rows: Iterable[tuple]) -> Iterator[tuple]:
        for _, together in groupby(rows, itemgetter(0, 1)):
            uses: dict[str, int] = {}
            # Near words so far of the words that live here, and the best of them.
            found: dict[str, tuple[int, int, str]] = {}
            trie = None
            for *_, visits, word, n in together:
                if not visits:
                    uses[word] = n
                    continue
                trie = trie or CountTrie(uses)
                near = trie.near(word)
                if near:
                    yield word, len(near), *min((-uses[other], other) for other in near)
                for other in near:
                    count, *best = found.get(other, (0, -n, word))
                    found[other] = (count + 1, *min(tuple(best), (-n, word)))
            yield from ((word, *best) for word, best in found.items())

    # Few bytes take long to search, so the number of tasks follows the words.
    tasks = math.ceil(words.count() / WORDS_PER_TASK) or 1
    keyed = placed.select("branch", "part", "visits", "word", "n").repartition(tasks, "branch", "part")
    found = map_rows(
        keyed.sortWithinPartitions("branch", "part", "visits"), search, "word string, n_near long, less long, near string"
    )
    best = F.min(F.struct("less", "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.near", (-F.col("best.less")).alias("near_n")
    )


def with_roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for words with a ``form``: the last word that forms lead to.

    Each round doubles the steps taken.  A form is far more frequent than its
    variant, so paths are short and never lead back.
    """
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = cut_lineage(roots.join(further, "root", "left"))
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where("further is not null").isEmpty():
            return roots


def spelling_variants(
    docs: DataFrame,
    least_letters: int = LEAST_LETTERS,
    least_uses: int = LEAST_USES,
    times_as_frequent: int = TIMES_AS_FREQUENT,
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word that is long and frequent enough.

    ``n_near`` counts near words.  ``form`` is the one of most uses, ties to
    the smallest in code-point order, if it has ``times_as_frequent`` as many
    uses as the word; else it is null, and the word is its own root.
    """
    words = cut_lineage(word_uses(docs, least_letters, least_uses))
    frequent = F.col("near_n") >= times_as_frequent * F.col("n")
    known = cut_lineage(
        words.join(near_words(words), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, F.col("near")).alias("form"),
            F.when(frequent, F.col("near_n")).alias("form_n"),
        )
    )
    roots = with_roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
