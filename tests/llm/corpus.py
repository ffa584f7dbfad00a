"""Small document tables built by the tests, with the odd rows every job must bear."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# Columns beside doc_id and text whose names clash with what jobs add.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, label string, ids int"

WORDS = "the of and sea river stone light été über 中文 a. b, 42 *** | x".split()


def documents(spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None) -> DataFrame:
    """One row per text; ids count from 0 unless given."""
    rows = [
        (doc_id, text, None, "s", None if text is None else len(text), "k", None, 1)
        for doc_id, text in zip(ids if ids is not None else range(len(texts)), texts)
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def invented_texts(seed: int, count: int) -> list[str | None]:
    """Random texts, some of which share long passages or repeat themselves, and odd ones."""
    chosen = random.Random(seed)

    def prose(words: int) -> str:
        return " ".join(chosen.choice(WORDS) + str(chosen.randrange(40)) for _ in range(words))

    passage = prose(60)
    texts: list[str | None] = [prose(chosen.randrange(1, 120)) for _ in range(count)]
    texts += [f"{prose(9)} {passage} {prose(7)}" for _ in range(4)]
    texts += [passage, passage, texts[0], texts[0], "again " * 200, "word", "", " ", "\n\t ", None, None]
    texts += ["long " + prose(20_000)]
    return texts


def plain(text: str | None) -> str:
    return text or ""
