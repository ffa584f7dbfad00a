"""The most frequent space-separated words of a corpus."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipledger.llm.batches import map_rows
from zipledger.sources.storage import cut_lineage

# A task passes its counts on and starts afresh when it holds this many words.
MOST_HELD = 500_000


def frequent_words(docs: DataFrame, limit: int) -> list[str]:
    """At most ``limit`` words, the most frequent first, counted over all texts.

    Words of equal count are all among them or none is, so only the words
    returned reach the driver.

    Tasks pass on partial counts of all their words, which are then added up.
    Words of over 24 characters and the empty one are left out.
    """

    def count(rows: Iterable[tuple]) -> Iterator[tuple]:
        counts: Counter[str] = Counter()
        for (text,) in rows:
            counts.update(text.split(" "))
            if len(counts) > MOST_HELD:
                yield from counts.items()
                counts.clear()
        yield from counts.items()

    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    totals = map_rows(texts, count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = cut_lineage(totals.where("word != '' and length(word) <= 24"))
    # Many words share a count, so the table of counts stays small, however many words there are.
    so_far = F.sum("words").over(Window.orderBy(F.desc("n")))
    counts = words.groupBy("n").agg(F.count("*").alias("words")).withColumn("so_far", so_far)
    least = counts.where(F.col("so_far") <= limit).agg(F.min("n")).first()[0]
    top = words.where(F.col("n") >= least).collect() if least is not None else []
    return [row["word"] for row in sorted(top, key=lambda row: (-row["n"], row["word"]))]
