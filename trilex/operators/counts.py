"""Sums: trigram counts, word totals, pair totals and the corpus total.

Every operator is a ``groupBy().agg(sum)``, so Spark runs a partial sum in
each map task before the shuffle and a final sum after it. A hot key (one word
or context holding a large share of the corpus) is reduced to one row per map
task before it moves, which keeps the reducers balanced.

``by`` names extra leading grouping columns (for example a decade), so one
plan computes an independent model per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = ("w1", "w2", "w3")


def trigram_counts(records: DataFrame, by: Sequence[str] = (), count: str = "n") -> DataFrame:
    """n3: each trigram's counts summed over years and records."""
    return records.groupBy(*by, *WORDS).agg(F.sum(count).cast("long").alias("n3"))


def explode_words(trigrams: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per word position (1, 2, 3) carrying the trigram's count."""
    return trigrams.select(
        *by,
        *WORDS,
        F.posexplode(F.array(*WORDS)).alias("position", "word"),
        "n3",
    ).select(*by, *WORDS, (F.col("position") + 1).cast("int").alias("position"), "word", "n3")


def unigram_counts(trigrams: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """U(w): a word's count over all three positions ('a a a' counts thrice)."""
    words = trigrams.select(*by, F.explode(F.array(*WORDS)).alias("word"), "n3")
    return words.groupBy(*by, "word").agg(F.sum("n3").cast("long").alias("n"))


def total_word_count(trigrams: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """c0 = 3 * sum(n3); one row (per group)."""
    return trigrams.groupBy(*by).agg((F.sum("n3") * 3).cast("long").alias("c0"))


def prefix_pair_counts(trigrams: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """c2: the total of each leading pair (w1, w2)."""
    return trigrams.groupBy(*by, "w1", "w2").agg(F.sum("n3").cast("long").alias("c2"))


def suffix_pair_counts(trigrams: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """n2: the total of each trailing pair (w2, w3)."""
    return trigrams.groupBy(*by, "w2", "w3").agg(F.sum("n3").cast("long").alias("n2"))
