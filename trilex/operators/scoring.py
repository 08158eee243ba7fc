"""Interpolation weights, the two partial scores, their merge and the full score.

The score is split the way a staged build splits it: a trigram term (needs only
the leading-pair total) and a lower-order term (needs the trailing-pair total,
word totals and the corpus total). :func:`score_trigrams` computes both in one
plan as columns, which equals merging the two partial tables but needs no
extra shuffle for the merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilex.functions import weights
from trilex.operators import statistics

WORDS = ("w1", "w2", "w3")


def with_weights(df: DataFrame) -> DataFrame:
    """Add k3 = k(n3) and k2 = k(n2)."""
    return df.withColumn("k3", weights.interpolation_weight("n3")).withColumn(
        "k2", weights.interpolation_weight("n2")
    )


def trigram_term(trigrams: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(w1, w2, w3, score): the weighted trigram relative frequency."""
    df = statistics.with_prefix_count(trigrams, by)
    df = df.withColumn("k3", weights.interpolation_weight("n3"))
    return df.select(*by, *WORDS, weights.trigram_term().alias("score"))


def lower_order_term(
    trigrams: DataFrame, unigrams: DataFrame, total: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """(w1, w2, w3, score): weighted bigram plus unigram evidence.

    Word totals and c0 come from the given unigram table and total, which lets
    this run against a saved unigram table.
    """
    pairs = statistics.lower_order_pairs(trigrams, unigrams, by)
    df = trigrams.join(pairs, [*by, "w2", "w3"])
    df = with_weights(statistics.with_total(df, total, by))
    return df.select(*by, *WORDS, weights.lower_order_term().alias("score"))


def merge_partial_scores(*scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the partial scores of each trigram over all inputs (a NaN stays NaN)."""
    union = scores[0]
    for other in scores[1:]:
        union = union.unionByName(other)
    return union.groupBy(*by, *WORDS).agg(F.sum("score").alias("score"))


def scored_statistics(trigrams: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """All statistics plus weights and the score of every trigram."""
    return score_statistics(statistics.trigram_statistics(trigrams, by))


def score_statistics(df: DataFrame) -> DataFrame:
    """Add the weights and the score to rows with n3, c2, n2, c1, n1 and c0."""
    return with_weights(df).withColumn("score", weights.trigram_term() + weights.lower_order_term())


def score_trigrams(trigrams: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(w1, w2, w3, score) of every observed trigram, unranked."""
    return scored_statistics(trigrams, by).select(*by, *WORDS, "score")
