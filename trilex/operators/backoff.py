"""The best next word where the model has never seen the last two words.

Without a trigram, a word's score is what the bigram and unigram evidence give
(``n3 = 0``). So it depends on the last word only, and of all words two can win:

- the best of the words that have followed the last word, or
- the most frequent word that has *not* followed it, as such words differ only in
  their frequency.

The second is the first gap that the followers leave in the list of all words by
frequency. It is found by counting: followers fall into blocks of the list, the first
block that isn't full holds the gap, and only there places are numbered. So neither a
cross join nor a sort of all followers of a common word is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trilex.config import run_dir
from trilex.functions import weights
from trilex.functions.order import word_sort_key, words_keys
from trilex.operators import counts, ranking
from trilex.plans.staging import stage

BLOCK = 4096


def frequency_list(unigrams: DataFrame) -> DataFrame:
    """Add ``place``: 1 for the most frequent word (word, n), equal counts in word order."""
    return ranking.with_position(unigrams, [(F.col("n"), False), *words_keys("word")], "place")


def lower_order_score(n2: Column, c1: Column, n1: str = "n1", c0: str = "c0") -> Column:
    """The model's score of a trigram that was never seen."""
    return weights.lower_order_term(
        n2, c1, n1, c0, weights.interpolation_weight(F.lit(0)), weights.interpolation_weight(n2)
    )


def _leading(places: DataFrame, order: str) -> DataFrame:
    """Per w2: how many of the distinct numbers in ``order`` are 0, 1, 2 ... without a gap."""
    number = F.row_number().over(Window.partitionBy("w2").orderBy(order)) - 1
    return places.select("w2", (F.col(order) == number).alias("_in_line")).groupBy("w2").agg(
        F.count_if("_in_line").alias("_leading")
    )


def first_gaps(followers: DataFrame, block: int = BLOCK) -> DataFrame:
    """(w2, place): the first place of the frequency list without a follower of w2.

    ``followers`` (w2, place) holds a pair once. It is read twice; pass a stored table.
    """
    cut = followers.select(
        "w2", F.floor((F.col("place") - 1) / block).alias("_block"), ((F.col("place") - 1) % block).alias("_within")
    )
    full = cut.groupBy("w2", "_block").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == block)
    skipped = _leading(full, "_block").withColumnRenamed("_leading", "_skipped")
    words = followers.select("w2").distinct().join(skipped, "w2", "left").select("w2", F.coalesce("_skipped", F.lit(0)).alias("_skipped"))
    inside = cut.join(words, "w2").where(F.col("_block") == F.col("_skipped"))
    return words.join(_leading(inside, "_within"), "w2", "left").select(
        "w2", (F.col("_skipped") * block + F.coalesce("_leading", F.lit(0)) + 1).alias("place")
    )


def best_unseen(last_words: DataFrame, trigrams: DataFrame, block: int = BLOCK) -> DataFrame:
    """(w2, word, score): the best next word after each last word, as if no trigram were known.

    One row per distinct w2 of ``last_words``, null and unknown words included, if there
    are trigrams at all. Equal scores go to the first word in word order. ``trigrams`` (w1,
    w2, w3, n3) is read several times; pass a stored table.
    """
    folder = run_dir(trigrams.sparkSession, "backoff")
    total = F.broadcast(counts.total_word_count(trigrams).where("c0 is not null"))
    words = stage(frequency_list(counts.unigram_counts(trigrams)), f"{folder}/words")
    last_words = stage(last_words.select("w2").distinct(), f"{folder}/last_words")
    known = words.select(F.col("word").alias("w2"), F.col("n").alias("c1")).join(last_words, "w2", "left_semi")
    pairs = stage(counts.suffix_pair_counts(trigrams).join(known, "w2"), f"{folder}/pairs")
    third = words.select(F.col("word").alias("w3"), F.col("n").alias("n1"), "place")
    followers = stage(pairs.join(third, "w3"), f"{folder}/followers")

    seen = followers.crossJoin(total).select("w2", F.col("w3").alias("word"), lower_order_score(F.col("n2"), F.col("c1")).alias("score"))
    gaps = first_gaps(followers, block).withColumnRenamed("w2", "_w2")
    places = last_words.join(gaps, F.col("w2") == F.col("_w2"), "left").select("w2", F.coalesce("place", F.lit(1)).alias("place"))
    by_place = words.select("place", "word", F.col("n").alias("n1"))
    unseen = places.join(by_place, "place").crossJoin(total).select(
        "w2", "word", lower_order_score(F.lit(0), F.lit(1)).alias("score")
    )
    order = F.struct(-F.col("score"), word_sort_key("word"))
    best = seen.unionByName(unseen).groupBy("w2").agg(F.min_by(F.struct("word", "score"), order).alias("_best"))
    return best.select("w2", "_best.word", "_best.score")
