"""Consistency checks between saved tables, run before a table is trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilex.operators.counts import WORDS


def unigram_table_check(saved_words: DataFrame, saved_total: DataFrame, computed_words: DataFrame, computed_total: DataFrame) -> DataFrame:
    """Compare a saved unigram table with word totals recomputed from trigrams.

    One row per word found in either (is_total false) plus one total row
    (word null, is_total true), with saved_n, computed_n and a status:
    ``match``, ``differs``, ``missing_in_table`` (computed, not saved) or
    ``not_in_trigrams`` (saved, not computed).
    """
    s = saved_words.select("word", F.col("n").alias("saved_n"))
    c = computed_words.select("word", F.col("n").alias("computed_n"))
    words = s.join(c, "word", "full_outer").select(
        "word", F.lit(False).alias("is_total"), "saved_n", "computed_n"
    )
    st = saved_total.agg(F.max("c0").alias("saved_n"), F.count(F.lit(1)).alias("_rows"))
    ct = computed_total.select(F.col("c0").alias("computed_n"))
    total = st.crossJoin(ct).select(
        F.lit(None).cast("string").alias("word"),
        F.lit(True).alias("is_total"),
        F.when(F.col("_rows") > 0, F.col("saved_n")).alias("saved_n"),
        "computed_n",
    )
    both = words.unionByName(total)
    status = (
        F.when(F.col("saved_n").isNull(), F.lit("missing_in_table"))
        .when(F.col("computed_n").isNull(), F.lit("not_in_trigrams"))
        .when(F.col("saved_n") == F.col("computed_n"), F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return both.select("*", status.alias("status"))


def partial_scores_check(scores: DataFrame, kinds: tuple[str, str] = ("trigram_term", "lower_order_term")) -> DataFrame:
    """Trigrams whose partial score lines are missing, repeated or NaN.

    ``scores`` holds w1, w2, w3, score and ``score_dir`` (which partial table
    the line came from). One row per trigram where either table has other
    than exactly one line for it, or a value is NaN.
    """
    first, second = kinds
    per = scores.groupBy(*WORDS).agg(
        F.count_if(F.col("score_dir") == first).cast("long").alias("trigram_term_lines"),
        F.count_if(F.col("score_dir") == second).cast("long").alias("lower_order_lines"),
        F.count_if(F.isnan("score")).cast("long").alias("nan_values"),
    )
    return per.where(
        (F.col("trigram_term_lines") != 1) | (F.col("lower_order_lines") != 1) | (F.col("nan_values") > 0)
    )
