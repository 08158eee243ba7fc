"""Putting totals next to the trigrams they describe.

Both pairs of a trigram hold its middle word. So trigrams are moved once by that word,
and windows give both pair totals where they lie. That would send every trigram of a
common middle word to one task. Those few words are counted first, and their trigrams get
totals by joins: a pair total is computed once per pair by a partial-then-final sum, stored,
and joined back on the pair, which lets adaptive execution split a skewed partition of the
trigram side and replicate the matching pair row. Word totals are stored for the same reason:
a common word is in many pairs.

The corpus total is one row (per group), so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trilex.config import run_dir
from trilex.operators import counts
from trilex.plans.staging import stage

# A middle word is common if more trigrams hold it than a task should get: a 200th of all, within these bounds.
COMMON_SHARE, FEWEST_COMMON, MOST_RARE = 200, 10_000, 4_000_000
BROADCAST_WORDS = 1_000_000


def _missing(word_col: str) -> Column:
    return F.raise_error(
        F.concat(F.lit("word missing from the unigram table: "), F.col(word_col))
    )


def _stored(totals: DataFrame) -> DataFrame:
    """Totals written to a table first. Adaptive execution splits a hot key's rows only if
    both sides of the join are plain shuffles; an aggregate would keep them in one task."""
    return stage(totals, f"{run_dir(totals.sparkSession, 'totals')}/counts")


def with_prefix_count(trigrams: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add c2, the total of the trigram's leading pair."""
    return trigrams.join(_stored(counts.prefix_pair_counts(trigrams, by)), [*by, "w1", "w2"])


def with_suffix_count(trigrams: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add n2, the total of the trigram's trailing pair."""
    return trigrams.join(_stored(counts.suffix_pair_counts(trigrams, by)), [*by, "w2", "w3"])


def with_word_counts(df: DataFrame, unigrams: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add c1 = U(w2) and n1 = U(w3) from a unigram table (word, n).

    A w2 or w3 without a row fails the job: a saved table that does not
    describe these trigrams must not yield scores.
    """
    u2 = unigrams.select(*by, F.col("word").alias("w2"), F.col("n").alias("c1"))
    u3 = unigrams.select(*by, F.col("word").alias("w3"), F.col("n").alias("n1"))
    out = df.join(u2, [*by, "w2"], "left").join(u3, [*by, "w3"], "left")
    return out.withColumn("c1", F.coalesce("c1", _missing("w2"))).withColumn(
        "n1", F.coalesce("n1", _missing("w3"))
    ).select(*df.columns, "c1", "n1")


def with_total(df: DataFrame, total: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add c0 from a total table holding one row (per group); without groups any other number of rows fails."""
    if not by:
        one = total.agg(F.count(F.lit(1)).alias("_totals"), F.max("c0").alias("c0"))
        wrong = F.raise_error(F.lit("the unigram table must hold exactly one total"))
        checked = F.when(F.col("_totals") == 1, F.col("c0")).otherwise(wrong)
        return df.crossJoin(F.broadcast(one)).withColumn("c0", checked).drop("_totals")
    return df.join(F.broadcast(total.select(*by, "c0")), list(by))


def lower_order_pairs(trigrams: DataFrame, unigrams: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(w2, w3, n2, c1, n1): everything the lower-order term needs but n3 and c0."""
    pairs = counts.suffix_pair_counts(trigrams, by)
    return with_word_counts(pairs, unigrams, by)


def common_middle_words(trigrams: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The middle words (per group) of too many trigrams for one task; a few hundred at most, unless the table is huge."""
    rows = trigrams.groupBy(*by, "w2").agg(F.count(F.lit(1)).alias("_rows"))
    limit = trigrams.agg(F.greatest(F.lit(FEWEST_COMMON), F.least(F.lit(MOST_RARE), F.count(F.lit(1)) / COMMON_SHARE)).alias("_limit"))
    return rows.crossJoin(F.broadcast(limit)).where(F.col("_rows") > F.col("_limit")).select(*by, "w2")


def _totals_in_place(trigrams: DataFrame, unigrams: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add c2, n2, c1 and n1 to trigrams without common middle words."""
    u2 = unigrams.select(*by, F.col("word").alias("w2"), F.col("n").alias("c1"))
    u3 = unigrams.select(*by, F.col("word").alias("w3"), F.col("n").alias("n1"))
    if unigrams.count() <= BROADCAST_WORDS:
        u3 = F.broadcast(u3)  # or the trigrams would move for it
    total = lambda *pair: F.sum("n3").over(Window.partitionBy(*by, *pair)).cast("long")
    moved = trigrams.join(u3, [*by, "w3"], "left").repartition(*by, "w2")
    return moved.withColumn("c2", total("w2", "w1")).withColumn("n2", total("w2", "w3")).join(u2, [*by, "w2"])


def _totals_by_joins(trigrams: DataFrame, unigrams: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add c2, n2, c1 and n1 to trigrams whose middle words may be in any number of them."""
    return with_prefix_count(trigrams, by).join(lower_order_pairs(trigrams, unigrams, by), [*by, "w2", "w3"])


def statistics_in_parts(trigrams: DataFrame, by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame | None]:
    """The rows of :func:`trigram_statistics` in two tables.

    The first has all trigrams of a middle word (per group) in one partition, so that what
    follows per context needs no other move. The second has those of common middle words;
    it is None if there are none.
    """
    unigrams = _stored(counts.unigram_counts(trigrams, by))
    total = _stored(counts.total_word_count(trigrams, by))
    common = _stored(common_middle_words(trigrams, by))

    def whole(stats: DataFrame) -> DataFrame:
        # a pair total also counts rows that lack the third word, but such a row is no trigram
        rows = stats.where(F.col("w1").isNotNull() & F.col("w3").isNotNull())
        return with_total(rows, total, by).select(*by, "w1", "w2", "w3", "n3", "c2", "n2", "c1", "n1", "c0")

    if common.isEmpty():
        return whole(_totals_in_place(trigrams, unigrams, by)), None
    held = [*by, "w2"]
    rare = trigrams.join(F.broadcast(common), held, "left_anti")
    often = trigrams.join(F.broadcast(common), held, "left_semi")
    return whole(_totals_in_place(rare, unigrams, by)), whole(_totals_by_joins(often, unigrams, by))


def trigram_statistics(trigrams: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every trigram with n3, c2, n2, c1, n1 and c0, all derived from the trigrams."""
    rare, common = statistics_in_parts(trigrams, by)
    return rare if common is None else rare.unionByName(common)
