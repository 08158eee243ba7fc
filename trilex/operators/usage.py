"""How the use of phrases spreads over time.

All of it starts from records that :func:`trilex.operators.records.dated_records` or
``usable_records`` give, once per record. Counts are summed per trigram and year (or
decade, or period) before anything else, so frequent words and phrases are small from then on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trilex.config import run_dir
from trilex.functions.order import with_sort_keys, words_keys
from trilex.operators.counts import WORDS
from trilex.plans.staging import stage


def usage_report(records: DataFrame) -> DataFrame:
    """Records, counts and distinct trigrams per decade and first word, with all subtotals.

    ``records`` has decade (null: undated), w1, w2, w3 and n. In a subtotal's row the column that it
    sums over is null and ``all_decades`` or ``all_words`` is true, which tells it
    from undated records.
    """
    trigrams = records.groupBy("decade", *WORDS).agg(F.count(F.lit(1)).alias("records"), F.sum("n").alias("n"))
    # a trigram counts once over all decades: where it is found first
    first = F.row_number().over(Window.partitionBy(*WORDS).orderBy("decade")) == 1
    cells = trigrams.withColumn("first", first).groupBy("decade", "w1").agg(
        F.sum("records").alias("records"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("here"), F.count_if("first").alias("new")
    )
    every = F.grouping("decade") == 1
    levels = cells.cube("decade", "w1").agg(
        every.alias("all_decades"), (F.grouping("w1") == 1).alias("all_words"), F.sum("records").alias("records"),
        F.sum("n").cast("long").alias("total_count"), F.when(every, F.sum("new")).otherwise(F.sum("here")).alias("distinct_trigrams"),
    )
    return levels.select("all_decades", "all_words", "decade", "w1", "records", "total_count", "distinct_trigrams")


def period_usage(records: DataFrame, periods: Sequence[tuple[int, int]]) -> DataFrame:
    """Counts of every trigram in each period (first and last year included), its share there and its lift.

    ``records`` has year, w1, w2, w3 and n. Periods may overlap: their bounds cut time into
    stretches, each record is counted in one of them, and a period adds up its
    stretches. Equal periods give one result. ``lift`` is the share in the period by the share in all years.
    """
    periods = sorted(set(periods))
    cuts = sorted({bound for first, last in periods for bound in (first, last + 1)})
    stretch = sum(((F.col("year") >= cut).cast("int") for cut in cuts), F.lit(0))
    counted = records.groupBy(*WORDS, stretch.alias("stretch")).agg(F.sum("n").cast("long").alias("n"))
    parts = F.collect_list(F.struct("stretch", "n")).alias("parts")
    trigrams = stage(counted.groupBy(*WORDS).agg(parts, F.sum("n").alias("all_n")), f"{run_dir(records.sparkSession, 'periods')}/trigrams")
    # stretch i begins at cut i - 1; stretch 0 lies before all periods
    held = [(first, last, cuts.index(first) + 1, cuts.index(last + 1) + 1) for first, last in periods if first <= last]
    counted = trigrams.select(F.inline("parts"))
    totals = {r.stretch: r.n for r in counted.groupBy("stretch").agg(F.sum("n").alias("n")).collect()}  # a row per stretch
    whole = sum(totals.values())
    within = lambda begin, end: F.aggregate(
        "parts", F.lit(0).cast("long"), lambda total, p: total + F.when(p["stretch"].between(begin, end - 1), p["n"]).otherwise(0)
    )
    found = F.array(*[
        F.struct(F.lit(first).alias("first_year"), F.lit(last).alias("last_year"),
                 F.lit(sum(totals.get(i, 0) for i in range(begin, end))).cast("long").alias("total"), within(begin, end).alias("n3"))
        for first, last, begin, end in held
    ]).cast("array<struct<first_year:int,last_year:int,total:bigint,n3:bigint>>")
    rows = trigrams.select(*WORDS, "all_n", F.inline(F.filter(found, lambda p: p["n3"] > 0)))
    share = F.col("n3") / F.col("total")
    return rows.select(
        "first_year", "last_year", *WORDS, "n3", share.alias("share"), (share / (F.col("all_n") / F.lit(whole))).alias("lift")
    )


def rising(records: DataFrame, span: int = 10, top: int = 100) -> DataFrame:
    """Per year with any record, the trigrams whose share rose most from one span of years to the next.

    ``records`` has year, w1, w2, w3 and n. A year looks back on ``span`` years up to itself
    and on as many before those; years without a record count as 0. Only shares that rose are
    listed, equal ones in word order. Columns: year, rank, w1, w2, w3, recent, before, rise.
    """
    yearly = records.groupBy(*WORDS, F.col("year").cast("int").alias("year")).agg(F.sum("n").alias("n"))
    parts = F.collect_list(F.struct("year", "n")).alias("parts")  # at most one for each year
    trigrams = stage(yearly.groupBy(*WORDS).agg(parts, F.sum("n").alias("all_n")), f"{run_dir(records.sparkSession, 'rising')}/trigrams")

    years = trigrams.select(F.inline("parts")).groupBy("year").agg(F.sum("n").alias("n"))  # as many rows as there are years
    over = lambda begin, end: F.coalesce(F.sum("n").over(Window.orderBy("year").rangeBetween(begin, end)), F.lit(0)).cast("long")
    years = years.select("year", over(1 - span, 0).alias("all_recent"), over(1 - 2 * span, -span).alias("all_before"))

    def risen(trigrams: DataFrame, years: DataFrame) -> DataFrame:
        # a trigram also rises in years without it, as long as its last record is in the recent span
        near = F.array_distinct(F.flatten(F.transform("parts", lambda p: F.sequence(p["year"], p["year"] + span - 1))))
        within = lambda begin, end: F.aggregate(
            "parts", F.lit(0).cast("long"), lambda total, p: total + F.when(p["year"].between(F.col("year") + begin, F.col("year") + end), p["n"]).otherwise(0)
        )
        spans = trigrams.select(*WORDS, "parts", "all_n", F.explode(near).alias("year")).join(F.broadcast(years), "year")
        spans = spans.where(F.col("all_n") / F.col("all_recent") >= F.col("least"))  # a rise is never more than that
        spans = spans.select(*WORDS, "year", "least", "all_recent", "all_before", within(1 - span, 0).alias("recent"), within(1 - 2 * span, -span).alias("before"))
        earlier = F.when(F.col("all_before") > 0, F.col("before") / F.col("all_before")).otherwise(0.0)
        return spans.withColumn("rise", F.col("recent") / F.col("all_recent") - earlier).where("rise > 0 and rise >= least")

    # what the top rows of some trigrams reach is a lower bound for the top rows of all, so
    # those of the most used ones spare sorting nearly everything else
    often = trigrams.agg(F.percentile_approx("all_n", 0.98, 1000).alias("often"))
    place = F.row_number().over(Window.partitionBy("year").orderBy(F.desc("rise")))
    some = risen(trigrams.join(F.broadcast(often), F.col("all_n") >= F.col("often")), years.withColumn("least", F.lit(0.0)))
    bounds = some.select("year", "rise").withColumn("place", place).where(F.col("place") == top).select("year", F.col("rise").alias("least"))
    bounds = stage(bounds, f"{run_dir(records.sparkSession, 'rising')}/bounds")
    close = risen(trigrams, years.join(F.broadcast(bounds), "year", "left").fillna(0.0, ["least"]))
    keyed, order, _ = with_sort_keys(close, [(F.col("rise"), False), *words_keys(*WORDS)])
    rank = F.row_number().over(Window.partitionBy("year").orderBy(*order))
    return keyed.withColumn("rank", rank).where(F.col("rank") <= top).select("year", "rank", *WORDS, "recent", "before", "rise")
