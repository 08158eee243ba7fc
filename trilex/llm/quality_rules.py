"""Quality rules whose cutoffs are chosen by their risk of rejecting good text.

A rule rejects a document when a measure (mean word length, share of repeated
lines, ...) exceeds a cutoff. Documents that people labelled good serve as the
holdout. For each stratum and measure, the exact binomial tail tells how likely
so few false rejections would be if the cutoff's true false-rejection rate were
above the allowed one. The strictest cutoff for which this stays below the error
level is taken. As stricter cutoffs reject all that looser ones do, the cutoffs
of one measure can be tested from the loosest on without correction; over
strata and measures the error level is divided (Bonferroni). A stratum with too
few good documents gets no cutoff, so nothing is rejected there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trilex.llm.columns import SPACE, let

SYMBOLS = "#*$%&|<>"
MAX_BROADCAST_STRATA = 10_000
SPACES = " \t\n\x0b\f\r"

# Measures and the cutoffs tried for each, loosest last.
CUTOFFS = {
    "word_length": [4 + 0.25 * i for i in range(33)],
    "symbol_share": [0.05 * i for i in range(1, 41)],
    "repeated_line_share": [0.05 * i for i in range(1, 20)],
    "repeated_word_share": [0.05 * i for i in range(1, 20)],
}


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs again in the text.

    Windows are compared by 64-bit hashes. Only texts where some window recurs
    pay for sorting them.
    """

    def count(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

        def covered(h: Column) -> Column:
            placed = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

            def words_of(s: Column) -> Column:
                again = F.filter(
                    F.transform(
                        s,
                        lambda x, j: F.when(
                            (x["h"] == F.get(s, j - 1)["h"]) | (x["h"] == F.get(s, j + 1)["h"]), x["i"]
                        ),
                    ),
                    lambda i: i.isNotNull(),
                )
                return F.size(F.array_distinct(F.flatten(F.transform(again, lambda i: F.array(i, i + 1, i + 2)))))

            return let(placed, words_of)

        return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))

    return let(words, lambda w: F.when(F.size(w) < 4, 0).otherwise(count(w)))


def text_measures(text: Column) -> dict[str, Column]:
    """Counts over a whole text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACES, "") != "")
    counts = let(
        words,
        lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_window_words(w).cast("long").alias("again")),
    )
    return {
        "words": counts,
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "lines": let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"))),
    }


def measured(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """Counts of every document: doc_id, stratum, n_words, word_chars, n_symbols,
    n_lines (with a word), n_dup_lines, n_repeat_words."""
    rows = documents.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), *(
        c.alias(name) for name, c in text_measures(F.col("text")).items()
    ))
    return rows.select(
        "doc_id", "stratum", F.col("words.n").alias("n_words"), "word_chars", "n_symbols",
        F.col("lines.n").alias("n_lines"), F.col("lines.again").alias("n_dup_lines"),
        F.col("words.again").alias("n_repeat_words"),
    )


def risk_values() -> dict[str, Column]:
    """The measures that cutoffs apply to; null where a text has no words."""
    share = lambda a, b: F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))
    return {
        "word_length": share("word_chars", "n_words"),
        "symbol_share": share("n_symbols", "n_words"),
        "repeated_line_share": share("n_dup_lines", "n_lines"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
    }


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed term by term; 1 for k from the mean on."""
    odds = math.log(p / (1 - p))
    start = F.struct((n * math.log(1 - p)).alias("log_term"), F.exp(n * math.log(1 - p)).alias("total"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["log_term"] + F.log((n - i + 1) / i) + odds
        return let(term, lambda t: F.struct(t.alias("log_term"), (acc["total"] + F.exp(t)).alias("total")))

    steps = F.when(k >= 1, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.when(k >= n * p, 1.0).otherwise(F.aggregate(steps, start, add, lambda acc: acc["total"]))


def safe_cutoffs(good: DataFrame, strata: int, max_rejected: float = 0.01, error: float = 0.1) -> DataFrame:
    """The strictest safe cutoff per (stratum, measure) from documents labelled good.

    With probability ``1 - error`` no chosen cutoff rejects more than
    ``max_rejected`` of its stratum's good documents.
    """
    # values go to the number of cutoffs below them, so the table shrinks to counts at once
    level = lambda value, cuts: F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < value))
    cells = F.array(*(
        F.struct(F.lit(name).alias("measure"), F.when(value.isNull(), 0).otherwise(level(value, CUTOFFS[name])).alias("level"))
        for name, value in risk_values().items()
    ))
    counts = good.select("stratum", F.inline(cells)).groupBy("stratum", "measure", "level").agg(F.count(F.lit(1)).alias("n"))
    tallies = counts.groupBy("stratum", "measure").agg(
        F.sum("n").alias("n"), F.collect_list(F.struct("level", "n")).alias("levels")
    )
    cuts = F.create_map(*(x for name, c in CUTOFFS.items() for x in (F.lit(name), F.array(*map(F.lit, c)))))
    tried = tallies.select(
        "stratum", "measure", "n", "levels", F.posexplode(cuts[F.col("measure")]).alias("place", "cutoff")
    )
    above = F.aggregate(
        F.filter("levels", lambda x: x["level"] > F.col("place")), F.lit(0).cast("long"), lambda a, x: a + x["n"]
    )
    tail = binomial_tail(F.col("n"), F.col("rejected"), max_rejected)
    return (
        tried.withColumn("rejected", above)
        .where(tail <= error / (len(CUTOFFS) * max(strata, 1)))
        .groupBy("stratum", "measure")
        .agg(F.min("cutoff").alias("cutoff"))
    )


def judge(measures: DataFrame, labels: DataFrame, max_rejected: float = 0.01, error: float = 0.1) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the measures of documents.

    ``base_failed``: fewer than 50 words, or over half of the words in repeated
    windows. ``kept`` is false for those and for documents above a safe cutoff of
    their stratum. A document counts as good if it has labels and all say 1;
    labels without a document and documents without labels play no part in the
    choice. ``measures`` is read twice; pass a stored table.
    """
    good = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    strata = measures.agg(F.count_distinct("stratum")).first()[0]
    cutoffs = safe_cutoffs(measures.join(good, "doc_id", "left_semi"), strata, max_rejected, error)
    wide = cutoffs.groupBy("stratum").agg(*(
        F.min(F.when(F.col("measure") == name, F.col("cutoff"))).alias(f"max_{name}") for name in CUTOFFS
    ))
    too_high = F.lit(False)
    for name, value in risk_values().items():
        too_high = too_high | F.coalesce(value > F.col(f"max_{name}"), F.lit(False))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        measures.join(F.broadcast(wide) if strata <= MAX_BROADCAST_STRATA else wide, "stratum", "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~too_high)
        .drop(*(f"max_{name}" for name in CUTOFFS))
    )
