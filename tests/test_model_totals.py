"""Totals of trigrams, and how often the trigrams move for them."""

import re

import pytest
from pyspark.sql import functions as F

from trilex.operators import scoring, statistics
from trilex.plans.staging import stage


def trigrams(spark, path):
    """Every tenth trigram has the middle word "the"."""
    middle = F.when(F.col("id") % 10 == 0, F.lit("the")).otherwise(F.concat(F.lit("m"), (F.col("id") % 50).cast("string")))
    word = lambda k: F.concat(F.lit("w"), (F.col("id") % k).cast("string"))
    rows = spark.range(3000).select(word(7).alias("w1"), middle.alias("w2"), word(2999).alias("w3"), (F.col("id") % 5 + 1).alias("n3"))
    return stage(rows.groupBy("w1", "w2", "w3").agg(F.sum("n3").alias("n3")), str(path))


@pytest.mark.parametrize("fewest", [100, 10_000])
def test_totals_are_the_same_with_and_without_common_words(spark, tmp_path, monkeypatch, fewest):
    monkeypatch.setattr(statistics, "FEWEST_COMMON", fewest)
    tri = trigrams(spark, tmp_path / "trigrams")
    assert {r.w2 for r in statistics.common_middle_words(tri).collect()} == ({"the"} if fewest == 100 else set())
    rows = [tuple(r) for r in tri.select("w1", "w2", "w3", "n3").collect()]
    total = lambda places: lambda *key: sums[places, key]
    sums: dict = {}
    for *words, n in rows:
        for places in ((0, 1), (1, 2)):
            key = places, tuple(words[p] for p in places)
            sums[key] = sums.get(key, 0) + n
        for w in words:
            sums["word", (w,)] = sums.get(("word", (w,)), 0) + n
    c2, n2, u = total((0, 1)), total((1, 2)), total("word")
    want = {(a, b, c, n, c2(a, b), n2(b, c), u(b), u(c), 3 * sum(r[3] for r in rows)) for a, b, c, n in rows}
    got = [tuple(r) for r in statistics.trigram_statistics(tri).collect()]
    assert len(got) == len(rows) and set(got) == want


def test_trigrams_without_common_words_move_twice(spark, tmp_path):
    plan = scoring.score_trigrams(trigrams(spark, tmp_path / "trigrams"))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(w2", plan)) <= 2
    assert not re.search(r"Exchange hashpartitioning\(w1", plan)
