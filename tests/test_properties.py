"""Laws the statistics and scores obey on any input, checked on generated tables.

The generated word tables are made up for the test.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trilex.operators import counts, records, scoring, statistics

WORDS = st.sampled_from(["a", "b", "c", "*", "", "א", "\U0001F600"])
ROWS = st.lists(st.tuples(WORDS, WORDS, WORDS, st.integers(1, 10**6)), min_size=1, max_size=25)
SCHEMA = "w1 string, w2 string, w3 string, n3 long"


def summed(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return df.groupBy("w1", "w2", "w3").agg(F.sum("n3").alias("n3"))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(ROWS)
def test_statistics_laws(spark, rows):
    tri = summed(spark, rows)
    total = sum(r[3] for r in rows)
    uni = counts.unigram_counts(tri).agg(F.sum("n")).first()[0]
    c0 = counts.total_word_count(tri).first().c0
    assert uni == c0 == 3 * total
    assert counts.prefix_pair_counts(tri).agg(F.sum("c2")).first()[0] == total
    assert counts.suffix_pair_counts(tri).agg(F.sum("n2")).first()[0] == total
    for r in statistics.trigram_statistics(tri).collect():
        assert r.n3 <= r.c2 and r.n3 <= r.n2 <= r.c1
    fused = {(r.w1, r.w2, r.w3): r.score for r in scoring.score_trigrams(tri).collect()}
    assert all(0 < s < 1 for s in fused.values())
    merged = scoring.merge_partial_scores(
        scoring.trigram_term(tri),
        scoring.lower_order_term(tri, counts.unigram_counts(tri), counts.total_word_count(tri)),
    )
    for r in merged.collect():
        assert abs(r.score - fused[(r.w1, r.w2, r.w3)]) < 1e-12


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(1, 50), st.integers(1900, 2008)), min_size=1, max_size=20))
def test_counts_do_not_depend_on_how_years_split_them(spark, rows):
    # the same total per trigram, once as one line and once spread over years
    lines = [(i, f"{w} x y\t{year}\t{n}") for i, (w, n, year) in enumerate(rows)]
    totals: dict = {}
    for w, n, _ in rows:
        totals[w] = totals.get(w, 0) + n
    merged = [(1000 + i, f"{w} x y\t1999\t{n}") for i, (w, n) in enumerate(totals.items())]
    a = spark.createDataFrame(lines, "record_no long, line string")
    b = spark.createDataFrame(merged, "record_no long, line string")
    got_a = {r.w1: r.n3 for r in counts.trigram_counts(records.corpus_records(a)).collect()}
    got_b = {r.w1: r.n3 for r in counts.trigram_counts(records.corpus_records(b)).collect()}
    assert got_a == got_b == totals
