"""Small hand-checked inputs: statistics, scores, ranks, ties, word order, parsing.

Every input here is made up for the test. Expected scores were worked out from
the score formula by hand and are compared to 9 decimal places.
"""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from trilex.operators import counts, records, scoring, statistics

TRI_SCHEMA = "w1 string, w2 string, w3 string, n3 long"


@contextmanager
def many_partitions(spark, n):
    """Keep ``n`` shuffle partitions (no adaptive coalescing), so that small
    inputs still spread a context over several range partitions."""
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def trigrams(spark, rows):
    return spark.createDataFrame(rows, TRI_SCHEMA)


def scored(spark, rows):
    tri = trigrams(spark, rows)
    stats = statistics.trigram_statistics(tri)
    sc = scoring.score_trigrams(tri)
    out = stats.join(sc, ["w1", "w2", "w3"]).collect()
    return {(r.w1, r.w2, r.w3): r for r in out}


def check(result, expected):
    assert set(result) == set(expected)
    for key, (n3, c2, n2, c1, n1, c0, score) in expected.items():
        r = result[key]
        assert (r.n3, r.c2, r.n2, r.c1, r.n1, r.c0) == (n3, c2, n2, c1, n1, c0), key
        assert round(r.score, 9) == pytest.approx(score, abs=1e-9), key


def test_worked_example_from_lines(spark):
    lines = spark.createDataFrame(
        [
            (1, "danny went home\t1991\t5"),
            (2, "danny went home\t1992\t4"),
            (3, "danny went bowling\t1991\t3"),
            (4, "danny went bowling\t1992\t4"),
        ],
        "record_no long, line string",
    )
    tri = counts.trigram_counts(records.corpus_records(lines))
    uni = {r.word: r.n for r in counts.unigram_counts(tri).collect()}
    assert uni == {"bowling": 7, "danny": 16, "home": 9, "went": 16}
    assert counts.total_word_count(tri).first().c0 == 48
    terms = {(r.w3): r.score for r in scoring.trigram_term(tri).collect()}
    assert terms["home"] == pytest.approx(0.431764643, abs=1e-9)
    assert terms["bowling"] == pytest.approx(0.330254928, abs=1e-9)
    check(
        scored(spark, [tuple(r) for r in tri.collect()]),
        {
            ("danny", "went", "home"): (9, 16, 9, 16, 9, 48, 0.542243130),
            ("danny", "went", "bowling"): (7, 16, 7, 16, 7, 48, 0.419973897),
        },
    )


def test_every_statistic_distinct(spark):
    rows = [("a", "a", "a", 1), ("a", "b", "c", 4), ("a", "b", "d", 2), ("b", "c", "a", 5), ("x", "b", "c", 3)]
    check(
        scored(spark, rows),
        {
            ("a", "a", "a"): (1, 1, 1, 14, 14, 45, 0.688255346),
            ("a", "b", "c"): (4, 6, 7, 14, 12, 45, 0.604644811),
            ("a", "b", "d"): (2, 6, 2, 14, 2, 45, 0.261612053),
            ("b", "c", "a"): (5, 5, 5, 12, 14, 45, 0.838815862),
            ("x", "b", "c"): (3, 3, 7, 14, 12, 45, 0.835455128),
        },
    )


def test_total_beyond_32_bits(spark):
    check(
        scored(spark, [("a", "b", "c", 800000000)]),
        {("a", "b", "c"): (800000000,) * 5 + (2400000000, 0.998683142)},
    )


def test_context_scores_may_sum_above_one(spark):
    rows = [("a", "b", "c", 1000), ("a", "b", "d", 1), ("x", "b", "d", 1000000)]
    result = scored(spark, rows)
    check(
        result,
        {
            ("a", "b", "c"): (1000, 1001, 1000, 1001001, 1000, 3003003, 0.886967748),
            ("a", "b", "d"): (1, 1001, 1000001, 1001001, 1000001, 3003003, 0.355933707),
            ("x", "b", "d"): (1000000, 1000000, 1000001, 1001001, 1000001, 3003003, 0.997274221),
        },
    )
    assert result[("a", "b", "c")].score + result[("a", "b", "d")].score > 1


def test_staged_terms_equal_fused_score(spark):
    rows = [("a", "a", "a", 1), ("a", "b", "c", 4), ("a", "b", "d", 2), ("b", "c", "a", 5), ("x", "b", "c", 3)]
    tri = trigrams(spark, rows)
    merged = scoring.merge_partial_scores(
        scoring.trigram_term(tri),
        scoring.lower_order_term(tri, counts.unigram_counts(tri), counts.total_word_count(tri)),
    )
    fused = {(r.w1, r.w2, r.w3): r.score for r in scoring.score_trigrams(tri).collect()}
    for r in merged.collect():
        assert r.score == pytest.approx(fused[(r.w1, r.w2, r.w3)], abs=1e-15)


def test_reserved_word_is_a_plain_word(spark):
    rows = [("a", "*", "b", 2), ("a", "b", "c", 5), ("a", "b", "*", 3)]
    check(
        scored(spark, rows),
        {
            ("a", "*", "b"): (2, 2, 2, 5, 10, 30, 0.799421499),
            ("a", "b", "c"): (5, 8, 5, 10, 5, 30, 0.568849303),
            ("a", "b", "*"): (3, 8, 3, 10, 5, 30, 0.341224316),
        },
    )


@pytest.mark.parametrize(
    "line, expected",
    [
        ("a b c\t1991\t5\t2\t1", ("ok", "a", "b", "c", 5)),
        ("a b c\tnone\t5", ("ok", "a", "b", "c", 5)),
        ("a b c d\t1991\t2", ("ok", "a", "b", "c", 2)),
        ("a  b\t1991\t1", ("ok", "a", "", "b", 1)),
        (" a b\t1991\t1", ("ok", "", "a", "b", 1)),
        ("a b c \t1991\t7", ("ok", "a", "b", "c", 7)),
        ("a b c\t1991\t3000000000", ("ok", "a", "b", "c", 3000000000)),
        ("a b\t1991\t5", ("short_gram",)),
        ("a b \t1991\t5", ("short_gram",)),
        ("a b\t1991\tx", ("short_gram",)),
        ("", ("short_gram",)),
        ("\t\t", ("short_gram",)),
        ("a b  c\t1991\t1", ("empty_last_word",)),
        ("a b c\t1991", ("bad_count",)),
        ("a b c\t1991\t5.0", ("bad_count",)),
        ("a b c\t1991\t0", ("bad_count",)),
        ("a b c\t1991\t-5", ("bad_count",)),
        ("a b c\t1991\t 5", ("bad_count",)),
        ("a b c\t1991\t5\r", ("bad_count",)),
        ("a b c\t1991\t5,000", ("bad_count",)),
        ("a b c\t1991\t٥", ("bad_count",)),
        ("a b c\t1991\t99999999999999999999999", ("bad_count",)),
    ],
)
def test_line_validation(spark, line, expected):
    df = spark.createDataFrame([(1, line)], "record_no long, line string")
    r = records.classify_lines(df).first()
    if expected[0] == "ok":
        assert (r.reason, r.w1, r.w2, r.w3, r.n) == expected
    else:
        assert r.reason == expected[0]


def test_copies_count_once_and_rejects_split(spark):
    rows = [(1, "a b c\t1990\t2"), (1, "a b c\t1990\t2"), (2, "a b c\t1991\t3"), (3, "a b\t1990\t1")]
    lines = spark.createDataFrame(rows, "record_no long, line string")
    tri = counts.trigram_counts(records.corpus_records(lines)).collect()
    assert [(r.w1, r.w2, r.w3, r.n3) for r in tri] == [("a", "b", "c", 5)]
    rejects = records.rejected_lines(records.dedupe_records(lines)).collect()
    assert [(r.record_no, r.reason) for r in rejects] == [(3, "short_gram")]


def test_explode_counts_repeated_words(spark):
    tri = trigrams(spark, [("a", "a", "a", 2), ("a", "b", "c", 1)])
    rows = counts.explode_words(tri).where("w1 = 'a' and w2 = 'a'").collect()
    assert sorted((r.position, r.word, r.n3) for r in rows) == [(1, "a", 2), (2, "a", 2), (3, "a", 2)]
    uni = {r.word: r.n for r in counts.unigram_counts(tri).collect()}
    assert uni["a"] == 7
    assert sum(uni.values()) == counts.total_word_count(tri).first().c0


def test_missing_word_in_unigram_table_fails(spark):
    tri = trigrams(spark, [("a", "b", "c", 1)])
    unigrams = spark.createDataFrame([("a", 1), ("b", 1)], "word string, n long")
    with pytest.raises(Exception, match="missing from the unigram table"):
        statistics.with_word_counts(tri, unigrams).collect()
