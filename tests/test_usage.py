"""Usage over time against plain sums. All records are made up for the test."""

import random
from collections import Counter

import pytest

from trilex.operators import usage

RECORDS = "record_no long, w1 string, w2 string, w3 string, n long, year int"
WORDS = "w1 string, w2 string, w3 string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    years = [1500, 1501, 1504, 1519, 1520, 1531, 1560, 1561, 1999]  # with gaps longer and shorter than a span
    return [(i, rng.choice("ab*"), "x", rng.choice("cdefg"), rng.choice([1, 2, 50]), rng.choice(years)) for i in range(120)]


def test_rising_counts_missing_years_as_zero(spark, rows):
    got = usage.rising(spark.createDataFrame(rows, RECORDS), span=10, top=4).collect()
    want = []
    for year in sorted({r[5] for r in rows}):
        recent, before = Counter(), Counter()
        for _, *gram, n, y in rows:
            if year - 9 <= y <= year:
                recent[tuple(gram)] += n
            if year - 19 <= y <= year - 10:
                before[tuple(gram)] += n
        total = sum(before.values())
        rises = {g: recent[g] / sum(recent.values()) - (before[g] / total if total else 0) for g in recent}
        best = sorted((g for g in rises if rises[g] > 0), key=lambda g: (-rises[g], [(w != "*", w) for w in g]))[:4]
        want += [(year, i + 1, *g, recent[g], before[g], rises[g]) for i, g in enumerate(best)]
    assert sorted(tuple(r) for r in got) == want


def test_a_period_does_not_depend_on_the_others(spark, rows):
    records = spark.createDataFrame(rows, RECORDS)
    periods = [(1500, 1520), (1501, 1501), (1510, 1999), (1600, 1700), (1999, 1500)]
    together = sorted(tuple(r) for r in usage.period_usage(records, periods).collect())
    alone = sorted(tuple(r) for p in periods for r in usage.period_usage(records, [p]).collect())
    assert together == alone
    for first, last in periods:
        held = [r for r in rows if first <= r[5] <= last]
        counts = Counter()
        for _, *gram, n, _ in held:
            counts[tuple(gram)] += n
        found = [r for r in together if r[:2] == (first, last)]
        assert {r[2:5]: r[5] for r in found} == counts
        assert not found or sum(r[6] for r in found) == pytest.approx(1)
    assert usage.period_usage(records, []).count() == 0


def test_subtotals_are_told_apart_from_undated_records(spark):
    rows = [(1850, "a", "b", "c", 2), (1860, "a", "b", "c", 3), (None, "a", "b", "c", 5), (None, "", "b", "c", 1), (None, "*", "b", "c", 1)]
    got = {tuple(r)[:4]: tuple(r)[4:] for r in usage.usage_report(spark.createDataFrame(rows, f"decade int, {WORDS}, n long")).collect()}
    assert got[False, True, None, None] == (3, 7, 3)
    assert got[True, True, None, None] == (5, 12, 3)
    assert got[True, False, None, "a"] == (3, 10, 1)
    assert got[False, False, None, "a"] == (1, 5, 1) and got[False, False, None, ""] == (1, 1, 1)
    assert len(got) == 5 + 3 + 3 + 1
