"""How often the rows of a corpus move before they are summed."""

import re

from trilex.operators import counts, records, usage
from trilex.plans import jobs, model
from trilex.plans.staging import stage


def exchanges(df) -> list[str]:
    return re.findall(r"Exchange (\w+\(.*?)\d+\)", df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0])


def corpus(spark, rows):
    return spark.createDataFrame(rows, "record_no long, line string")


def test_years_of_a_phrase_are_compared_without_moving_them_again(spark):
    rows = [(f"w{i % 40}", "b", f"c{i % 7}", 1900 + i % 31, i % 13 + 1) for i in range(900)]
    dated = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, year int, n long")
    got = usage.rising(dated, top=3)
    assert not [e for e in exchanges(got) if "w1" in e]

    def total(first, last, words=None):
        return sum(r[4] for r in rows if first <= r[3] <= last and words in (None, r[:3]))

    want = []
    for year in range(1900, 1931):
        share = lambda a, b, w: total(a, b, w) / total(a, b) if total(a, b) else 0.0
        rises = [(share(year - 9, year, w) - share(year - 19, year - 10, w), w) for w in {r[:3] for r in rows}]
        best = sorted((-rise, w) for rise, w in rises if rise > 0)[:3]
        want += [(year, rank, *w) for rank, (_, w) in enumerate(best, 1)]
    assert sorted(tuple(r)[:5] for r in got.collect()) == want


def test_copies_and_sums_per_trigram_need_one_shuffle(spark):
    rows = [(1, "a b c\t1990\t2"), (1, "a b c\t1990\t2"), (2, "a b c\t1991\t3"), (3, "a b\t1990\t1")]
    summed = counts.trigram_counts(records.corpus_records(corpus(spark, rows)))
    assert [tuple(r) for r in summed.collect()] == [("a", "b", "c", 5)]
    assert len(exchanges(summed)) == 1


def test_rejects_are_set_aside_once(spark, tmp_path):
    rows = [(1, "a b\t1990\t2"), (1, "a b\t1990\t2"), (2, "a b\t1990\t2"), (3, "a b c\t1990\t2"), (4, "a b c\t1990\t0")]
    trigrams, rejects = model.count_and_quarantine(corpus(spark, rows), str(tmp_path / "stage"))
    assert [tuple(r) for r in trigrams.select("w1", "w2", "w3", "n3").collect()] == [("a", "b", "c", 2)]
    assert sorted((r.record_no, r.reason) for r in rejects.collect()) == [(1, "short_gram"), (2, "short_gram"), (4, "bad_count")]


def test_the_corpus_total_moves_no_words(spark, tmp_path):
    rows = [(1, "a b c\t1990\t2"), (1, "a b c\t1990\t2"), (2, "d e f\t1991\t3")]
    stage(corpus(spark, rows), str(tmp_path / "ngram_lines.parquet"))
    total = jobs.total_word_count(spark, str(tmp_path))
    assert total.first().c0 == 15
    assert not [e for e in exchanges(total) if "w1" in e]


def test_lines_are_split_once(spark):
    lines = spark.createDataFrame([(1, "a b c\t1990\t2"), (2, "a b\t1990\t2")], "record_no long, line string")
    used = records.usable_records(lines)
    assert [tuple(r) for r in used.collect()] == [(1, "a", "b", "c", 2, 1990)]
    assert used._jdf.queryExecution().optimizedPlan().toString().count("split(line") == 1
