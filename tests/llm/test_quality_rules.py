"""Text counts and cutoffs against plain Python."""

import math
import re

import pytest
from pyspark.sql import functions as F

from trilex.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    places = {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i : i + 3]), []).append(i)
    again = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_measures_match_plain_count(spark, documents):
    extra = spark.createDataFrame(
        [(900, "a a a a a"), (901, "a b c d a b c"), (902, "a b c"), (903, "x y x y x y z"), (904, "\n\na\na\n b\nb ")],
        "doc_id long, text string",
    )
    rows = documents.select("doc_id", "text", "lang").unionByName(extra.withColumn("lang", F.lit("en")))
    got = quality_rules.measured(rows).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(
        repr((r.doc_id, *counts(r.text))) for r in rows.collect()
    )


def test_binomial_tail_is_exact(spark):
    cases = [(10, 0), (100, 0), (1000, 3), (5000, 30), (200000, 1900), (0, 0), (50, 49)]
    df = spark.createDataFrame(cases, "n long, k long")
    got = df.select(quality_rules.binomial_tail(F.col("n"), F.col("k"), 0.01)).collect()
    for (n, k), (value,) in zip(cases, got):
        log_terms = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(0.01)
                     + (n - i) * math.log(0.99) for i in range(min(n, k) + 1)]
        exact = math.fsum(map(math.exp, log_terms)) if k < n * 0.01 else 1.0
        assert value == pytest.approx(exact, rel=1e-6)


def test_cutoffs_reject_junk_and_keep_good(spark):
    # made-up measures: good words are short, junk words are long
    good = spark.range(3000).selectExpr("id as doc_id", "100 + id % 50 as n_words", "5 * (100 + id % 50) as word_chars", "1 as quality")
    junk = spark.range(3000, 3300).selectExpr("id as doc_id", "100L as n_words", "900L as word_chars", "0 as quality")
    rare = spark.range(3300, 3310).selectExpr("id as doc_id", "100L as n_words", "900L as word_chars", "1 as quality")
    rows = good.union(junk).union(rare).selectExpr(
        "*", "if(doc_id >= 3300, 'xx', 'en') as stratum", "0L as n_symbols", "1L as n_lines", "0L as n_dup_lines", "0L as n_repeat_words"
    )
    judged = quality_rules.judge(rows.drop("quality"), rows.select("doc_id", "quality"))
    kept = {r[0]: r[1] for r in judged.groupBy(F.expr("if(doc_id < 3000, 'good', if(doc_id < 3300, 'junk', 'rare'))")).agg(
        F.sum(F.col("kept").cast("int"))).collect()}
    assert kept == {"good": 3000, "junk": 0, "rare": 10}  # ten documents are too few to choose a cutoff


def test_no_documents_or_labels(spark, documents, no_documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.judge(quality_rules.measured(no_documents), labels).count() == 0
    judged = quality_rules.judge(quality_rules.measured(documents), labels)
    assert judged.where("kept = base_failed").count() == 0
