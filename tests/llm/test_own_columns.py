"""A caller's columns come through unchanged, whatever their names. The texts are made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trilex.llm import mixing, ngram_lm, repeated_text
from trilex.llm.columns import free_names

NAMES = ["target", "size", "taken", "source_size", "quota", "blocks", "_source", "_shard", "_own", "_text", "_key", "_spans",
         "_copied", "spans", "copied", "text_key", "text_key_", "bucket", "block"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, f"some words {i} of text " * 12, "ab"[i % 2]) for i in range(30)] + [(30, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return df.select("*", *[F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in NAMES])


@pytest.mark.parametrize("apply, replaced", [
    (lambda docs: mixing.mixed_documents(docs, 31), ()),
    (lambda docs: repeated_text.without_repeats(docs), repeated_text.ADDED),
    (lambda docs: ngram_lm.score_texts(docs, F.col("doc_id") % 3), ()),
])
def test_own_columns_stay(documents, apply, replaced):
    rows = apply(documents).collect()
    assert {r.doc_id for r in rows} >= {30} and len(rows) > 20
    assert all(r[n] == f"{n}{r.doc_id}" for r in rows for n in NAMES if n not in replaced)


def test_free_names(spark):
    rows = spark.range(1).selectExpr("1 as a", "2 as A_", "3 as b")
    assert free_names(rows, "a", "b", "c") == ["a__", "b_", "c"]


def test_counts_of_any_size_have_a_weight():
    largest = np.array([0, 1, 2**39, 2**40 + 1, 2**62, 2**63 - 1])
    bits = np.frexp(largest)[1]
    assert bits.max() < ngram_lm.MAX_BUCKET
    kept = ngram_lm.leading_bits(largest)
    assert (kept <= largest).all() and (kept >= largest // 8 * 7).all()
