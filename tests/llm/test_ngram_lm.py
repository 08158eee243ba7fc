"""Counts and base scores against plain Python, and the model's gain on held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trilex.llm.ngram_lm import packed, score_texts, unpacked


def part():
    return F.when(F.coalesce(F.col("doc_id"), F.lit(0)) % 5 == 1, 0).when(F.col("doc_id") % 5 == 0, 1).otherwise(2)


def tokens(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", text) + [None]


def test_base_scores_match_plain_count(documents):
    rows = documents.select("doc_id", "text").collect()
    counts = Counter(t for r in rows if (r.doc_id or 0) % 5 != 1 for t in tokens(r.text))
    total, distinct = sum(counts.values()), len(counts)
    got = score_texts(documents.select("doc_id", "text"), part()).collect()
    assert len(got) == len(rows)
    wanted = {(r.doc_id, r.text): r for r in rows}
    for r in got:
        found = tokens(wanted[r.doc_id, r.text].text)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in found)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(found), sum(t in counts for t in found), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_word_order_helps_on_held_out_texts(spark):
    rng = random.Random(3)
    follow = {i: [rng.randrange(60) for _ in range(3)] for i in range(60)}  # made-up language: three words may follow each
    texts = []
    for i in range(400):
        word, text = rng.randrange(60), []
        for _ in range(60):
            text.append(f"w{word}")
            word = rng.choice(follow[word])
        texts.append((i, " ".join(text)))
    got = score_texts(spark.createDataFrame(texts, "doc_id long, text string"), part())
    gain = got.where("doc_id % 5 = 1").agg(F.avg((F.col("score") - F.col("base_score")) / F.col("n_tokens"))).first()[0]
    assert gain > 0.8  # log10 of 60 words to choose from against 3 is 1.3


def test_no_documents(no_documents):
    assert score_texts(no_documents, part()).count() == 0


@pytest.mark.parametrize("numbers", [[], [0], [255, 256, 0], [2**64 - 1, 1], range(70_000)])
def test_packed_numbers_come_back(numbers):
    numbers = np.array(numbers, np.uint64)
    assert unpacked(packed(numbers)).tolist() == numbers.tolist()
