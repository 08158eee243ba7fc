"""Held-out accuracy on made-up toxic words, misspellings, and odd texts. All words are invented."""

import random

import pytest

from trilex.llm.toxicity import score_texts, train

BAD = ["zorgfel", "quixnarb", "vrumpkin", "blatherox"]


def made_up(n, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choice(["an", "te", "lo", "mi", "ra", "su", "é"]) for _ in range(rng.randint(1, 4))) for _ in range(400)]
    rows = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(5, 200))]
        toxic = int(i % 4 == 0)
        for _ in range(3 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(BAD))
        rows.append((i, " ".join(text), toxic))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = spark.createDataFrame(made_up(900, 1), "doc_id long, text string, toxic int")
    return train(rows.drop("toxic"), rows.select("doc_id", "toxic"), 300)


def test_held_out_accuracy(spark, model):
    rows = spark.createDataFrame(made_up(600, 2), "doc_id long, text string, toxic int")
    wrong = score_texts(rows, model).where("predicted != toxic").count()
    assert wrong <= 6


def test_misspelt_words_and_long_texts(spark, model):
    texts = ["ante lora zorgfell mira", "ante lora quixnarbs su", "ante lora mira su", "ante " * 50000 + "vrumpkin zorgfel"]
    got = score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    assert [r.predicted for r in got.orderBy("doc_id").collect()] == [1, 1, 0, 1]


def test_odd_rows(spark, model, documents, no_documents):
    got = score_texts(documents, model)
    assert got.count() == documents.count() and got.where("score between 0 and 1").count() == documents.count()
    assert {r.score for r in got.where("text is null or trim(text) = ''").collect()} == {0.0}
    assert got.columns == [*documents.columns, "score", "predicted"]
    assert score_texts(no_documents, model).count() == 0


def test_one_class_gives_no_opinion(spark):
    rows = spark.createDataFrame([(1, "lora", 0)], "doc_id long, text string, toxic int")
    assert [r.predicted for r in score_texts(rows, train(rows.drop("toxic"), rows.drop("text"))).collect()] == [0]
