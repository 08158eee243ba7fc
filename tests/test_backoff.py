"""Predictions for contexts without a trigram, against a search over all words. All words are made up."""

import math
import random
from collections import Counter

import pytest

from trilex.functions.text import normal_form
from trilex.operators import backoff
from trilex.plans.staging import stage

TRIGRAMS = "w1 string, w2 string, w3 string, n3 long"


def k(n):
    return (math.log(n + 1) + 1) / (math.log(n + 1) + 2)


def word_order(word):
    return (word != "*", word.encode("utf-16-be"))


def brute_force(trigrams, last_word):
    words, pairs = Counter(), Counter()
    for *gram, n in trigrams:
        for word in gram:
            words[word] += n
        pairs[gram[1], gram[2]] += n
    total = sum(words.values())

    def score(word):
        n2 = pairs[last_word, word]
        return (k(n2) * n2 / words.get(last_word, 1) + (1 - k(n2)) * words[word] / total) / 2

    best = min(words, key=lambda word: (-score(word), word_order(word)))
    return best, score(best)


def made_up_trigrams(seed):
    """Few words and many ties; "all" is followed by every word and "top" by the most frequent ones."""
    rng = random.Random(seed)
    words = ["*", "\U0001f600", "שׁ", "all", "top", *(f"w{i}" for i in range(20))]
    rows = Counter()
    for _ in range(150):
        rows[rng.choice(words[:9]), rng.choice(words), rng.choice(words)] += rng.choice([1, 1, 2, 30])
    for word in words:
        rows["x", "all", word] += 1
    frequency = Counter()
    for gram, n in rows.items():
        for word in gram:
            frequency[word] += n
    for word, _ in frequency.most_common(11):
        rows["y", "top", word] += 1
    return [(*gram, n) for gram, n in rows.items()]


@pytest.mark.parametrize("seed, block", [(1, 1), (2, 3), (3, 4), (4, 4096), (5, 2)])
def test_equals_a_search_over_all_words(spark, out_dir, seed, block):
    rows = made_up_trigrams(seed)
    trigrams = stage(spark.createDataFrame(rows, TRIGRAMS), f"{out_dir}/t")
    last = sorted({w for row in rows for w in row[:3]}) + ["unknown", None]
    asked = spark.createDataFrame([(w,) for w in last * 2], "w2 string")
    got = {r.w2: (r.word, r.score) for r in backoff.best_unseen(asked, trigrams, block).collect()}
    assert got.keys() == set(last)
    for word in last:
        want = brute_force(rows, word)
        assert got[word][0] == want[0] and got[word][1] == pytest.approx(want[1], abs=1e-15), word


def test_gaps_in_followers(spark):
    places = {"none at first": [2, 3], "whole blocks": [1, 2, 3, 4, 5, 6, 9], "inside": [1, 2, 3, 5, 7, 8, 9], "start": [1]}
    rows = [(w, p) for w, held in places.items() for p in held]
    got = backoff.first_gaps(spark.createDataFrame(rows, "w2 string, place long"), block=3).collect()
    assert {r.w2: r.place for r in got} == {"none at first": 1, "whole blocks": 7, "inside": 4, "start": 2}


def test_composed_and_decomposed_words_meet(spark):
    words = [("Été",), ("Été",), ("été",), (None,), ("",)]
    got = [r[0] for r in spark.createDataFrame(words, "w string").select(normal_form("w")).collect()]
    assert got == ["été"] * 3 + [None, ""]
