"""Near-duplicate components against comparing every pair. All texts are made up."""

import random
import re

import pytest

from trilex.llm import jaccard_join
from trilex.llm.jaccard_join import Similarity, near_duplicates


def expected(rows, rule):
    sets = []
    for _, text in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets.append({tuple(words[i : i + rule.words]) for i in range(max(1, len(words) - rule.words + 1))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= rule.percent * len(a | sets[j]):
                root[find(i)] = find(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[find(i)] = min(doc_id, smallest.get(find(i), doc_id))
    return [(doc_id, len(s), smallest.get(find(i))) for i, ((doc_id, _), s) in enumerate(zip(rows, sets))]


def near_copies(n, seed):
    """Texts with a common passage, and chains of copies with more and more words changed."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgé") for _ in range(5))
    passage = [word() for _ in range(25)]
    texts = []
    while len(texts) < n:
        text = [word() for _ in range(rng.choice([3, 40, 90]))] + passage * rng.randint(0, 1)
        for _ in range(rng.choice([1, 1, 2, 12])):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randint(0, 2)):
                text[rng.randrange(len(text))] = word()
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("rule", [Similarity(), Similarity(4, 85)])
@pytest.mark.parametrize("bin_nodes", [2000, 20])
def test_components_match_all_pairs(spark, documents, monkeypatch, rule, bin_nodes):
    monkeypatch.setattr(jaccard_join, "BIN_NODES", bin_nodes)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 2)
    odd = [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]
    crowd = "one two three four five six seven eight nine ten " * 3
    rng = random.Random(9)
    for i in range(150):  # a crowd of near copies, some too far from each other
        words = [f"{w}{k}" for k, w in enumerate(crowd.split() * 2)]
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = f"x{rng.random()}"
        odd.append((5000 + i, " ".join(words)))
    rows = odd + [(1000 + i, t) for i, t in enumerate(near_copies(300, rule.words))] + [(1, "A b"), (2, "a B\n"), (3, "a b c")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), rule)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected(rows, rule)))


def test_no_documents(no_documents):
    assert near_duplicates(no_documents).count() == 0
