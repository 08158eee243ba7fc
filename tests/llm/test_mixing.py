"""Source targets, apportionment and the mix against plain Python."""

import re

import pytest
from pyspark.sql import functions as F

from trilex.llm import mixing
from trilex.llm.columns import word_count


def water_level(sizes, share=1.5, weights=(5, 2, 1)):
    """Targets by repeated resharing; sizes by source, in order."""
    total, targets, open_sources = share * sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    w = [weights[i % len(weights)] for i in range(len(sizes))]
    while open_sources:
        level = (total - sum(t for i, t in enumerate(targets) if i not in open_sources)) / sum(w[i] for i in open_sources)
        full = {i for i in open_sources if level * w[i] >= 2 * sizes[i]}
        for i in full or open_sources:
            targets[i] = 2.0 * sizes[i] if full else level * w[i]
        if not full:
            break
        open_sources -= full
    return targets


@pytest.mark.parametrize("sizes", [[100, 100, 100, 100], [10, 1000, 50, 7, 0, 300], [5], [0, 0], [9000, 10, 10, 10, 2000, 1]])
def test_targets_match_resharing(spark, sizes):
    rows = spark.createDataFrame([(f"={i}", s) for i, s in enumerate(sizes)], "source_key string, source_size long")
    got = [r.target for r in mixing.source_targets(rows).orderBy("source_key").collect()]
    assert got == pytest.approx(water_level(sizes))


def test_apportion_gives_highest_quotients(spark):
    values = [5300, 2400, 1100, 700, 450, 49, 1, 0]
    for seats in (0, 1, 7, 100, 1003):
        df = spark.createDataFrame([(i, v, seats) for i, v in enumerate(values)], "id int, v long, seats long")
        got = {r.id: r.blocks for r in mixing.apportion(df, [], "id", "v", "seats").collect()}
        won = [0] * len(values)
        for _ in range(seats):
            won[max(range(len(values)), key=lambda i: (values[i] / (2 * won[i] + 1), -i))] += 1
        assert [got[i] for i in range(len(values))] == won


def sized(documents):
    return documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))


def test_mix_meets_targets(documents):
    rows = mixing.mix_sources(sized(documents), documents.count(), block_words=8).collect()
    assert len(rows) == documents.count()
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    by_source = {}
    for r in rows:
        taken, _ = by_source.get(r.source, (0, 0))
        by_source[r.source] = (taken + r.taken, r.target)
    for taken, target in by_source.values():
        assert abs(taken - target) <= 16
    again = mixing.mix_sources(sized(documents).repartition(5), documents.count(), block_words=8).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, rows))


def test_small_source_of_short_texts_meets_its_target(spark):
    rows = spark.range(24_060).selectExpr("id as doc_id", "if(id < 60, 'a', 'b') as source", "if(id < 60, 10L, 50L) as size")
    mixed = mixing.mix_sources(rows, 24_060).groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"))
    found = {r.source: r for r in mixed.collect()}
    assert found["a"].target == 1200
    assert all(abs(r.taken - r.target) <= 64 for r in found.values()), found


def test_mixed_texts_hold_the_words_taken(documents):
    base = documents.select("doc_id", "text", "lang", "source", "n_chars").where("doc_id is not null").dropDuplicates(["doc_id"])
    n = base.count()
    taken = {r.doc_id: r for r in mixing.mix_sources(sized(base), n).collect()}
    texts = {r.doc_id: r.text for r in base.collect()}
    found = {}
    for r in mixing.mixed_documents(base, n).collect():
        found.setdefault(r.doc_id, []).append(r.text)
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    for doc_id, row in taken.items():
        copies = found.get(doc_id, [])
        assert sum(map(words, copies)) == row.taken
        assert all(c == texts[doc_id] or texts[doc_id].startswith(c) for c in copies)


def test_no_documents(no_documents):
    assert mixing.mix_sources(sized(no_documents), 0).count() == 0
    assert mixing.mixed_documents(no_documents, 0).count() == 0
