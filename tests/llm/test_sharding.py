"""Shards are even, gapless, and keep equal texts together."""

import zlib
from collections import Counter, defaultdict

from trilex.llm.sharding import assign_shards


def check(rows, source, n_shards):
    assert sorted(repr((r.doc_id, r.size, r.text_crc32)) for r in rows) == sorted(
        repr((d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode()))) for d, t in source
    )
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    counts = [len(slots[i]) for i in range(n_shards)]
    assert set(slots) <= set(range(n_shards)) and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_are_even(documents):
    source = [(r.doc_id, r.text) for r in documents.collect()]
    for n_shards in (3, 16):
        check(assign_shards(documents, n_shards).collect(), source, n_shards)


def test_equal_texts_share_a_shard(spark):
    # made-up texts: 40 groups of five copies, 600 single texts, and one text that a third of all rows share
    rows = [(i, f"copy {i % 40}") for i in range(200)] + [(i, f"single {i}") for i in range(200, 800)]
    rows += [(i, "everywhere") for i in range(800, 1200)]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    check(got, rows, 8)
    text = dict(rows)
    together = defaultdict(Counter)
    for r in got:
        together[text[r.doc_id]][r.shard] += 1
    whole = sum(len(together[f"copy {i}"]) == 1 for i in range(40))
    assert whole >= 36
    assert len(together["everywhere"]) == 3  # 400 copies, 150 places a shard


def test_groups_larger_than_a_shard(spark):
    # made-up texts: two large groups, and nothing but one group
    rows = [(i, "one" if i % 2 else "two") for i in range(300)] + [(i, f"single {i}") for i in range(300, 403)]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 5).collect()
    check(got, rows, 5)
    text = dict(rows)
    assert all(len({r.shard for r in got if text[r.doc_id] == t}) <= 3 for t in ("one", "two"))
    rows = [(i, "one") for i in range(50)]
    check(assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 7).collect(), rows, 7)


def test_no_documents(no_documents):
    assert assign_shards(no_documents).count() == 0
