"""Checksums against zlib and whole results against a plain computation. All texts are made up for the test."""

import hashlib
import math
import random
import re
import zlib

import numpy as np

from trilex.llm import importance, jobs
from trilex.llm.importance import Features, span_checksums

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def test_checksums_of_spans_of_any_length():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 3_000_000).astype(np.uint8)
    lengths = np.array([1, 2, 3, 4, 5, 63, 64, 65, 127, 128, 129, 192, 193, 1000, 4096, 4097, 2_500_000, *rng.integers(1, 4000, 1500)])
    starts = rng.integers(0, 3_000_000 - lengths)
    got = span_checksums(data, starts, starts + lengths)
    assert got.tolist() == [zlib.crc32(data[s : s + n].tobytes()) for s, n in zip(starts.tolist(), lengths.tolist())]
    assert len(span_checksums(data, starts[:0], starts[:0])) == 0


def plain_features(text, longest=1):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def test_features_of_several_words():
    texts = ["A b, C-d ÀÉ 7x", "", "...", "one", "x" * 70_000 + " y", "a  b"]
    for longest in (1, 2, 3):
        buckets, owners, words = Features(longest).of([t.encode() for t in texts])
        for i, text in enumerate(texts):
            count, want = plain_features(text, longest)
            assert words[i] == count and sorted(buckets[owners == i].tolist()) == sorted(want)


def plain_result(documents, benchmark):
    s, t = [0] * 10_000, [0] * 10_000
    for counts, texts in ((s, [d[1] for d in documents]), (t, benchmark)):
        for text in texts:
            for bucket in plain_features(text)[1]:
                counts[bucket] += 1
    total_s, total_t = sum(s) + 10_000, sum(t) + 10_000
    gain = [math.floor(1000 * math.log((b + 1) * total_s / ((a + 1) * total_t))) for a, b in zip(s, t)]
    rows, ranked = {}, []
    for doc_id, text in documents:
        words, features = plain_features(text)
        weight = sum(gain[b] for b in features)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = (len(features), weight, score)
        if words >= 20:
            ranked.append((-score, doc_id is not None, doc_id or 0, doc_id))
    drawn = [r[3] for r in sorted(ranked)[: len(ranked) // 10]]
    return rows, drawn


def test_the_draw_equals_a_plain_computation(spark, tmp_path):
    rng = random.Random(7)
    common, rare = [f"w{i}" for i in range(40)], [f"Zié{i}" for i in range(40)]
    text = lambda: " ".join(rng.choice(common if rng.random() < 0.7 else rare) for _ in range(rng.randint(0, 60)))
    documents = [(i, text()) for i in range(400)]
    documents[5:9] = [(5, None), (6, ""), (7, documents[4][1]), (8, "ß" * 5000 + " a" * 30)]
    documents.append((None, text() + " a" * 20))
    benchmark = [" ".join(rng.choice(rare) for _ in range(30)) for _ in range(20)] + [None]
    rows = [(i, t, 1, "own", 2.0) for i, t in documents]
    spark.createDataFrame(rows, "doc_id long, text string, rank int, weight string, score double").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(t,) for t in benchmark], "text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = jobs.resample_documents(spark, str(tmp_path)).collect()
    want, drawn = plain_result(documents, benchmark)
    assert {r.doc_id: (r.n_features, r.weight, r["score"]) for r in got} == want and len(got) == len(documents)
    assert [r.doc_id for r in sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])] == drawn
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, len(drawn) + 1))


def test_no_documents(spark, tmp_path, no_documents):
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    no_documents.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert jobs.resample_documents(spark, str(tmp_path)).count() == 0
