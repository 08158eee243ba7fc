"""Repeated strings against a table of every string. All texts are made up."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from trilex.config import checkpoint_root
from trilex.llm import repeated_text
from trilex.llm.repeated_text import sorted_suffixes, without_repeats


def expected(texts, length):
    times = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if times[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((kept, len(t), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))))
    return out


def test_suffixes_are_sorted():
    rng = random.Random(1)
    texts = [bytes(rng.choice(b"ab\0\xff") for _ in range(rng.randint(0, 30))) for _ in range(40)]
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths + 1) - 1
    order = sorted_suffixes(data, ends - lengths, ends)
    end_of = {i: e for s, e in zip((ends - lengths).tolist(), ends.tolist()) for i in range(s, e)}
    found = [data[i : end_of[i]].tobytes() for i in order.tolist()]
    assert len(found) == lengths.sum() and found == sorted(found)


@pytest.mark.parametrize("segment", [1 << 20, 150])
def test_removal_matches_table_of_strings(spark, documents, monkeypatch, segment):
    monkeypatch.setattr(repeated_text, "SEGMENT", segment)
    monkeypatch.setattr(repeated_text, "BIN_BYTES", 5000)
    rng = random.Random(6)
    letters = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passages = [letters(n) for n in (60, 64, 65, 90, 400)]
    texts = [letters(rng.randint(0, 300)) + rng.choice(passages) + letters(rng.randint(0, 300)) for _ in range(60)]
    texts += ["a" * 500, "ab" * 100, texts[0], texts[0][:-1], letters(100) + "x" * 80]
    rows = [(i, t) for i, t in enumerate(texts)] + [(r.doc_id, r.text) for r in documents.limit(40).collect()]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'k' as text_key", "1 as count")
    got = without_repeats(df, 64).collect()
    raw = [(t or "").encode() for _, t in rows]
    assert sorted(repr((r.doc_id, bytes(r.text_bytes), r.n_bytes, r.n_removed, r.n_spans)) for r in got) == sorted(
        repr((i, *e)) for (i, _), e in zip(rows, expected(raw, 64))
    )


def test_equal_windows_of_a_long_text_share_an_anchor(monkeypatch):
    monkeypatch.setattr(repeated_text, "BLOCK", 1000)
    monkeypatch.setattr(repeated_text, "SEGMENT", 1000)
    monkeypatch.setattr(repeated_text, "PLACE_BITS", 11)
    rng = random.Random(8)
    letters = lambda n: bytes(rng.choice(b"abcdefgh") for _ in range(n))
    passage = letters(300)
    text = letters(500) + passage + letters(6000) + passage + letters(700)
    anchors, seen = {}, 0
    for _, anchor, _, begin, end, shift, _ in repeated_text.anchored_slices([text], 64, 32):
        for a, b, e in zip(anchor.tolist(), (begin + shift).tolist(), (end + shift).tolist()):
            for at in range(b, e - 63):
                anchors.setdefault(text[at : at + 64], set()).add(a)
                seen += 1
    assert seen == len(text) - 63
    assert all(len(found) == 1 for found in anchors.values())


def test_passage_in_all_texts_is_not_compared_in_one_piece(spark, monkeypatch):
    compare = repeated_text.repeated_windows

    def in_small_pieces(slices, length):
        assert sum(map(len, slices)) <= 20_000
        return compare(slices, length)

    monkeypatch.setattr(repeated_text, "BIN_BYTES", 5000)
    monkeypatch.setattr(repeated_text, "repeated_windows", in_small_pieces)
    rng = random.Random(9)
    letters = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    passage = letters(150)
    texts = [letters(rng.randint(40, 90)) + passage + letters(rng.randint(40, 90)) for _ in range(500)]
    texts += [texts[0] + "x", "y" + texts[1]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (bytes(r.text_bytes), r.n_bytes, r.n_removed, r.n_spans) for r in without_repeats(df, 64).collect()}
    assert [got[i] for i in range(len(texts))] == expected([t.encode() for t in texts], 64)


def test_no_documents(no_documents):
    assert without_repeats(no_documents).count() == 0


def test_slices_are_not_kept(spark):
    rng = random.Random(8)
    passage = "".join(rng.choice("abcdefgh") for _ in range(300))
    texts = [f"{'xyz'[i]} {passage} {'uvw'[i]}" for i in range(3)]
    runs = Path(checkpoint_root(spark).removeprefix("file:")) / "trilex-runs"
    before = set(runs.glob("*/*"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = without_repeats(docs)
    stored = set(runs.glob("*/*")) - before
    assert stored and not any("bytes" in spark.read.parquet(str(t)).columns for t in stored)
    assert {bytes(r.text_bytes) for r in left.collect()} == {b"xu", b"yv", b"zw"}
