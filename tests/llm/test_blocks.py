"""Hashes of spans: equal text gives equal hashes wherever it stands."""

import numpy as np

from trilex.llm.blocks import SpanHash


def test_a_span_has_the_same_hash_at_any_place():
    rng = np.random.default_rng(5)
    span = rng.integers(0, 256, 300).astype(np.uint8)
    places = [0, 301, 65_400, 1_048_500, 1_200_000, 2_999_700]
    data = rng.integers(0, 256, 3_000_000).astype(np.uint8)
    for place in places:
        data[place : place + 300] = span
    starts = np.array(places)
    hashes = SpanHash(data).of(starts, starts + 300)
    assert len(set(hashes.tolist())) == 1
    assert hashes[0] == SpanHash(span).of(np.array([0]), np.array([300]))[0]
    others = SpanHash(data).of(starts, starts + 299)
    assert others[0] != hashes[0] and len(set(others.tolist())) == 1


def test_hashing_a_long_text_leaves_no_table_of_its_size():
    before = {name: (p.low.nbytes, p.high.nbytes) for name, p in (("p", SpanHash.POWERS), ("i", SpanHash.INVERSE))}
    SpanHash(np.zeros(9_000_000, np.uint8)).windows(200)
    after = {name: (p.low.nbytes, p.high.nbytes) for name, p in (("p", SpanHash.POWERS), ("i", SpanHash.INVERSE))}
    assert before == after and sum(map(sum, after.values())) < 2 << 20


def test_no_bytes_have_no_spans():
    assert len(SpanHash(np.zeros(0, np.uint8)).windows(200)) == 0
