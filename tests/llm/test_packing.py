"""Token ids against the tokenizer itself, plans against their bounds, and packed sequences as a whole."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from trilex.llm.packing import BlockTokenizer, best_fit, pack_documents

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")

ODD = ["", " ", "\n", "a\n b", "a \n\n  b  c", "x  y", "it's  <|endoftext|> z", "  lead", "trail  ", "　x 　",
       "a\x1c b\x85 c", "é è\nü", "a\n\nb \n", "1 2 3,4 $%", "\t a", "a   b", "\x7f\n \x7f b", "word " * 3000]


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_ids_equal_the_tokenizers(reference):
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choice(" \n\t  ab'sé1.,") for _ in range(60)) for _ in range(500)]
    for text, ids in zip(texts, BlockTokenizer(FOLDER)([t.encode() for t in texts])):
        assert ids.tolist() == reference(text), repr(text)


def test_plan_places_all_pieces_in_few_sequences():
    rng = random.Random(4)
    for limit, top in ((1024, 1024), (1024, 300), (16, 16), (7, 7)):
        histogram = {rng.randint(1, top): rng.randint(1, 400) for _ in range(200)}
        used, numbered = defaultdict(list), defaultdict(list)
        for length, first, last, each, sequence, at in best_fit(histogram, limit):
            numbered[length].extend(range(first, last + 1))
            for i in range(last - first + 1):
                used[sequence + i // each].append((at + i % each * length, length))
        assert {k: sorted(v) for k, v in numbered.items()} == {k: list(range(n)) for k, n in histogram.items()}
        for places in used.values():
            end = 0
            for at, length in sorted(places):
                assert at == end
                end += length
            assert end <= limit
        tokens = sum(k * n for k, n in histogram.items())
        large = sum(n for k, n in histogram.items() if 2 * k > limit)
        assert len(used) <= max(-(-tokens // limit), large) * 1.03 + 1


def test_packed_documents_round_trip(spark, documents, reference):
    source = documents.collect()
    odd = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    rows = pack_documents(documents.select("doc_id", "text").union(odd), FOLDER, limit=64).collect()
    wanted = []
    for doc_id, text in [(r.doc_id, r.text) for r in source] + [(1000 + i, t) for i, t in enumerate(ODD)]:
        ids = np.array([*reference(text or ""), 2], "<u4")
        start, piece = 0, 0
        while start < len(ids):
            stop = start + ((len(ids) - start - 1) % 64 + 1)
            wanted.append((doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
            start, piece = stop, piece + 1
    assert sorted(repr(tuple(r)[:5]) for r in rows) == sorted(map(repr, wanted))
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64


def test_no_documents(no_documents):
    assert pack_documents(no_documents, FOLDER).count() == 0
