"""Documents drawn so that their words spread like those of a target corpus.

A text's features are its runs of consecutive words, counted in buckets by the CRC-32
of their bytes. A bucket's gain is the logarithm of how much more common it is in the
target than among all documents; a document weighs the sum of its features' gains, and
a random Gumbel number added to each weight turns "the highest scores" into a weighted
draw without replacement.

The checksums of all features of a block of texts are computed at once: a byte changes
a CRC-32 by an amount that depends only on the byte and its distance from the end, so
the amounts are looked up and joined by XOR over each span. Spans longer than the table
are cut into blocks, joined two by two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trilex.llm.blocks import LOWER, Joined, text_blocks
from trilex.operators.ranking import with_position

REACH = 64  # distances from the end in the table
PIECE_BYTES = 1 << 20
SPACE = ord(" ")


def _distance_table() -> np.ndarray:
    """``table[d, b]``: what byte ``b`` followed by ``d`` more bytes changes in a checksum."""
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = np.where(value & 1, value >> 1 ^ np.uint32(0xEDB88320), value >> 1)
    rows = [value]
    for _ in range(REACH - 1):
        rows.append(rows[-1] >> 8 ^ value[rows[-1] & 255])
    return np.array(rows)


TABLE = _distance_table()
ZEROS = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], np.uint32)  # what the length alone gives


def _apply(moved: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Values after the further bytes that ``moved`` (four tables, one per byte of a value) stands for."""
    return moved[0][values & 255] ^ moved[1][values >> 8 & 255] ^ moved[2][values >> 16 & 255] ^ moved[3][values >> 24]


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of ``data[start:end]`` for spans of at least one byte, about PIECE_BYTES at a time."""
    piece = np.cumsum(ends - starts) // PIECE_BYTES
    cuts = [0, *(np.flatnonzero(piece[1:] != piece[:-1]) + 1).tolist(), len(starts)]
    return np.concatenate([_checksums(data, starts[a:b], ends[a:b]) for a, b in zip(cuts, cuts[1:])])


def _checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    lengths = ends - starts
    blocks = -(-lengths // REACH)
    first = np.cumsum(blocks) - blocks
    span = np.repeat(np.arange(len(starts)), blocks)
    place = blocks[span] - 1 - (np.arange(len(span)) - first[span])  # blocks are counted from the end of the span
    upto = ends[span] - place * REACH
    since = np.maximum(upto - REACH, starts[span])
    sizes = upto - since
    offsets = np.cumsum(sizes) - sizes
    total = int(sizes.sum())
    at = np.arange(total) + np.repeat(since - offsets, sizes)
    parts = TABLE[np.repeat(upto, sizes) - 1 - at, data[at]]
    values = np.bitwise_xor.reduceat(parts, offsets) if total else np.zeros(0, np.uint32)
    moved = np.array([TABLE[REACH - 1 - k] for k in range(4)])  # a value that REACH more bytes follow
    while len(span) > len(starts):
        values = np.where(place & 1, _apply(moved, values), values)
        new = np.flatnonzero(np.append(True, (span[1:] != span[:-1]) | (place[1:] >> 1 != place[:-1] >> 1)))
        values, span, place = np.bitwise_xor.reduceat(values, new), span[new], place[new] >> 1
        moved = np.array([_apply(moved, table) for table in moved])  # twice as many bytes
    lone, which = np.unique(lengths, return_inverse=True)
    constants = np.array([ZEROS[n] if n <= REACH else zlib.crc32(bytes(n)) for n in lone.tolist()], np.uint32)
    return values ^ constants[which]


def _in_words() -> np.ndarray:
    """Bytes that words consist of, after lower-casing: ASCII digits, a-z and everything beyond ASCII."""
    inside = np.zeros(256, bool)
    inside[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
    return inside


IN_WORDS = _in_words()


class Features(NamedTuple):
    """How texts become features: runs of 1 to ``longest`` words, in ``buckets`` buckets."""

    longest: int = 1
    buckets: int = 10_000

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(bucket, text) of every feature, and the number of words of every text."""
        joined = Joined(texts)
        data = LOWER[joined.data]
        inside = IN_WORDS[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        firsts = np.append(np.searchsorted(starts, joined.starts), len(starts))
        words = np.diff(firsts)
        text = np.repeat(np.arange(len(texts)), words)
        if self.longest > 1:  # words with exactly one space between them, so that runs are spans
            sizes = ends - starts + 1
            new_ends = np.cumsum(sizes)
            at = np.arange(int(sizes.sum())) + np.repeat(starts - (new_ends - sizes), sizes)
            data = data[at]
            data[new_ends - 1] = SPACE
            starts, ends = new_ends - sizes, new_ends - 1
        buckets, owners = [], []
        for size in range(1, self.longest + 1):
            whole = np.flatnonzero(text[size - 1 :] == text[: len(text) - size + 1]) if len(text) >= size else np.zeros(0, int)
            buckets.append(span_checksums(data, starts[whole], ends[whole + size - 1]) % self.buckets)
            owners.append(text[whole])
        return np.concatenate(buckets), np.concatenate(owners), words


def bucket_counts(texts: DataFrame, features: Features = Features()) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for _, block in text_blocks(batch, "text"):
                counts += np.bincount(features.of(block)[0], minlength=features.buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    parts = texts.select("text").mapInArrow(count, "bucket long, n long")
    out = np.zeros(features.buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of a bucket's smoothed share in the target and in the source, rounded down."""
    s, t, n = source.astype(float), target.astype(float), len(source)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def weigh(documents: DataFrame, gains: np.ndarray, features: Features = Features()) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document; a null text has no words."""

    def weighted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in text_blocks(batch, "text"):
                buckets, owners, words = features.of(block)
                weights = np.zeros(len(block), np.int64)
                np.add.at(weights, owners, gains[buckets])
                counts = np.bincount(owners, minlength=len(block))
                yield pa.record_batch(
                    [batch.column("doc_id").slice(first, len(block)), pa.array(words), pa.array(counts), pa.array(weights)],
                    names=["doc_id", "n_words", "n_features", "weight"],
                )

    ids = documents.select(F.col("doc_id").cast("long"), "text")
    return ids.mapInArrow(weighted, "doc_id long, n_words long, n_features long, weight long")


def gumbel(seed: int) -> Column:
    """1000 times a Gumbel number that the seed and the document's id decide, rounded down; a null id counts as empty."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.left(F.sha2(text, 256), F.lit(8)), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(uniform)))


def resample(
    weighted: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Add score and rank: 1, 2, ... for the drawn documents, null for all others.

    Drawn are the ``percent`` per cent (rounded down) of documents with at least
    ``min_words`` words that have the highest scores; equal scores go by doc_id, null first. A repeated
    row is drawn or not on its own. ``weighted`` is read more than once; pass a stored table.
    """
    scored = weighted.withColumn("score", F.col("weight") + gumbel(seed))
    eligible = F.col("n_words") >= min_words
    drawn = scored.where(eligible).count() * percent // 100
    order = [(F.col("score"), False), (F.col("doc_id"), True)]
    placed = with_position(scored.where(eligible), order, "rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    others = scored.where(~eligible).withColumn("rank", F.lit(None).cast("long"))
    return placed.withColumn("rank", rank).unionByName(others)
