"""Whole texts as byte arrays, for numpy work inside a task.

Texts of an Arrow batch are joined into blocks of a few megabytes with one space
between neighbours, so that words are found and hashed for many texts at once
and memory stays the same however large the batch is. One text is never cut: a
longer one is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def text_blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(row of the first text, UTF-8 texts) of successive blocks; null texts are empty."""
    texts = batch.column(column)
    first, held, size = 0, [], 0
    for row, text in enumerate(texts):
        text = text.as_buffer()
        text = text.to_pybytes() if text is not None else b""
        if held and size + len(text) > limit:
            yield first, held
            first, held, size = row, [], 0
        held.append(text)
        size += len(text)
    if held:
        yield first, held


class Joined:
    """Texts of a block in one array: ``data[starts[i]:ends[i]]`` is text ``i``; spaces surround each."""

    def __init__(self, texts: list[bytes], lower: bool = False):
        self.data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
        if lower:
            self.data = LOWER[self.data]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(lengths + 1)
        self.starts = self.ends - lengths

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and for every text the index of its first word (one more at the end)."""
        space = IS_SPACE[self.data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        return starts, ends, np.append(np.searchsorted(starts, self.starts), len(starts))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of a number modulo 2^64: two small tables, whose products give any power."""

    STEP = 1 << 16

    def __init__(self, base: int):
        self.step = pow(base, self.STEP, 1 << 64)
        self.low, self.high = self._row(base, self.STEP), self._row(self.step, 64)

    @staticmethod
    def _row(base: int, n: int) -> np.ndarray:
        return np.cumprod(np.append(np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)), dtype=np.uint64)

    def _high(self, n: int) -> np.ndarray:
        steps = -(-n // self.STEP)
        return self.high[:steps] if steps <= len(self.high) else self._row(self.step, steps)

    def first(self, n: int) -> np.ndarray:
        """The powers 0 to n - 1."""
        return (self._high(n)[:, None] * self.low).ravel()[:n]

    def at(self, exponents: np.ndarray, limit: int) -> np.ndarray:
        """The powers at ``exponents``, all of them below ``limit``."""
        return self._high(limit)[exponents >> 16] * self.low[exponents & (self.STEP - 1)]


class SpanHash:
    """64-bit hashes of any spans of a byte array, the same on every machine.

    A polynomial over random byte values; sums from the left give a span's value
    by one subtraction, and the inverse power makes it independent of the place.
    What a worker keeps between texts doesn't depend on their length.
    """

    BASE = 0x9E3779B97F4A7C15 & ~7 | 3  # 3 modulo 8: neighbouring powers differ in all but one bit
    BYTES = np.random.Generator(np.random.PCG64(2024)).integers(1, 1 << 63, 256, np.uint64)
    POWERS, INVERSE = _Powers(BASE), _Powers(pow(BASE, -1, 1 << 64))

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        step = 16 * _Powers.STEP
        for start in range(0, len(data), step):
            piece = self.BYTES[data[start : start + step]]
            piece *= self.POWERS.first(len(piece))
            piece *= np.uint64(pow(self.BASE, start, 1 << 64))
            piece[:1] += self.sums[start : start + 1]
            np.cumsum(piece, out=self.sums[start + 1 : start + 1 + len(piece)])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.INVERSE.at(starts, len(self.sums)))

    def windows(self, size: int) -> np.ndarray:
        """The hash of every span of ``size`` bytes, from the left."""
        sums = self.sums
        return _mixed((sums[size:] - sums[:-size]) * self.INVERSE.first(max(0, len(sums) - size)))


def shingles(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and each run's text.

    ``words``: word hashes; ``firsts``: index of each text's first word and the
    total. A text with fewer words has one run of all of them, without words none.
    """
    counts = np.diff(firsts)
    total = len(words)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    place = np.arange(total)
    text = np.repeat(np.arange(len(counts)), counts)
    left = firsts[1:][text] - place
    out = np.zeros(total, np.uint64)
    for k in range(size):
        out = _mixed(out * np.uint64(0x9E3779B97F4A7C15) + np.where(left > k, padded[k : k + total], np.uint64(k)))
    keep = (left >= size) | (place == firsts[:-1][text])
    return out[keep], text[keep]
