"""Find toxic documents by averaged subword vectors and a linear softmax.

A word is the bag of its character n-grams, so an unseen misspelling shares most
of its vectors with the word it comes from. The vectors of a few neighbouring
words are averaged and put through a softmax; a document scores as its most toxic
spot, so a long text cannot hide one. Vectors and softmax weights are trained
together in numpy on a bounded sample of labelled documents: first on averages
of whole documents, then on the spot that scores highest in each.

As the score is linear in the vectors, scoring needs just one number per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilex.llm.blocks import IS_SPACE, Joined, text_blocks

BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
DIMENSIONS = 8
SIZES = range(3, 7)  # bytes of an n-gram, word borders included
SPOT_WORDS = 2
SPOTS_LEARNED = 3
SAMPLE_PER_CLASS = 1000
SAMPLE_BYTES = 4096


def subwords(data: np.ndarray, space: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the bucket of the n-gram at every byte and whether it lies in one word."""
    codes = np.where(space, np.uint8(0), data).astype(np.uint32) + np.uint32(1)
    rolling = codes
    within = np.ones(len(data), bool)  # no border inside the n-gram
    for n in range(2, min(max(SIZES), len(data)) + 1):
        m = len(data) - n + 1
        rolling = rolling[:m] * np.uint32(0x01000193) + codes[n - 1 :]
        if n > 2:
            within = within[:m] & ~space[n - 2 : n - 2 + m]
        if n in SIZES:
            yield (rolling * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS), within[:m]


class Spots:
    """Runs of neighbouring words of many texts, with the n-grams they cover."""

    def __init__(self, texts: list[bytes]):
        joined = Joined(texts, lower=True)
        self.buckets = list(subwords(joined.data, IS_SPACE[joined.data]))
        self.size = len(joined.data)
        starts, ends, firsts = joined.words()
        counts = np.diff(firsts)
        self.text = np.repeat(np.arange(len(texts)), counts)
        last = np.minimum(np.arange(len(starts)) + SPOT_WORDS, firsts[1:][self.text]) - 1
        self.starts, self.ends = starts - 1, ends[last] if len(ends) else ends
        grams = sum(np.maximum(ends - starts + 3 - n, 0) for n in SIZES)  # of a word with its borders
        before = np.concatenate([[0], np.cumsum(grams)])
        self.grams = np.maximum(before[last + 1] - before[:-1], 1)
        self.filled = np.flatnonzero(counts)
        self.firsts = firsts[:-1][self.filled]
        self.n_texts = len(texts)

    def scores(self, value: np.ndarray, bias: float) -> np.ndarray:
        """Log-odds of every spot."""
        sums = np.zeros(self.size + 1)
        for bucket, within in self.buckets:
            sums[1 : len(bucket) + 1] += value[bucket] * within
        np.cumsum(sums, out=sums)
        return (sums[self.ends] - sums[self.starts]) / self.grams + bias

    def highest(self, scores: np.ndarray) -> np.ndarray:
        """Each text's highest score; minus infinity for a text without words."""
        best = np.full(self.n_texts, -np.inf)
        if len(self.filled):
            best[self.filled] = np.maximum.reduceat(scores, self.firsts)
        return best

    def bags(self, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of all n-grams that start in the given stretches, and the stretch of each."""
        length = end - begin
        at = np.repeat(begin - (np.cumsum(length) - length), length) + np.arange(length.sum())
        owner = np.repeat(np.arange(len(begin)), length)
        found = []
        for bucket, within in self.buckets:
            some = at < len(bucket)
            some[some] = within[at[some]]
            found.append((bucket[at[some]].astype(np.int64), owner[some]))
        return tuple(np.concatenate(c) for c in zip(*found))


class SubwordSoftmax:
    """N-gram vectors and two-class softmax weights; ``value`` folds them into log-odds per n-gram."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
        self.weights = rng.normal(0, 0.5, (DIMENSIONS, 2))
        self.bias = np.zeros(2)

    @property
    def value(self) -> np.ndarray:
        return self.vectors @ (self.weights[:, 1] - self.weights[:, 0])

    @property
    def offset(self) -> float:
        return float(self.bias[1] - self.bias[0])

    def step(self, bag: np.ndarray, owner: np.ndarray, label: np.ndarray, rate: float) -> None:
        """One gradient step on averaged bags; ``owner`` names the example of each n-gram."""
        n = len(label)
        size = np.maximum(np.bincount(owner, minlength=n), 1)[:, None]
        rows = self.vectors[bag]
        mean = np.stack([np.bincount(owner, rows[:, j], n) for j in range(DIMENSIONS)], 1) / size
        logits = mean @ self.weights + self.bias
        p = np.exp(logits - logits.max(1, keepdims=True))
        error = p / p.sum(1, keepdims=True) - np.eye(2)[label]
        back = (error @ self.weights.T / size)[owner]
        self.weights -= rate * mean.T @ error / n
        self.bias -= rate * error.mean(0)
        for j in range(DIMENSIONS):
            self.vectors[:, j] -= rate * np.bincount(bag, back[:, j], BUCKETS)

    def fit(self, texts: list[bytes], labels: np.ndarray, passes: tuple[int, int] = (1, 12), batch: int = 50) -> SubwordSoftmax:
        """Learn from whole documents, then from the highest spots of each.

        Toxic documents mostly hold several toxic words, so more than one spot counts.
        """
        order = np.random.default_rng(1).permutation(len(texts))
        parts = [order[i : i + batch] for i in range(0, len(order), batch)]
        batches = [(Spots([texts[j] for j in some]), labels[some]) for some in parts]
        for k in range(sum(passes)):
            for spots, label in batches:
                if not len(spots.text):
                    continue
                if k < passes[0]:
                    last = np.append(spots.firsts[1:], len(spots.text)) - 1
                    chosen, ends = spots.firsts, spots.ends[last]
                else:
                    ranked = np.lexsort((-spots.scores(self.value, self.offset), spots.text))
                    place = np.arange(len(ranked)) - np.repeat(spots.firsts, np.diff([*spots.firsts, len(ranked)]))
                    chosen = np.sort(ranked[place < SPOTS_LEARNED])
                    ends = spots.ends[chosen]
                self.step(*spots.bags(spots.starts[chosen], ends), label[spots.text[chosen]], 4.0 if k < passes[0] else 1.0)
        return self


def train(
    documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS, max_bytes: int = SAMPLE_BYTES
) -> SubwordSoftmax:
    """Fit on at most ``per_class`` documents of each class.

    ``documents`` has (doc_id, text), ``labels`` (doc_id, toxic) with a row per id.
    The sample is the documents of at most ``max_bytes`` whose ids hash lowest, so
    it fits on the driver; only its texts move. Without both classes the model has
    no opinion.
    """
    sizes = documents.select("doc_id", F.octet_length("text").alias("size")).where(F.col("size") <= max_bytes)
    known = sizes.join(labels, "doc_id").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [
        known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for label in (0, 1)
    ]
    sample = documents.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").where(F.octet_length("text") <= max_bytes)
    rows = sorted((text, label) for text, label in sample.select("text", "toxic").limit(2 * per_class).collect())
    model = SubwordSoftmax()
    label_of = np.array([label for _, label in rows], np.int64)
    if len(set(label_of.tolist())) < 2:
        model.vectors[:] = 0
        return model
    return model.fit([text.encode() for text, _ in rows], label_of)


def score_texts(documents: DataFrame, model: SubwordSoftmax, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from ``threshold`` on).

    Whole texts are read; texts that are null or have no words score 0.
    """
    value, offset = model.value.astype(np.float32), model.offset

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0)]
            for _, texts in text_blocks(batch, "text"):
                spots = Spots(texts)
                found.append(spots.highest(spots.scores(value, offset)))
            odds = np.concatenate(found)
            scores = 1 / (1 + np.exp(-np.clip(odds, -700, 700)))
            scores[odds == -np.inf] = 0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                [*batch.schema.names, "score", "predicted"],
            )

    kept = documents.drop("score", "predicted")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "score double, predicted int"])
    return kept.mapInArrow(score, schema)
