"""Score texts by a two-word model with deleted interpolation.

The probability of a word after another mixes three estimates: the pair's share
of its context, the word's share of all tokens, and a smoothed share that also
covers unseen words. How far each is trusted depends on how often the context was
seen; the weights for each range of context counts are learned by expectation
maximisation on part of the training texts, with counts from the rest.

To keep word pairs from being shuffled one by one, texts are read in blocks. A
block asks once for each of its different words and pairs, in pieces filed by
hash. Where the pieces with the same hashes meet, their counts are added up and
go back to the blocks in the order in which they were asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trilex.config import run_dir
from trilex.llm.blocks import Joined, SpanHash, text_blocks
from trilex.llm.columns import free_names
from trilex.plans.staging import stage

END, START = 1, 2  # stand for the end of a text and for what precedes its first word
BLOCK = 3 << 20
BUCKET_TOKENS = 500_000
ROUNDS = 12
MAX_BUCKET = 65  # one for each number of bits that a count may have


def packed(numbers: np.ndarray) -> bytes:
    """Non-negative integers in as few bytes each as the largest needs, equal places together."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    return bytes([width]) + planes.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, : data[0]] = planes.T
    return out.view("<u8").ravel()


def word_blocks(texts: DataFrame) -> DataFrame:
    """Blocks of texts of the same part, from (text_key, part, text).

    ``words`` has the hashes of a block's different words, ``tokens`` the place
    of every token in them and ``lengths`` the number of tokens of each text.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.column("part").unique():
                same = batch.filter(pc.equal(batch.column("part"), part))
                for row, some in text_blocks(same, "text", BLOCK):
                    joined = Joined(some, lower=True)
                    starts, ends, firsts = joined.words()
                    hashes = np.insert(SpanHash(joined.data).of(starts, ends), firsts[1:], END)
                    words, tokens = np.unique(hashes, return_inverse=True)
                    keys = same.column("text_key").slice(row, len(some)).to_pylist()
                    lengths = np.diff(firsts) + 1
                    yield pa.RecordBatch.from_pylist(
                        [{"part": part.as_py(), "n_tokens": len(tokens), "text_keys": keys, "lengths": packed(lengths),
                          "words": packed(words), "tokens": packed(tokens)}],
                        pa.schema([("part", pa.int32()), ("n_tokens", pa.int64()), ("text_keys", pa.list_(pa.int64())),
                                   ("lengths", pa.binary()), ("words", pa.binary()), ("tokens", pa.binary())]),
                    )

    schema = "part int, n_tokens long, text_keys array<long>, lengths binary, words binary, tokens binary"
    return texts.select("text_key", "part", "text").mapInArrow(index, schema).withColumn("block", F.monotonically_increasing_id())


class Block:
    """A block's different words and pairs; ``pair[i]`` is the pair that token ``i`` ends."""

    def __init__(self, lengths: bytes, words: bytes, tokens: bytes):
        self.words, self.tokens = unpacked(words), unpacked(tokens).astype(np.int64)
        self.begins = np.concatenate([[0], np.cumsum(unpacked(lengths).astype(np.int64))])
        before = np.concatenate([[0], self.tokens[:-1] + 1])
        before[self.begins[:-1]] = 0
        size = len(self.words)
        pairs, self.pair, self.times = np.unique(before * size + self.tokens, return_inverse=True, return_counts=True)
        self.before, self.word = pairs // size, pairs % size
        named = np.concatenate([np.array([START], np.uint64), self.words])
        joint = (named[self.before] * np.uint64(0x9E3779B97F4A7C15)) ^ self.words[self.word]
        joint = (joint ^ (joint >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        joint ^= joint >> np.uint64(29)
        # the last bit tells words from pairs
        names = np.concatenate([self.words | np.uint64(1), joint & ~np.uint64(1)])
        self.order = np.argsort(names)
        self.names = names[self.order]

    def counts(self) -> np.ndarray:
        """How often each name occurs in the block."""
        return np.concatenate([np.bincount(self.tokens, minlength=len(self.words)), self.times])[self.order]

    def estimates(self, found: np.ndarray, total: int, distinct: int) -> dict[str, np.ndarray]:
        """For each pair: the range of its context's count, and the three estimates, from the counts found for all names."""
        counts = np.empty(len(self.order), np.int64)
        counts[self.order] = found
        words, pairs = np.split(counts, [len(self.words)])
        # a text has one start and one end
        end = np.searchsorted(self.words, np.uint64(END))
        context = np.concatenate([words[[end]], words])[self.before]
        return {
            "bucket": np.where(context > 0, np.frexp(context)[1], 0).astype(np.int32),
            "p2": pairs / np.maximum(context, 1),
            "p1": words[self.word] / max(total, 1),
            "p0": (words[self.word] + 0.5) / (total + 0.5 * (distinct + 1)),
        }


def total_counts(blocks: DataFrame, buckets: int) -> DataFrame:
    """(block, part, bucket, all_n, main_n, all_words, main_words): counts in all training texts and in those of part 2.

    The counts are of the block's names in their order, a piece for each bucket.
    The numbers of different words are those of the bucket, in one row of each.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                block = Block(row["lengths"], row["words"], row["tokens"])
                counts = block.counts()
                bucket = ((block.names >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
                pieces = [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(bucket)])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[cuts]), pa.array([row["block"]] * len(cuts), pa.int64()), pa.array([row["part"]] * len(cuts), pa.int32()),
                     pa.array([packed(np.diff(block.names[p], prepend=np.uint64(0))) for p in pieces], pa.binary()),
                     pa.array([packed(counts[p]) for p in pieces], pa.binary())],
                    ["bucket", "block", "part", "names", "n"],
                )

    def answer(table: pa.Table) -> pa.Table:
        names = [np.cumsum(unpacked(x), dtype=np.uint64) for x in table.column("names").to_pylist()]
        sizes = [len(x) for x in names]
        part = np.repeat(table.column("part").to_numpy(), sizes)
        n = np.concatenate([unpacked(x) for x in table.column("n").to_pylist()])
        distinct, place = np.unique(np.concatenate(names), return_inverse=True)
        is_word = distinct % np.uint64(2) == 1
        columns = [table.column(c) for c in ("block", "part", "bucket")]
        different = []
        for counted in (part > 0, part == 2):
            sums = np.bincount(place, n * counted).astype(np.int64)
            pieces = np.split(sums[place], np.cumsum(sizes)[:-1])
            columns.append(pa.array([packed(x) for x in pieces], pa.binary()))
            different.append([int(np.count_nonzero(sums[is_word])), *[0] * (len(sizes) - 1)])
        return pa.table([*columns, *different], names=["block", "part", "bucket", "all_n", "main_n", "all_words", "main_words"])

    asked = blocks.select("block", "part", "lengths", "words", "tokens").mapInArrow(
        ask, "bucket long, block long, part int, names binary, n binary"
    )
    return asked.groupBy("bucket").applyInArrow(
        answer, "block long, part int, bucket long, all_n binary, main_n binary, all_words long, main_words long"
    )


def leading_bits(count: np.ndarray) -> np.ndarray:
    """Counts below 16 as they are, larger ones with zeros after their four leading bits.

    This keeps the table that the weights are learned from small, however large the counts are.
    """
    shift = np.maximum(np.frexp(count)[1] - 4, 0)
    return count >> shift << shift


def learn_weights(held: DataFrame) -> list[tuple[float, float, float]]:
    """Weights of (p2, p1, p0) for each bucket by expectation maximisation on (bucket, p2, p1, p0, n)."""
    weights = [(0.4, 0.5, 0.1) if b else (0.0, 0.8, 0.2) for b in range(MAX_BUCKET)]
    for _ in range(ROUNDS):
        table = F.array(*(F.array(*map(F.lit, w)) for w in weights))
        w = lambda i: F.element_at(F.element_at(table, F.col("bucket") + 1), i + 1)
        parts = [w(i) * F.col(p) for i, p in enumerate(("p2", "p1", "p0"))]
        share = [F.sum(F.col("n") * part / (parts[0] + parts[1] + parts[2])).alias(f"s{i}") for i, part in enumerate(parts)]
        for row in held.groupBy("bucket").agg(*share).collect():  # a row per bucket
            total = row.s0 + row.s1 + row.s2
            weights[row.bucket] = (row.s0 / total, row.s1 / total, row.s2 / total)
    # words that no training text has need some of the smoothed share everywhere
    return [tuple(x * (1 - 1e-4) + 1e-4 * (i == 2) for i, x in enumerate(w)) for w in weights]


def score_texts(documents: DataFrame, part: Column) -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score (log10) to ``documents``.

    ``part`` says what a document is for: 2 to count, 1 to learn weights on and, in
    the end, to count too, 0 only to be scored. A null text is empty and has the end
    token alone. Scores depend on the text only, and repeated rows count each. Own
    columns with the added names are replaced, all others stay.
    """
    folder = run_dir(documents.sparkSession, "language-model")
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    blocks = stage(word_blocks(documents.select("text", key.alias("text_key"), part.cast("int").alias("part"))), f"{folder}/blocks")
    tokens = blocks.agg(
        F.sum("n_tokens").alias("n"), F.sum(F.when(F.col("part") > 0, F.col("n_tokens"))).alias("all"),
        F.sum(F.when(F.col("part") == 2, F.col("n_tokens"))).alias("main"),
    ).first()
    all_tokens, main_tokens = tokens["all"] or 0, tokens["main"] or 0
    counts = stage(total_counts(blocks, (tokens["n"] or 0) // BUCKET_TOKENS + 1), f"{folder}/counts")
    words = counts.agg(F.sum("all_words").alias("all"), F.sum("main_words").alias("main")).first()
    all_words, main_words = words["all"] or 0, words["main"] or 0

    def block_of(table: pa.Table) -> Block:
        return Block(*(table.column(c)[0].as_py() for c in ("lengths", "words", "tokens")))

    def in_order(replies: pa.Table) -> np.ndarray:
        return np.concatenate([unpacked(x) for x in replies.sort_by("bucket").column("n").to_pylist()]).astype(np.int64)

    def held_pairs(table: pa.Table, replies: pa.Table) -> pa.Table:
        block = block_of(table)
        found = block.estimates(leading_bits(in_order(replies)), main_tokens, main_words)
        return pa.table({**found, "n": block.times})

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        block = block_of(table)
        found = block.estimates(in_order(replies), all_tokens, all_words)
        mixed = sum(weights[found["bucket"], i] * found[p] for i, p in enumerate(("p2", "p1", "p0")))
        by_text = lambda of_pair: np.add.reduceat(of_pair[block.pair], block.begins[:-1])
        return pa.table({
            "text_key": table.column("text_keys")[0].values,
            "n_tokens": np.diff(block.begins),
            "n_known": by_text((found["p1"] > 0).astype(np.int64)),
            "base_score": by_text(np.log10(found["p0"])),
            "score": by_text(np.log10(mixed)),
        })

    def with_counts(some: DataFrame, replies: DataFrame, count: str):
        return some.groupBy("block").cogroup(replies.select("block", "bucket", F.col(count).alias("n")).groupBy("block"))

    pairs = with_counts(blocks.where("part = 1"), counts.where("part = 1"), "main_n").applyInArrow(
        held_pairs, "bucket int, p2 double, p1 double, p0 double, n long"
    )
    weights = np.array(learn_weights(stage(pairs.groupBy("bucket", "p2", "p1", "p0").agg(F.sum("n").alias("n")), f"{folder}/held")))
    scored = with_counts(blocks, counts, "all_n").applyInArrow(
        score, "text_key long, n_tokens long, n_known long, base_score double, score double"
    )
    added = ["n_tokens", "n_known", "base_score", "score"]
    scores = stage(scored.groupBy("text_key").agg(*(F.any_value(c).alias(c) for c in added)), f"{folder}/scores")
    plain = documents.drop(*added, "train_tokens")
    (text_key,) = free_names(plain, "text_key")
    scores = scores.select(F.col("text_key").alias(text_key), "n_tokens", "n_known", F.lit(all_tokens).cast("long").alias("train_tokens"), "base_score", "score")
    return plain.join(scores, key == F.col(text_key)).drop(text_key)
