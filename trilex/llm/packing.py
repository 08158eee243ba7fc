"""Pack tokenized documents into sequences of bounded length.

The plan is made over the histogram of piece lengths, which has as many entries
as a sequence has tokens, whatever the number of documents: best-fit decreasing
puts whole groups of equally long pieces into whole groups of equally full
sequences. Pieces are then numbered within their length, and the number tells a
piece its planned place.
"""

from __future__ import annotations

import bisect
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilex.config import run_dir
from trilex.llm.blocks import Joined, SpanHash, text_blocks
from trilex.llm.columns import with_rank
from trilex.plans.staging import stage

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL = b"<|endoftext|>"
KNOWN_PARTS = 500_000  # parts whose ids a task remembers, about 100 MB
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
SLOTS = "length long, first long, last long, per_sequence long, sequence long, at long"


class BlockTokenizer:
    """Token ids of many texts, by the byte-level vocabulary in ``folder``.

    Texts are cut before spaces and line ends at which the vocabulary's split
    pattern always starts a new token; each different part is tokenized once.
    """

    def __init__(self, folder: str):
        import base64

        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.folder, self.special = folder, None
        self.known: dict[int, bytes] = {}

    def with_special(self, text: bytes) -> np.ndarray:
        """Ids of a text that spells out the special token, which is matched before anything else."""
        if self.special is None:
            from tokenizers import Tokenizer

            self.special = Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
        return np.array(self.special.encode(text.decode(), add_special_tokens=False).ids, np.uint32)

    def __call__(self, texts: list[bytes]) -> list[np.ndarray]:
        joined = Joined(texts)
        data = joined.data
        before, after = np.append(np.uint8(0), data[:-1]), np.append(data[1:], np.uint8(0))
        # lead bytes C2, E1, E2 and E3 may start a white space character
        word_follows = (after > 0x20) & ~np.isin(after, (0xC2, 0xE1, 0xE2, 0xE3))
        cut = (data == 0x20) & word_follows | (data == 0x0A) & (before > 0x20) & (before < 0x7F)
        filled = joined.ends > joined.starts
        cut[0] = False
        cut[joined.ends] = False
        cut[joined.starts[filled]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        text = np.searchsorted(joined.starts, starts, "right") - 1
        ends = np.minimum(ends, joined.ends[text])
        keys, first, which = np.unique(SpanHash(data).of(starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        if len(self.known) > KNOWN_PARTS:
            self.known.clear()
        parts = []
        for key, start, end in zip(keys.tolist(), starts[first].tolist(), ends[first].tolist()):
            part = self.known.get(key)
            if part is None:
                part = self.known[key] = array("I", self.encode(raw[start:end].decode())).tobytes()
            parts.append(part)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        flat = np.frombuffer(b"".join(parts), np.uint32)
        at = np.cumsum(sizes) - sizes
        each = sizes[which]
        stop = np.cumsum(each)
        ids = flat[np.repeat(at[which] - (stop - each), each) + np.arange(stop[-1] if len(stop) else 0)]
        count = np.zeros(len(texts), np.int64)
        np.add.at(count, text, each)
        found = np.split(ids, np.cumsum(count)[:-1])
        if SPECIAL in raw:
            found = [self.with_special(t) if SPECIAL in t else ids for t, ids in zip(texts, found)]
        return found


def token_pieces(documents: DataFrame, tokenizer_dir: str, limit: int = 1024, end_id: int = 2) -> DataFrame:
    """Pieces (doc_id, piece, start, length, ids_crc32) of all documents' token ids.

    Each document ends with ``end_id``; a null text is empty and gives that id
    alone. Only documents above ``limit`` are cut; their first piece takes what
    full pieces leave. Repeated rows are documents of their own.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = BlockTokenizer(tokenizer_dir)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for first, texts in text_blocks(batch, "text"):
                for row, ids in enumerate(tokenize(texts), first):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    stops = range((len(ids) - 1) % limit + 1, len(ids) + 1, limit)
                    start = 0
                    for piece, stop in enumerate(stops):
                        rows.append((row, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
                        start = stop
            columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(columns[0])), pa.array(columns[1].astype(np.int32)),
                 *map(pa.array, columns[2:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def best_fit(histogram: dict[int, int], limit: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``histogram[length]`` pieces of each length, longest first.

    A row (length, first, last, per_sequence, sequence, at) says that the pieces
    numbered first..last of this length lie in sequences from ``sequence`` on,
    ``per_sequence`` in each, from offset ``at``.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> sequences as (first, how many)
    frees: list[int] = []
    places, opened = [], 0

    def put_back(free: int, first: int, n: int) -> None:
        if n and free:
            if free not in room:
                bisect.insort(frees, free)
            room.setdefault(free, []).append((first, n))

    for length in sorted(histogram, reverse=True):
        done, count = 0, histogram[length]
        while done < count:
            i = bisect.bisect_left(frees, length)
            if i < len(frees):
                free = frees[i]
                first, n = room[free].pop()
                if not room[free]:
                    del room[free], frees[i]
            else:
                free, first, n = limit, opened, -(-(count - done) // (limit // length))
                opened += n
            each = free // length
            full = min(n, (count - done) // each)
            rest = count - done - full * each if full < n else 0
            if full:
                places.append((length, done, done + full * each - 1, each, first, limit - free))
                done += full * each
            if rest:
                places.append((length, done, done + rest - 1, rest, first + full, limit - free))
                done += rest
            put_back(free - each * length, first, full)
            put_back(free - rest * length, first + full, 1 if rest else 0)
            put_back(free, first + full + (rest > 0), n - full - (rest > 0))
    return places


def pack_documents(documents: DataFrame, tokenizer_dir: str, limit: int = 1024, end_id: int = 2) -> DataFrame:
    """The pieces of :func:`token_pieces` with ``sequence_id`` and ``offset``.

    Offsets leave no gaps, and no sequence exceeds ``limit`` tokens.
    """
    spark = documents.sparkSession
    pieces = stage(token_pieces(documents, tokenizer_dir, limit, end_id), f"{run_dir(spark, 'packing')}/pieces")
    histogram = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most ``limit`` rows
    places = spark.createDataFrame(best_fit(histogram, limit), SLOTS)
    ranked = with_rank(pieces, ["length"], ["doc_id", "piece", "ids_crc32", "start"])
    place = F.col("rank") - F.col("first")
    return ranked.join(
        F.broadcast(places), (ranked["length"] == places["length"]) & F.col("rank").between(F.col("first"), F.col("last"))
    ).select(
        "doc_id", "piece", "start", ranked["length"], "ids_crc32",
        (F.col("sequence") + F.floor(place / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("at") + place % F.col("per_sequence") * ranked["length"]).alias("offset"),
    )
