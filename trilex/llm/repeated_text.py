"""Remove passages that occur more than once in a collection, byte by byte.

A byte goes if a string of ``length`` bytes that covers it starts anywhere else.
Such strings are found in a suffix array over many texts, built column by column:
each round puts more symbols in front of every text's suffixes and orders them
by these, keeping the order of the round before (Bauer, Cox and Rosone).
Equal strings then are neighbours.

To spread this over a cluster, every window of ``length`` bytes is filed under an
anchor, the piece of half its length in it whose hash is smallest. Equal windows
have equal anchors, so only windows whose anchor occurs again need comparing, and
those of one anchor meet in one bin. Neighbouring windows mostly share an anchor and
travel together as one slice of text; equal slices travel once.

A passage that very many texts share has other text around it in each, so the anchors
at its edges have a different slice for every text. The slices of such a crowded anchor
are taken as texts of their own and filed again under longer anchors: what lies within
the passage gives equal slices, and only the shorter ends go on differing. An anchor as
long as a window has one slice, so this ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilex.config import run_dir
from trilex.llm.blocks import Joined, SpanHash, text_blocks
from trilex.llm.columns import broadcast_if_small, free_names
from trilex.plans.staging import scratch_dir, stage

BLOCK = SEGMENT = 1 << 18
PLACE_BITS = 24
BIN_BYTES = 80_000
BINS_IN_TASK = 16  # more of them from MAX_TASKS tasks on
MAX_TASKS = 100_000
BROADCAST_ANCHORS = 4_000_000
ADDED = ("text_bytes", "n_bytes", "n_removed", "n_spans")


def sorted_suffixes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Starts of all non-empty suffixes of the texts ``data[starts[i]:ends[i]]``, in order.

    Suffixes that are equal to their text's end stay in the order of the texts.
    The texts must not touch. A round adds two columns: suffixes of no and of one
    symbol are its seeds, all others are two symbols longer than one in order.
    """
    before = np.full(len(data) + 1, 2, np.uint8)  # symbols in front of a place, counted up to two
    before[starts + 1] = 1
    before[starts] = 0
    goes_on = before == 2
    pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    single = ends[ends > starts] - 1
    single = single[np.argsort(data[single], kind="stable")]
    alone = data[single].astype(np.uint16) << 8  # comes before all pairs with this first symbol
    order = np.concatenate([ends, single])
    for _ in range(int((ends - starts).max(initial=0)) // 2):
        longer = order[goes_on[order]] - 2
        symbols = np.concatenate([alone, pairs[longer]])
        order = np.concatenate([ends, np.concatenate([single, longer])[np.argsort(symbols, kind="stable")]])
    return order[len(ends) :]


def repeated_windows(slices: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """(slice, offset) of every string of ``length`` bytes that occurs again in the slices."""
    joined = Joined(slices)
    order = sorted_suffixes(joined.data, joined.starts, joined.ends)
    owner = np.searchsorted(joined.starts, order, "right") - 1
    whole = joined.ends[owner] - order >= length
    order, owner = order[whole], owner[whole]
    names = SpanHash(joined.data).of(order, order + length)
    same = np.flatnonzero(names[1:] == names[:-1])  # neighbours whose common prefix is long enough
    again = np.unique(np.concatenate([same, same + 1]))
    return owner[again], order[again] - joined.starts[owner[again]]


def anchored_slices(texts: list[bytes], length: int, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, anchor hash, slice hash, start, end, shift) of the slices of all texts, and the array they are cut from.

    A slice covers neighbouring windows with the same anchor of ``size`` bytes. Long texts are
    worked on in overlapping segments that have no window in common; ``shift`` turns
    a place in the array into one in the text. An array holds segments of up to
    BLOCK bytes, so that every place in it fits PLACE_BITS.
    """
    segments = [
        (i, at, text[at : at + SEGMENT + length - 1])
        for i, text in enumerate(texts)
        for at in range(0, max(len(text) - length + 1, 0), SEGMENT)
    ]
    first, held = 0, 0
    for k, (_, _, segment) in enumerate(segments):
        if held and held + len(segment) > BLOCK:
            yield _slices_of(segments[first:k], length, size)
            first, held = k, 0
        held += len(segment)
    if segments:
        yield _slices_of(segments[first:], length, size)


def _slices_of(segments: list[tuple[int, int, bytes]], length: int, size: int) -> tuple[np.ndarray, ...]:
    """The slices of some segments (text, place in the text, bytes)."""
    joined = Joined([s for _, _, s in segments])
    data = joined.data
    hashes = SpanHash(data)
    names = hashes.windows(size)
    # the smallest hash in each window, the leftmost of equal ones
    place = np.uint64((1 << PLACE_BITS) - 1)
    least, reach = names & ~place | np.arange(len(names), dtype=np.uint64), 1
    span = length - size + 1
    while reach < span:
        step = min(reach, span - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    anchor = (least & place).astype(np.int64)
    first = np.union1d(joined.starts, np.flatnonzero(anchor[1:] != anchor[:-1]) + 1)
    owner = np.searchsorted(joined.starts, first, "right") - 1
    final = joined.ends[owner] - length
    last = np.minimum(np.append(first[1:], len(anchor)) - 1, final)
    inside = first <= final
    begin, owner = first[inside], owner[inside]
    end = last[inside] + length
    text, base = (np.array([s[k] for s in segments], np.int64) for k in (0, 1))
    found = names[anchor[begin]], hashes.of(begin, end)
    return text[owner], *(x.view(np.int64) for x in found), begin, end, base[owner] - joined.starts[owner], data


def longer_anchor(size: int, length: int) -> int:
    """The next size of anchors, with a fifth of the places in a window."""
    return length - (length - size) // 5


def repeated_spans(texts: DataFrame, length: int, folder: str, size: int | None = None) -> DataFrame:
    """(text_key, from, to): stretches of ``texts`` (text_key, text) that repeated strings cover.

    Texts with the same key are the same text. Stretches may overlap and recur.
    ``size`` is that of the anchors, at first half of ``length``.
    """
    size = size or length // 2

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_blocks(batch, "text", BLOCK):
                for _, anchor, *_ in anchored_slices(texts, length, size):
                    found, times = np.unique(anchor, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times)], ["anchor", "n"])

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("text_key").to_numpy()
            for row, texts in text_blocks(batch, "text", BLOCK):
                for text, anchor, name, begin, end, shift, data in anchored_slices(texts, length, size):
                    raw = data.tobytes()
                    cut = pa.array([raw[b:e] for b, e in zip(begin.tolist(), end.tolist())], pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor), pa.array(name), pa.array(keys[row + text]), pa.array(begin + shift), cut],
                        ["anchor", "slice", "text_key", "start", "bytes"],
                    )

    counts = texts.select("text").mapInArrow(anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    again = stage(counts.where("n > 1").select("anchor"), f"{folder}/anchors")
    wanted = broadcast_if_small(again, BROADCAST_ANCHORS)
    found = stage(
        texts.mapInArrow(slices, "anchor long, slice long, text_key long, start long, bytes binary").join(wanted, "anchor"),
        f"{folder}/slices",
    )
    different = found.groupBy("anchor", "slice").agg(F.count(F.lit(1)).alias("n"), F.any_value("bytes").alias("bytes"))
    different = stage(different, f"{folder}/different")
    # an anchor with one slice has nothing left to compare
    sizes = different.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("bytes")).alias("size"))
    crowded = (F.col("size") > BIN_BYTES) & F.lit(size < length)
    several = sizes.where("n > 1").select("anchor", crowded.alias("crowded"))
    unlike = stage(different.drop("n").join(several, "anchor").select("anchor", "slice", "bytes", "crowded"), f"{folder}/unlike")
    crowded, unlike = unlike.where("crowded"), unlike.where("not crowded")
    bins = (unlike.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0) // BIN_BYTES + 1

    def compare(table: pa.Table) -> pa.Table:
        texts = table.column("bytes").to_pylist()
        which, offset = repeated_windows(texts, length)
        order = np.lexsort((offset, which))
        which, offset = which[order], offset[order]
        first = np.ones(len(which), bool)
        first[1:] = (which[1:] != which[:-1]) | (offset[1:] > offset[:-1] + length)
        first = np.flatnonzero(first)
        last = np.append(first[1:], len(which))[: len(first)] - 1
        picked = table.select(["anchor", "slice"]).take(pa.array(which[first]))
        return picked.append_column("from", pa.array(offset[first])).append_column("to", pa.array(offset[last] + length))

    # a slice found twice is repeated as a whole; the others are compared within their anchor
    twice = different.where("n > 1").select("anchor", "slice", F.lit(0).cast("long").alias("from"), F.octet_length("bytes").cast("long").alias("to"))
    binned = unlike.withColumn("bin", F.pmod(F.xxhash64("anchor"), F.lit(bins)))
    # bins are small but take long to sort, so their bytes say little about how many fit a task
    binned = binned.repartition(min(bins // BINS_IN_TASK + 1, MAX_TASKS), "bin")
    covered = twice.union(binned.groupBy("bin").applyInArrow(compare, "anchor long, slice long, `from` long, `to` long"))
    if not crowded.isEmpty():
        parts = crowded.select(F.col("slice").alias("text_key"), F.col("bytes").alias("text"))
        inner = repeated_spans(parts, length, f"{folder}/longer", longer_anchor(size, length))
        # windows of one slice all hold its anchor and so overlap: what they cover is one stretch
        inner = inner.groupBy(F.col("text_key").alias("slice")).agg(F.min("from").alias("from"), F.max("to").alias("to"))
        covered = covered.union(crowded.select("anchor", "slice").join(inner, "slice").select("anchor", "slice", "from", "to"))
    covered = stage(covered, f"{folder}/covered")
    places = found.select("anchor", "slice", "text_key", "start").join(covered, ["anchor", "slice"])
    return places.select("text_key", (F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same stretches without overlaps, touching ones joined."""
    out: list[list[int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([begin, end])
    return [(b, e) for b, e in out]


def without_repeats(documents: DataFrame, length: int = 200, whole_characters: bool = False) -> DataFrame:
    """``documents`` with text_bytes (what is left of the text), n_bytes, n_removed and n_spans.

    Strings are judged on the input, so all places of a repeated string go; what
    remains may start or end within a character, unless ``whole_characters`` asks
    for the bytes of split ones to go too. A null text counts as empty.
    Repeated rows repeat each other's text. Own columns with the added names are
    replaced, all others stay.
    """
    folder = run_dir(documents.sparkSession, "repeats")
    texts = documents.where(F.octet_length("text") >= length).select(F.xxhash64("text").alias("text_key"), "text")
    copies = texts.groupBy("text_key").count()
    copied = copies.where("count > 1").select("text_key", F.lit(True).alias("copied"))
    span = F.struct("from", "to").alias("span")
    # slices take several times the space of the texts, so they go before the texts are moved
    with scratch_dir(documents.sparkSession, "slices") as scratch:
        spans = repeated_spans(texts, length, scratch).select("text_key", span).distinct()
        spans = stage(spans.groupBy("text_key").agg(F.collect_list("span").alias("spans")), f"{folder}/spans")
    plain = documents.drop(*ADDED)
    kept_columns = plain.columns
    key, own_spans, own_copied = free_names(plain, "text_key", "spans", "copied")
    # texts that occur twice go as a whole and need no stretches, however many copies there are
    marks = spans.join(copied, "text_key", "full_outer").select(
        F.col("text_key").alias(key), F.when(F.col("copied").isNull(), F.col("spans")).alias(own_spans),
        F.coalesce("copied", F.lit(False)).alias(own_copied),
    )
    marks = stage(marks, f"{folder}/marks")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, counts = [], []
            spans, copied = batch.column(own_spans), batch.column(own_copied)
            texts = (t for _, some in text_blocks(batch, "text") for t in some)
            for text, found, whole in zip(texts, spans, copied):
                size = len(text)
                cuts = [(0, size)] if whole.as_py() else merged([(s["from"], s["to"]) for s in found.as_py() or []])
                pieces = [text[b:e] for b, e in zip([0, *(e for _, e in cuts)], [*(b for b, _ in cuts), size])]
                if whole_characters and cuts:
                    pieces = [p.decode(errors="ignore").encode() for p in pieces]
                kept = b"".join(pieces)
                left.append(kept)
                counts.append((size, size - len(kept), len(cuts)))
            numbers = np.array(counts, np.int64).reshape(-1, 3).T
            columns = [batch.column(c) for c in kept_columns]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(left, pa.binary()), *map(pa.array, numbers)], [*kept_columns, *ADDED])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema), "text_bytes binary, n_bytes long, n_removed long, n_spans long"])
    return plain.join(marks, F.xxhash64("text") == F.col(key), "left").drop(key).mapInArrow(remove, schema)
