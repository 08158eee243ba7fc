"""Group documents whose sets of word n-grams are nearly equal.

Two documents link if the Jaccard similarity of their sets reaches a threshold;
a component is what links connect. The search is exact:

1. Documents with equal sets are one node, named by the set's hash.
2. Similar sets share some n-grams among the first few of each in any common order;
   here common n-grams come last. Nodes that have enough such n-grams with others
   are looked at whole: most of all their n-grams must be found in others as well,
   which a text with one shared passage fails. Those left with a common n-gram are
   linked to the first of them, not paired.
3. Nodes brought together lie in the same bin. In a bin, a set looks for others by
   T-occurrence search (DivideSkip): the short inverted lists of its n-grams are
   merged, the long ones only probed for those found. Nodes already connected are
   not compared again.
4. A crowd larger than a bin is dealt over several, each with the same few members
   as pivots. Members that the pivots didn't connect to the crowd's main component
   then visit the other bins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trilex.config import run_dir
from trilex.llm.blocks import Joined, SpanHash, shingles, text_blocks
from trilex.llm.columns import hash_bucket
from trilex.llm.components import components
from trilex.plans.staging import scratch_dir, stage

COMMON_NGRAMS = 100_000  # how many of the most common n-grams are put last; any number gives the same result
COMMON_IN_BLOCK = 8
BIN_NODES = 2000
PIVOTS = 8
BROADCAST_NODES = 1_000_000


@dataclass(frozen=True)
class Similarity:
    """Sets of ``words``-word n-grams link from ``percent`` per cent Jaccard similarity on."""

    words: int = 5
    percent: int = 80

    def least_shared(self, size: int) -> int:
        """What a set of ``size`` shares with any set it links with."""
        return -(-self.percent * size // 100)

    def links(self, shared: int, a: int, b: int) -> bool:
        return 100 * shared >= self.percent * (a + b - shared)


def shared_first(size):
    """How many of their first n-grams similar sets share at least; the first ones reach that much further."""
    return 1 + (size - size % 16) / 16 if isinstance(size, Column) else 1 + size // 16


def text_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of all texts in a row, and where each text's begin."""
    joined = Joined(texts, lower=True)
    starts, ends, firsts = joined.words()
    grams, text = shingles(SpanHash(joined.data).of(starts, ends), firsts, words)
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def set_names(grams: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set, equal for equal sets."""
    spread = grams * np.uint64(0xD6E8FEB86659FD93)
    spread ^= spread >> np.uint64(32)
    spread *= np.uint64(0xA0761D6478BD642F)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread, dtype=np.uint64)])
    return (sums[begins[1:]] - sums[begins[:-1]]).view(np.int64)


def common_ngrams(documents: DataFrame, words: int) -> np.ndarray:
    """The n-grams found in the most documents, from counts over blocks of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_blocks(batch, "text"):
                found, times = np.unique(text_sets(texts, words)[0], return_counts=True)
                often = times >= COMMON_IN_BLOCK
                yield pa.RecordBatch.from_arrays([found[often].view(np.int64), times[often]], ["gram", "n"])

    counts = documents.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "gram").limit(COMMON_NGRAMS).select("gram").toArrow()
    return np.sort(rows.column("gram").to_numpy().astype(np.int64).view(np.uint64))


def named_sets(documents: DataFrame, rule: Similarity, common: np.ndarray) -> DataFrame:
    """(doc_id, node, size, first): each document's set name and size, and the rare n-grams it is found by."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_blocks(batch, "text"):
                grams, begins = text_sets(texts, rule.words)
                sizes = np.diff(begins)
                text = np.repeat(np.arange(len(texts)), sizes)
                order = np.lexsort((grams, np.isin(grams, common), text))
                place = np.arange(len(grams)) - begins[text]
                reach = sizes - -(-rule.percent * sizes // 100) + shared_first(sizes)
                keep = place < reach[text]
                ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, reach, 0))]).astype(np.int32)
                first = pa.ListArray.from_arrays(pa.array(ends), pa.array(grams[order][keep].view(np.int64)))
                names = pa.array(set_names(grams, begins), mask=sizes == 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)), names, pa.array(sizes), first],
                    ["doc_id", "node", "size", "first"],
                )

    return documents.select("doc_id", "text").mapInArrow(name, "doc_id long, node long, size long, first array<long>")


def found_again(postings: DataFrame) -> DataFrame:
    """The rows (gram, node) whose n-gram another node has too, plus a few at the ends of partitions."""
    ordered = postings.repartitionByRange("gram", "node").sortWithinPartitions("gram", "node")

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gram = batch.column(0).to_numpy()
            same = np.concatenate([[True], gram[1:] == gram[:-1], [True]])
            yield batch.filter(pa.array(same[1:] | same[:-1]))

    return ordered.mapInArrow(pick, "gram long, node long")


def shared_ngram_links(postings: DataFrame) -> DataFrame:
    """Links (a, b) that connect all nodes with a common n-gram, from rows (gram, node).

    Sorted by n-gram over all partitions, equal ones are neighbours however many
    they are; each node links to the first of its run in the partition. The last
    row of each comes back to link runs that go on in the next.
    """
    ordered = postings.repartitionByRange("gram", "node").sortWithinPartitions("gram", "node")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = last = opening = None
        for batch in batches:
            if not batch.num_rows:
                continue
            gram, node = (batch.column(i).to_numpy() for i in range(2))
            begins = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]]))
            heads = node[begins]
            if head is not None and gram[0] == head[0]:
                heads[0] = head[1]
            run = np.repeat(heads, np.diff([*begins, len(gram)]))
            pairs = np.unique(np.stack([node, run], 1)[node != run], axis=0)
            yield pa.RecordBatch.from_arrays([pairs[:, 0], pairs[:, 1], pa.nulls(len(pairs), pa.int64())], ["a", "b", "edge"])
            head, last = (gram[-1], heads[-1]), (gram[-1], node[-1])
            opening = opening or (gram[0], node[0])
        if last:
            yield pa.RecordBatch.from_arrays(
                [pa.array([opening[1], last[1]], pa.int64()), pa.array([None, None], pa.int64()), pa.array([opening[0], last[0]], pa.int64())],
                ["a", "b", "edge"],
            )

    return ordered.mapInArrow(link, "a long, b long, edge long")


class Bin:
    """Sets of one bin with inverted lists, searched one set at a time."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, rule: Similarity):
        self.rule, self.sizes = rule, sizes
        lengths = np.fromiter(map(len, sets), np.int64, len(sets))
        owner = np.repeat(np.arange(len(sets)), lengths)
        grams, ids, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        kept = times[ids] > 1  # an n-gram that nobody else has finds nobody
        owner, ids = owner[kept], ids[kept]
        ids = ids[np.lexsort((ids, owner))]
        self.times = times
        self.lists = owner[np.argsort(ids, kind="stable")]
        self.at = np.concatenate([[0], np.cumsum(np.where(times > 1, times, 0))])
        self.sets = np.split(ids, np.searchsorted(owner, np.arange(1, len(sets))))
        self.label = np.arange(len(sets))

    def similar(self, x: int) -> Iterator[int]:
        """Sets that link with ``x`` and are not connected with it yet when found."""
        ids, size = self.sets[x], int(self.sizes[x])
        least = self.rule.least_shared(size)
        if len(ids) < least or not len(ids):
            return
        ids = ids[np.argsort(self.times[ids], kind="stable")]
        n_long = min(least - 1, int(least / (0.0085 * math.log2(self.times[ids[-1]]) + 1)))
        short, long = ids[: len(ids) - n_long], np.sort(ids[len(ids) - n_long :])
        length = self.times[short]
        stop = np.cumsum(length)
        merged = self.lists[np.repeat(self.at[short] - (stop - length), length) + np.arange(stop[-1])]
        found = np.bincount(merged, minlength=len(self.sizes))
        places = np.flatnonzero((found >= least - n_long) & (self.label != self.label[x]))
        places = places[np.argsort(-found[places], kind="stable")]
        while len(places):
            y, places = int(places[0]), places[1:]
            other = self.sets[y]
            probe = np.minimum(np.searchsorted(other, long), len(other) - 1)
            shared = int(found[y]) + int(np.count_nonzero(other[probe] == long))
            if self.rule.links(shared, size, int(self.sizes[y])):
                yield y
                places = places[self.label[places] != self.label[x]]

    def connect(self, wanted: np.ndarray) -> list[tuple[int, int]]:
        """Links that connect everything the ``wanted`` sets are connected to."""
        links = []
        for x in wanted.tolist():
            for y in self.similar(x):
                links.append((x, y))
                self.label[self.label == self.label[y]] = self.label[x]
        return links


def search_bins(sets: DataFrame, rule: Similarity) -> DataFrame:
    """Links (a, b) found within each bin of (bin, node, size, grams, asks, label).

    Only nodes that ask look for others, and nodes with the same label count as connected.
    """

    def search(table: pa.Table) -> pa.Table:
        node, size, asks, label = (table.column(c).to_numpy() for c in ("node", "size", "asks", "label"))
        grams = table.column("grams").combine_chunks()
        flat = grams.flatten().to_numpy()
        sets = np.split(flat, np.cumsum(np.asarray(grams.value_lengths()))[:-1])
        inside = Bin(sets, size, rule)
        inside.label = np.unique(label, return_inverse=True)[1]
        links = np.array(inside.connect(np.flatnonzero(asks)), np.int64).reshape(-1, 2)
        return pa.table([node[links[:, 0]], node[links[:, 1]]], names=["a", "b"])

    return sets.groupBy("bin").applyInArrow(search, "a long, b long")


def component_ids(documents: DataFrame, named: DataFrame, rule: Similarity, folder: str) -> DataFrame:
    """(node, component_id) for every set of the documents, which :func:`named_sets` has ``named``."""
    spark = documents.sparkSession
    nodes = named.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("smallest"), F.any_value("first").alias("first"))
    again = stage(found_again(nodes.select(F.explode("first").alias("gram"), "node")), f"{folder}/again")
    needed = named.where("node is not null").groupBy("node").agg(F.min("size").alias("size"))
    likely = again.groupBy("node").agg(F.count(F.lit(1)).alias("n")).join(needed, "node")
    likely = stage(likely.where(F.col("n") >= shared_first(F.col("size")).cast("long")).select("node"), f"{folder}/likely")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_blocks(batch, "text"):
                grams, begins = text_sets(texts, rule.words)
                lists = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(grams.view(np.int64)))
                yield pa.RecordBatch.from_arrays([set_names(grams, begins), np.diff(begins), lists], ["node", "size", "grams"])

    every = documents.select("text").mapInArrow(sets, "node long, size long, grams array<long>").where("size > 0")
    wanted = F.broadcast(likely) if likely.count() <= BROADCAST_NODES else likely
    full = stage(every.join(wanted, "node").groupBy("node", "size").agg(F.any_value("grams").alias("grams")), f"{folder}/sets")
    # now the order is known exactly: rarest first, and those of one set alone take the first places
    postings = full.select(F.explode("grams").alias("gram"), "node", "size")
    often = stage(postings.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), f"{folder}/often")
    ordered = postings.join(often, "gram").groupBy("node", "size").agg(F.sort_array(F.collect_list(F.struct("n", "gram"))).alias("shared"))
    places = F.size("shared") - F.ceil(F.col("size") * rule.percent / 100).cast("int") + 1
    close = ordered.where(places > 0).select("node", F.explode(F.slice("shared.gram", F.lit(1), places)).alias("gram"))
    found = stage(shared_ngram_links(close.select("gram", "node")), f"{folder}/shared")
    # two rows for each partition of the sort
    edges = sorted((r.edge, r.a) for r in found.where("edge is not null").collect())
    over = [(a[1], b[1]) for a, b in zip(edges, edges[1:]) if a[0] == b[0] and a[1] != b[1]]
    links = found.where("edge is null").select("a", "b").union(spark.createDataFrame(over, "a long, b long"))
    crowds = components(links, f"{folder}/crowds")
    members = crowds.select("node", F.col("component").alias("crowd")).union(crowds.select("component", "component").distinct())
    sizes = stage(members.groupBy("crowd").agg(F.count(F.lit(1)).alias("members")), f"{folder}/sizes")
    members = stage(members.join(sizes, "crowd"), f"{folder}/members")
    n_members = members.count()
    full = stage(full.join(members, "node"), f"{folder}/placed")
    bins = n_members // BIN_NODES + 1
    parts = F.ceil(F.col("members") / BIN_NODES).cast("int")
    crowded = F.col("members") > BIN_NODES
    own = F.when(crowded, F.pmod(F.xxhash64("node"), parts)).otherwise(F.lit(0))
    name = lambda part: F.when(crowded, F.concat_ws("/", "crowd", part)).otherwise(hash_bucket(bins, "crowd").cast("string"))
    columns = ["bin", "node", "size", "grams", "asks", "label"]
    placed = full.withColumn("bin", name(own)).withColumn("asks", F.lit(True)).withColumn("label", F.col("node"))
    by_hash = Window.partitionBy("crowd").orderBy(F.xxhash64("node"), "node")
    pivots = full.where(crowded).select("node", "crowd").withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= PIVOTS)
    visiting = full.join(F.broadcast(pivots.select("node")), "node").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    visiting = visiting.where(F.col("part") != own).withColumn("bin", name(F.col("part"))).withColumn("asks", F.lit(True)).withColumn("label", F.col("node"))
    links = stage(search_bins(placed.select(columns).union(visiting.select(columns)), rule), f"{folder}/links")
    joined = components(links, f"{folder}/joined")

    if full.where(crowded).limit(1).count():
        labelled = full.where(crowded).join(joined, "node", "left").withColumn("label", F.coalesce("component", "node"))
        labelled = stage(labelled, f"{folder}/labelled")
        tally = labelled.groupBy("crowd", "label").agg(F.count(F.lit(1)).alias("n"))
        main = stage(tally.groupBy("crowd").agg(F.max_by("label", F.struct("n", "label")).alias("main")), f"{folder}/main")
        apart = labelled.join(main, "crowd").where("label != main").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
        apart = apart.where(F.col("part") != own).withColumn("bin", name(F.col("part"))).withColumn("asks", F.lit(True))
        at_home = labelled.withColumn("bin", name(own)).withColumn("asks", F.lit(False))
        more = search_bins(at_home.select(columns).union(apart.select(columns)), rule)
        joined = components(links.union(stage(more, f"{folder}/more-links")), f"{folder}/rejoined")

    ids = nodes.select("node", "smallest").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = stage(ids, f"{folder}/ids")
    least = stage(ids.groupBy("component").agg(F.min("smallest").alias("component_id")), f"{folder}/least")
    return ids.join(least, "component").select("node", "component_id")


def near_duplicates(documents: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    ``component_id`` is the smallest id that links reach, itself included. A text
    with fewer words than an n-gram has them all as one; texts that are null or have
    no words have an empty set and link with nothing. Rows without an id link others
    but give no component its id. Words are lower-cased in A-Z only.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "near-duplicates")
    named = stage(named_sets(documents, rule, common_ngrams(documents, rule.words)), f"{folder}/named")
    with scratch_dir(spark, "components") as scratch:
        names = stage(component_ids(documents, named, rule, scratch), f"{folder}/names")
    return named.join(names, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
