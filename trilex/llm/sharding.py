"""Assign linked documents to shards by balanced label propagation.

Documents are linked if their texts are equal. All start in the shard their id
hashes to. In each round, documents want to join the shard where most of their
neighbours are, and as many groups may move into a shard as it has room for. At
the end, documents above a shard's even share, unlinked ones first, fill the
free places elsewhere, so that row counts differ by one at most.

A group larger than a shard can't be in one. Such groups come first: their documents
are numbered through and fill whole shards one after the other, from shard 0 on.

Members of a group that are in the same shard have the same neighbours, so the
rounds work on one row per group and starting shard: a text that a third of all
documents share is a handful of rows.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trilex.config import run_dir
from trilex.llm.columns import hash_bucket, with_rank
from trilex.plans.staging import stage


def _lookup(values: list[int], place: Column) -> Column:
    return F.element_at(F.array(*(F.lit(int(v)) for v in values)), (place + 1).cast("int")).cast("long")


def _totals(table: DataFrame, key: str, n: int, value: Column) -> list[int]:
    found = {row[0]: int(row[1]) for row in table.groupBy(key).agg(F.sum(value)).collect()}  # a row per shard
    return [found.get(i, 0) for i in range(n)]


def _place(ends: list[int], number: Column) -> Column:
    """The shard of a document by its number, when shard ``i`` takes those from ``ends[i - 1]`` up to ``ends[i]``."""
    return F.size(F.filter(F.array(*(F.lit(e) for e in ends)), lambda e: e <= number))


def propagate(cells: DataFrame, room: list[int], folder: str, rounds: int) -> DataFrame:
    """Move the cells (group, home, n, shard) of linked documents together.

    ``room`` is how many linked documents each shard can take.
    """
    n_shards = len(room)
    for k in range(rounds):
        held = cells.groupBy("group", "shard").agg(F.sum("n").alias("n"))
        wanted = held.groupBy("group").agg(F.max_by("shard", F.struct("n", F.xxhash64("group", "shard"))).alias("best"))
        aims = stage(cells.join(wanted, "group"), f"{folder}/aims-{k}")
        moving = F.when(F.col("best") != F.col("shard"), F.col("n")).otherwise(0)
        coming = _totals(aims, "best", n_shards, moving)
        if not any(coming):
            return aims.select("group", "home", "n", "shard")
        # unlinked documents give way at the end, so only linked ones take room
        linked = _totals(aims, "shard", n_shards, F.col("n"))
        chances = [min(1.0, max(0, r - stay) / c) if c else 1.0 for r, stay, c in zip(room, linked, coming)]
        chance = F.element_at(F.array(*map(F.lit, chances)), (F.col("best") + 1).cast("int"))
        luck = F.pmod(F.xxhash64("group", F.lit(k)), F.lit(1_000_003)) / 1_000_003.0
        cells = aims.select("group", "home", "n", F.when(luck < chance, F.col("best")).otherwise(F.col("shard")).alias("shard"))
    return stage(cells, f"{folder}/cells")


def assign_shards(documents: DataFrame, n_shards: int = 16, rounds: int = 4, seed: int = 11) -> DataFrame:
    """One row (doc_id, size, text_crc32, shard, slot) per document.

    ``size``: UTF-8 bytes of the text, none for a null one, plus 1; a null text
    counts as empty otherwise. ``slot`` numbers a shard's documents from 0.
    Repeated rows are documents of their own. Columns besides doc_id and text
    are not read.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "shards")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stage(
        documents.select(
            "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
        ).withColumn("home", hash_bucket(n_shards, "doc_id", F.lit(seed))),
        f"{folder}/rows",
    )
    tally = rows.groupBy("group", "home").agg(F.count(F.lit(1)).alias("n"))
    tally = tally.withColumn("members", F.sum("n").over(Window.partitionBy("group")))
    linked = stage(tally.where("members > 1"), f"{folder}/linked")
    total = rows.count()
    even = [total // n_shards + (i < total % n_shards) for i in range(n_shards)]
    ends = list(accumulate(even))
    # there are fewer groups larger than a shard than shards
    large = linked.where(F.col("members") > even[0]).groupBy("group").agg(F.sum("n").alias("members")).orderBy("group").collect()
    begins = [0, *accumulate(r.members for r in large)]
    large = spark.createDataFrame([(r.group, b) for r, b in zip(large, begins)], "group long, begin long")
    room = [min(e, max(0, end - begins[-1])) for e, end in zip(even, ends)]
    full = sum(end <= begins[-1] for end in ends)
    # members whose shard is full start together in another one
    start = F.when(F.col("home") >= full, F.col("home")).otherwise(full + hash_bucket(max(1, n_shards - full), "group"))
    cells = linked.where(F.col("members") <= even[0]).select("group", "home", "n", start.alias("shard"))
    moved = propagate(cells, room, folder, rounds)
    columns = ["doc_id", "size", "text_crc32", "single", "shard"]
    others = rows.join(F.broadcast(large), "group", "left_anti").join(moved.select("group", "home", "shard"), ["group", "home"], "left")
    others = others.withColumn("single", F.col("shard").isNull().cast("int")).withColumn("shard", F.coalesce("shard", "home"))
    filling = with_rank(rows.join(F.broadcast(large), "group"), ["group"], ["doc_id", "size", "text_crc32"])
    filling = filling.withColumn("single", F.lit(0)).withColumn("shard", _place(ends, F.col("begin") + F.col("rank")))
    placed = stage(others.select(columns).union(filling.select(columns)), f"{folder}/placed")
    ranked = with_rank(placed, ["shard", "single"], ["doc_id", "size", "text_crc32"])
    firm = _totals(placed, "shard", n_shards, 1 - F.col("single"))
    held = _totals(placed, "shard", n_shards, F.lit(1))
    over = [max(0, h - e) for h, e in zip(held, even)]
    free = [max(0, e - h) for h, e in zip(held, even)]
    shard = F.col("shard")
    slot = F.col("rank") + F.when(F.col("single") == 1, _lookup(firm, shard)).otherwise(0)
    # documents beyond a shard's share are numbered through and fill the free places in order
    extra = F.col("slot") - _lookup(even, shard) + _lookup([0, *accumulate(over)][:-1], shard)
    ends = list(accumulate(free))
    target = _place(ends, F.col("extra"))
    moves = F.col("extra").isNotNull()
    return (
        ranked.withColumn("slot", slot)
        .withColumn("extra", F.when(F.col("slot") >= _lookup(even, shard), extra))
        .withColumn("target", F.when(moves, target))
        .select(
            "doc_id", "size", "text_crc32",
            F.coalesce("target", "shard").cast("int").alias("shard"),
            F.when(moves, F.col("extra") - _lookup([0, *ends][:-1], F.col("target")) + _lookup(held, F.col("target")))
            .otherwise(F.col("slot")).alias("slot"),
        )
    )
