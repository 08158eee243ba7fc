"""Mix sources to target weights by Sainte-Laguë apportionment.

The mix is made of blocks of equally many words. Each source gets whole blocks
by highest quotients ``target / (2 * blocks + 1)``, and in the same way each
source's blocks go to the shards its documents are dealt into. In a shard, the
documents of a source stand in a seeded order, and the first blocks of that
sequence are taken; a quota above the sequence's length starts it again. What a
quota has above two copies goes to the source's other shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trilex.config import run_dir
from trilex.llm.columns import SPACE, broadcast_if_small, hash_bucket, let, word_count
from trilex.plans.staging import stage

WEIGHTS = (5, 2, 1)
DOCUMENTS_PER_SHARD = 400
MAX_SHARDS = 4096
ADDED = ("source_size", "target", "taken")


def source_targets(
    sizes: DataFrame, share: float = 1.5, weights: Sequence[float] = WEIGHTS, most: float = 2.0
) -> DataFrame:
    """Add ``target``, the words wanted, to a table (source_key, source_size) with a row per source.

    Sources in key order weigh ``weights`` in turn and share ``share`` times all
    words. No target exceeds ``most`` times its source; what is above goes to the
    others by weight. In the end every source that is not full has the same
    target per unit of weight; sources are tried in the order in which they
    would fill up.
    """
    place = F.row_number().over(Window.orderBy("source_key"))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((place - 1) % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    before = Window.orderBy("level", "source_key").rowsBetween(Window.unboundedPreceding, -1)
    filling = (
        sizes.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * float(most))
        .withColumn("level", F.col("limit") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("is_full", F.col("level") * F.col("open_weight") <= F.col("left"))
    )
    # the first source that does not fill up sees the true remainder; later ones see less
    level = F.max(F.when(~F.col("is_full"), F.col("left") / F.col("open_weight"))).over(everything)
    return filling.withColumn("common", level).select(
        "source_key", "source_size",
        F.when(F.col("is_full"), F.col("limit")).otherwise(F.col("common") * F.col("weight")).alias("target"),
    )


def apportion(parties: DataFrame, groups: Sequence[str], party: str, value: str, seats: str) -> DataFrame:
    """Share out each group's ``seats`` by the highest quotients value / (2 s + 1); adds ``blocks``.

    Every party surely gets nearly its proportional share, so only the quotients
    around it are ranked: few rows per party, whatever the number of seats.
    """
    group = Window.partitionBy(*groups)
    fair = F.coalesce(F.try_divide(F.col(value) * F.col(seats), F.sum(value).over(group)), F.lit(0.0))
    # a common divisor off by half a seat per party moves a share by this much
    doubt = F.ceil(F.coalesce(F.try_divide(F.col("_fair") * F.count(F.lit(1)).over(group), 2.0 * F.col(seats)), F.lit(0.0))) + 2
    sure = (
        parties.withColumn("_fair", fair)
        .withColumn("_doubt", doubt)
        .withColumn("_sure", F.greatest(F.floor("_fair") - F.col("_doubt"), F.lit(0)))
        .withColumn("_open", F.col(seats) - F.sum("_sure").over(group))
    )
    quotients = sure.select(
        "*", F.explode(F.sequence(F.col("_sure"), F.col("_sure") + 2 * F.col("_doubt") + 1)).alias("_seat")
    ).withColumn("_quotient", F.col(value) / (2 * F.col("_seat") + 1))
    ranked = quotients.withColumn(
        "_place", F.row_number().over(group.orderBy(F.desc("_quotient"), F.col(party), F.col("_seat")))
    )
    won = F.sum((F.col("_place") <= F.col("_open")).cast("long"))
    return ranked.groupBy(*parties.columns, "_sure").agg(won.alias("_won")).select(
        *parties.columns, (F.col("_sure") + F.col("_won")).alias("blocks")
    )


def mix_sources(
    documents: DataFrame, n_documents: int, share: float = 1.5, weights: Sequence[float] = WEIGHTS,
    block_words: int = 64, seed: int = 7,
) -> DataFrame:
    """Add source_size, target (of the source) and taken (words the mix takes) to documents.

    ``documents`` has doc_id, source and size (words); other columns are kept
    unless they have the names of the added ones, and it is read twice. ``taken`` is at most twice ``size``; between whole
    copies the part taken is the document's beginning. Null sources count as one
    source, last in order. The same rows give the same mix, however they are
    stored; rows that agree in doc_id, source and size are interchangeable.
    """
    shards = min(MAX_SHARDS, n_documents // DOCUMENTS_PER_SHARD + 1)
    rows = documents.drop(*ADDED).withColumn(
        "_source", F.when(F.col("source").isNull(), F.lit("~")).otherwise(F.concat(F.lit("="), F.col("source")))
    ).withColumn("_deal", hash_bucket(shards, "doc_id", F.lit(seed)))
    dealt = rows.groupBy("_source", "_deal").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    dealt = stage(dealt, f"{run_dir(documents.sparkSession, 'mix')}/dealt")
    # a small source has few shards, so that each is long against a block
    own = F.least(F.lit(shards), F.floor(F.sum("n") / DOCUMENTS_PER_SHARD) + 1)
    spread = broadcast_if_small(dealt.groupBy("_source").agg(own.alias("_shards")))
    shard = (F.col("_deal") % F.col("_shards")).cast("int")
    cells = dealt.join(spread, "_source").groupBy("_source", shard.alias("_shard")).agg(F.sum("size").alias("cell_size"))
    rows = rows.join(spread, "_source").withColumn("_shard", shard).drop("_deal", "_shards")
    sources = cells.groupBy(F.col("_source").alias("source_key")).agg(F.sum("cell_size").alias("source_size"))
    targets = source_targets(sources, share, weights).withColumn(
        "all_blocks", F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    )
    quotas = apportion(targets, [], "source_key", "target", "all_blocks").withColumnRenamed("blocks", "source_blocks")
    shared = apportion(
        cells.join(quotas, F.col("_source") == F.col("source_key")).drop("source_key"),
        ["_source"], "_shard", "cell_size", "source_blocks",
    ).withColumn("_room", 2 * F.col("cell_size") - F.col("blocks") * block_words)
    source = Window.partitionBy("_source")
    earlier = source.orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    free = F.greatest("_room", F.lit(0))
    passed_on = F.sum(F.greatest(-F.col("_room"), F.lit(0))).over(source) - F.coalesce(F.sum(free).over(earlier), F.lit(0))
    quota = 2 * F.col("cell_size") - free + F.least(F.greatest(passed_on, F.lit(0)), free)
    shared = shared.select("_source", "_shard", "cell_size", "source_size", "target", quota.alias("quota"))
    sequence = Window.partitionBy("_source", "_shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    start = F.sum("size").over(sequence.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    part = lambda quota: F.least(F.greatest(quota - F.col("_start"), F.lit(0)), F.col("size"))
    return (
        rows.withColumn("_start", start)
        .join(shared, ["_source", "_shard"])
        .withColumn("taken", part(F.col("quota")) + part(F.col("quota") - F.col("cell_size")))
        .drop("_source", "_shard", "_start", "cell_size", "quota")
    )


def first_words(text: Column, n: Column) -> Column:
    """The text up to the start of its word number ``n`` (from 0)."""
    pieces = F.split(text, f"(?<=[{SPACE}])(?=[^{SPACE}])")
    lead = lambda p: F.when(F.translate(p[0], " \t\n\x0b\f\r", "") == "", 1).otherwise(0)
    return let(pieces, lambda p: F.array_join(F.slice(p, 1, n.cast("int") + lead(p)), ""))


def mixed_documents(documents: DataFrame, n_documents: int, **settings) -> DataFrame:
    """The mix itself: a row of ``documents`` for every whole copy taken, and one
    with the words of a part. Documents without words are kept once. All columns stay."""
    # the caller's columns travel as one, so that their names don't matter
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("_own"))
    mixed = mix_sources(sized, n_documents, **settings)
    text = F.col("_own.text")
    whole = F.when(F.col("size") == 0, F.lit(1)).otherwise(F.floor(F.try_divide("taken", "size")))
    rest = F.when(F.col("size") > 0, F.col("taken") % F.expr("nullif(size, 0)")).otherwise(0)
    texts = F.concat(
        F.array_repeat(text, whole.cast("int")),
        F.when(rest > 0, F.array(first_words(text, rest))).otherwise(F.array().cast("array<string>")),
    )
    own = [F.col("_text").alias(c) if c == "text" else F.col("_own")[c].alias(c) for c in documents.columns]
    return mixed.withColumn("_text", F.explode(texts)).select(*own)
