"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilex.plans.staging import stage


def components(links: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) but the smallest of each component,
    which is the ``component`` of the others.

    Alternating large-star and small-star steps hang every node on ever smaller
    neighbours until each component is one star (Kiveris et al., 2014). Minima are
    stored before joining, so that a node with very many neighbours is split.
    """
    stars = stage(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("least")).distinct(),
        f"{folder}/links",
    )
    before, k = None, 0
    while True:
        state = tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "least").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return stars.select("node", F.col("least").alias("component"))
        before, k = state, k + 1
        both = stars.union(stars.select("least", "node"))
        lowest = stage(
            both.groupBy("node").agg(F.least(F.min("least"), F.col("node")).alias("lowest")), f"{folder}/large-{k}"
        )
        larger = stars.select(F.col("least").alias("node"), F.col("node").alias("other")).join(lowest, "node")
        large = stage(
            larger.select(F.col("other").alias("node"), F.col("lowest").alias("least")).distinct(), f"{folder}/links-{k}"
        )
        lowest = stage(large.groupBy("node").agg(F.min("least").alias("lowest")), f"{folder}/small-{k}")
        lower = large.join(lowest, "node").where("least != lowest").select(F.col("least").alias("node"), "lowest")
        stars = stage(lower.union(lowest).distinct().toDF("node", "least"), f"{folder}/stars-{k}")
