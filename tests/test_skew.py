"""A word that many pairs share is spread over several tasks."""

from pyspark.sql import functions as F

from trilex.operators import scoring
from trilex.plans.staging import stage

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def test_a_common_word_is_split_in_the_executed_plan(spark, out_dir):
    """Half of all trigrams have the same middle word, each with another third word."""
    middle = F.when(F.col("id") % 2 == 0, F.lit("the")).otherwise(F.concat(F.lit("m"), F.col("id").cast("string")))
    trigrams = spark.range(0, 120_000, 1, 16).select(
        F.concat(F.lit("a"), F.col("id").cast("string")).alias("w1"), middle.alias("w2"),
        F.sha2(F.col("id").cast("string"), 256).alias("w3"), F.lit(1).cast("long").alias("n3"),
    )
    trigrams = stage(trigrams, f"{out_dir}/trigrams")
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    try:
        scores = scoring.score_trigrams(trigrams)
        scores.collect()
        plan = scores._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    plan = plan.split("== Initial Plan ==")[0]
    joins = [line for line in plan.splitlines() if "SortMergeJoin(skew=true)" in line]
    assert any("[w2#" in line and "w3#" not in line for line in joins), plan
