"""Whole model builds: corpus to published model, and the resumable parts.

The corpus is read and shuffled once, by trigram. There redelivered records are
dropped, one aggregation produces both the trigram count table and the
quarantine of unusable lines (rejects pass through the same grouping
keyed by their unique record number), and one write stores both. Every later
step reads the staged count table, which is also what a stopped build resumes
from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trilex.functions import parse
from trilex.operators import counts, ranking, records, scoring
from trilex.plans.staging import path_exists, read_parquet_or_empty, stage
from trilex.sinks.text import write_ranked_model
from trilex.sources import saved

COUNTS_KIND, REJECTS_KIND = "counts", "rejects"
COUNTS_SCHEMA = "w1 string, w2 string, w3 string, n3 long"


def count_and_quarantine(lines: DataFrame, stage_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stage the trigram counts and the rejected lines of a corpus in one pass.

    Returns (trigrams: w1, w2, w3, n3; rejects: record_no, line, reason), both
    read back from ``stage_dir``.
    """
    classified = records.classify_lines(lines)
    usable = F.col("reason") == parse.USABLE
    keyed = classified.select(
        "record_no",
        F.when(usable, F.lit(COUNTS_KIND)).otherwise(F.lit(REJECTS_KIND)).alias("kind"),
        *[F.when(usable, F.col(w)).alias(w) for w in counts.WORDS],
        F.when(~usable, F.col("record_no")).alias("reject_no"),
        F.when(~usable, F.col("line")).alias("line"),
        F.when(~usable, F.col("reason")).alias("reason"),
        F.when(usable, F.col("n")).alias("n"),
    )
    # rejects have no words here and spread by their number
    once = records.records_by_trigram(keyed, "reject_no")
    grouped = once.groupBy("kind", *counts.WORDS, "reject_no", "line", "reason").agg(
        F.sum("n").cast("long").alias("n3")
    ).withColumnRenamed("reject_no", "record_no")
    grouped.write.mode("overwrite").partitionBy("kind").parquet(stage_dir)
    spark = lines.sparkSession
    trigrams = read_parquet_or_empty(spark, f"{stage_dir}/kind={COUNTS_KIND}", COUNTS_SCHEMA)
    rejects = read_parquet_or_empty(
        spark, f"{stage_dir}/kind={REJECTS_KIND}", "record_no long, line string, reason string"
    )
    return trigrams, rejects


def saved_trigram_counts(saved_lines: DataFrame) -> DataFrame:
    """Summed positive counts of a saved trigram table given as lines."""
    return counts.trigram_counts(saved.positive_trigram_counts(saved_lines), count="n3")


def rank_and_publish(scores: DataFrame, model_dir: str | None, by: Sequence[str] = ()) -> DataFrame:
    """Rank continuations and, if ``model_dir`` is given, write the model there."""
    ranked = ranking.rank_continuations(scores, by)
    if model_dir is not None:
        write_ranked_model(ranked, model_dir)
    return ranked


def build_model(lines: DataFrame, out_dir: str, drop_ties: bool = False) -> tuple[DataFrame, DataFrame]:
    """Corpus lines to the published model.

    Writes ``out_dir/stage`` (trigram counts and quarantine, partitioned by
    kind) and ``out_dir/model`` (text lines in published order, replacing any
    earlier model). Returns (ranked model, rejects).
    """
    _, rejects = count_and_quarantine(lines, f"{out_dir}/stage")
    return resume_model(lines.sparkSession, out_dir, drop_ties), rejects


def resume_model(spark: SparkSession, out_dir: str, drop_ties: bool = False) -> DataFrame:
    """Go on with a build that stopped after its counts were stored in ``out_dir/stage``."""
    if not path_exists(spark, f"{out_dir}/stage/_SUCCESS"):
        raise FileNotFoundError(f"{out_dir}/stage holds no complete counts; build the model from the corpus")
    trigrams = read_parquet_or_empty(spark, f"{out_dir}/stage/kind={COUNTS_KIND}", COUNTS_SCHEMA)
    scores = scoring.score_trigrams(trigrams)
    if drop_ties:
        scores = ranking.collapse_ties(scores)
    return rank_and_publish(scores, f"{out_dir}/model")


def rebuild_model(saved_lines: DataFrame, out_dir: str, publish: bool = True) -> DataFrame:
    """Resume from a saved trigram count table (as lines) and publish the model."""
    trigrams = stage(saved_trigram_counts(saved_lines), f"{out_dir}/trigrams")
    scores = scoring.score_trigrams(trigrams)
    return rank_and_publish(scores, f"{out_dir}/model" if publish else None)


def saved_model_scores(saved_lines: DataFrame, out_dir: str) -> DataFrame:
    """Scores of the model defined by a saved trigram table, counts staged once."""
    trigrams = stage(saved_trigram_counts(saved_lines), f"{out_dir}/trigrams")
    return scoring.score_trigrams(trigrams)


def corpus_trigrams(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Trigram counts of a corpus (copies dropped, unusable lines skipped).

    ``by`` may name ``decade``, derived from the year field.
    """
    usable = records.usable_records(lines)
    if "decade" in by:
        usable = usable.where(F.col("year").isNotNull()).withColumn("decade", records.decade())
    return counts.trigram_counts(usable, by)


def apply_count_batch(spark: SparkSession, table_dir: str, batch: DataFrame, batch_id: str) -> DataFrame:
    """Upsert a batch of trigram counts into a versioned count table.

    The table is a series of folders ``v00000, v00001, ...``. A batch writes the
    merged counts as the next version and then commits it by creating
    ``_commits/<version>.<batch_id>``; only committed versions are ever read.
    A batch already committed is not added again, so a rerun after a failure
    (or by mistake) leaves the counts unchanged. Returns the current table.
    """
    fs, path_cls = file_system(spark, table_dir)
    commits = committed_batches(spark, table_dir)
    current = max(commits.values(), default=-1)
    if batch_id in commits:
        return spark.read.parquet(f"{table_dir}/v{current:05d}")
    merged_input = batch.select(*counts.WORDS, "n3")
    if current >= 0:
        base = spark.read.parquet(f"{table_dir}/v{current:05d}")
        merged_input = base.select(*counts.WORDS, "n3").unionByName(merged_input)
    merged = counts.trigram_counts(merged_input, count="n3")
    version = current + 1
    target = f"{table_dir}/v{version:05d}"
    merged.write.mode("overwrite").parquet(target)
    fs.create(path_cls(f"{table_dir}/_commits/{version:05d}.{batch_id}"), True).close()
    return spark.read.parquet(target)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and Hadoop's class of paths."""
    jvm = spark.sparkContext._jvm
    path_cls = jvm.org.apache.hadoop.fs.Path
    fs = path_cls(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path_cls


def committed_batches(spark: SparkSession, table_dir: str) -> dict[str, int]:
    """The batches that a count table holds, each with the version that it made."""
    fs, path_cls = file_system(spark, table_dir)
    root = path_cls(f"{table_dir}/_commits")
    if not fs.exists(root):
        return {}
    out = {}
    for st in fs.listStatus(root):
        version, _, batch_id = st.getPath().getName().partition(".")
        out[batch_id] = int(version)
    return out
