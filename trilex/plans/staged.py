"""A model build that keeps every step's table, so that a stopped build goes on where it was.

Under the caller's folder:

- ``<build>/<step>``: the table of each step
- ``<build>/_finished/<step>``: a mark, made once the step's table is complete
- ``model``: the published model, replaced by every build

Steps run in order and read only the tables of earlier ones. A step without a mark is
done anew, whatever it left behind. The corpus is read by the first step alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trilex.operators import counts, scoring
from trilex.plans.model import COUNTS_KIND, COUNTS_SCHEMA, REJECTS_KIND, count_and_quarantine, file_system, rank_and_publish
from trilex.plans.staging import read_parquet_or_empty
from trilex.sources.corpus import read_ngram_sequencefile

WORDS = counts.WORDS


class Steps:
    """The steps of one build and which of them are finished."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.files, self.path = file_system(spark, folder)

    def _mark(self, name: str):
        return self.path(f"{self.folder}/_finished/{name}")

    def finished(self, name: str) -> bool:
        return self.files.exists(self._mark(name))

    def run(self, name: str, write: Callable[[str], object]) -> str:
        """Let ``write`` store the step's table unless that is done already; returns the table's path."""
        path = f"{self.folder}/{name}"
        if not self.finished(name):
            write(path)
            self.files.create(self._mark(name), True).close()
        return path

    def table(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        return self.spark.read.parquet(self.run(name, lambda path: make().write.mode("overwrite").parquet(path)))


def rejected_lines(spark: SparkSession, out_dir: str, build: str) -> DataFrame:
    """The lines (record_no, line, reason) that a build could not count."""
    path = f"{out_dir}/{build}/counts/kind={REJECTS_KIND}"
    return read_parquet_or_empty(spark, path, "record_no long, line string, reason string")


def build_in_steps(spark: SparkSession, corpus: str, out_dir: str, build: str = "build") -> DataFrame:
    """SequenceFile corpus to published model, one stored table per step.

    ``build`` names the corpus version: the same name resumes or repeats a build, a new
    one starts from the corpus. Returns w1, w2, w3, n3, trigram_term, lower_order_term,
    score and rank, in published order.
    """
    steps = Steps(spark, f"{out_dir}/{build}")
    counted = steps.run("counts", lambda path: count_and_quarantine(read_ngram_sequencefile(spark, corpus, keep_key=True), path))
    trigrams = read_parquet_or_empty(spark, f"{counted}/kind={COUNTS_KIND}", COUNTS_SCHEMA)
    words = steps.table("word_counts", lambda: counts.unigram_counts(trigrams))
    total = steps.table("total", lambda: counts.total_word_count(trigrams))
    first = steps.table("trigram_term", lambda: scoring.trigram_term(trigrams).withColumnRenamed("score", "trigram_term"))
    second = steps.table(
        "lower_order_term", lambda: scoring.lower_order_term(trigrams, words, total).withColumnRenamed("score", "lower_order_term")
    )
    scores = steps.table("scores", lambda: (
        trigrams.join(first, list(WORDS)).join(second, list(WORDS))
        .withColumn("score", F.col("trigram_term") + F.col("lower_order_term"))
    ))
    return rank_and_publish(scores, f"{out_dir}/model")
