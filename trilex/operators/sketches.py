"""Bounded-memory summaries for monitoring a corpus or a model.

- distinct words: HyperLogLog++ (``approx_count_distinct``), a mergeable
  per-task sketch, so the vocabulary is never materialized;
- heavy contexts: weighted Misra-Gries summaries (Misra and Gries, 1982;
  mergeability per Agarwal et al., "Mergeable Summaries", PODS 2012), one per
  task with at most 2k counters; the summaries' counters are summed by a
  normal grouped sum, which keeps every estimate within N / (k + 1) below the
  true total;
- score quantiles: Spark's ``percentile_approx`` (Greenwald-Khanna style),
  with rank error 1 / accuracy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trilex.config import run_dir
from trilex.plans.staging import stage

from trilex.operators.counts import WORDS


def approx_distinct_words(trigrams_or_records: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row: an estimate of the number of distinct words over all positions."""
    words = trigrams_or_records.select(F.explode(F.array(*WORDS)).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words_estimate"))


def _misra_gries(keys: list[str], weight: str, k: int):
    """mapInArrow body: a weighted Misra-Gries summary of one task's rows."""

    def summed(rows: pa.Table) -> pa.Table:
        return rows.group_by(keys).aggregate([("estimate", "sum")]).rename_columns({"estimate_sum": "estimate"}).select([*keys, "estimate"])

    def cut(counters: pa.Table) -> pa.Table:
        """At most ``k`` counters, all lowered by the largest one that has to go."""
        values = counters["estimate"].to_numpy()
        lowered = pa.array(values - np.partition(values, len(values) - k - 1)[len(values) - k - 1])
        return counters.set_column(len(keys), "estimate", lowered).filter(pc.greater(lowered, 0))

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters, total = None, 0.0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            values = pc.fill_null(batch.column(weight).cast(pa.float64()), 0.0)
            total += pc.sum(values).as_py()
            part = summed(pa.table([*[batch.column(c) for c in keys], values], names=[*keys, "estimate"]))
            counters = part if counters is None else summed(pa.concat_tables([counters, part]))
            if len(counters) > 2 * k:
                counters = cut(counters)
        if counters is not None:
            counters = cut(counters) if len(counters) > k else counters
            yield from counters.append_column("is_total", pa.array(np.zeros(len(counters), dtype=bool))).to_batches()
            nulls = [pa.nulls(1, counters.schema.field(c).type) for c in keys]
            yield pa.RecordBatch.from_arrays([*nulls, pa.array([total]), pa.array([True])], names=[*keys, "estimate", "is_total"])

    return summarize


def heavy_hitters(
    records: DataFrame, keys: list[str], weight: str, fraction: float, error: float
) -> DataFrame:
    """Keys whose weight share may reach ``fraction``, with estimates.

    Every key with weight >= fraction * N is returned; a returned key has
    weight >= (fraction - error) * N; each estimate is at most ``error * N``
    below the true weight. Memory per task is O(1 / error) counters. The merged
    summary is stored, so ``records`` is read once.
    """
    k = int(np.ceil(1.0 / error))
    schema = T.StructType(
        [T.StructField(c, records.schema[c].dataType) for c in keys]
        + [T.StructField("estimate", T.DoubleType()), T.StructField("is_total", T.BooleanType())]
    )
    summaries = records.select(*keys, weight).mapInArrow(_misra_gries(keys, weight, k), schema)
    merged = stage(
        summaries.groupBy(*keys, "is_total").agg(F.sum("estimate").alias("estimate")),
        f"{run_dir(records.sparkSession, 'heavy-hitters')}/summary",
    )
    total = merged.where("is_total").select(F.col("estimate").alias("_n"))
    counters = merged.where(~F.col("is_total")).drop("is_total")
    hot = counters.crossJoin(F.broadcast(total)).where(
        F.col("estimate") >= F.lit(fraction - error) * F.col("_n")
    )
    return hot.select(*keys, "estimate")


def score_quantiles(scores: DataFrame, probabilities: list[float], accuracy: int = 10000) -> DataFrame:
    """One row per probability p: an approximate p-quantile of ``score``."""
    q = scores.agg(F.percentile_approx("score", probabilities, accuracy).alias("q"))
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return q.select(F.inline(F.arrays_zip(ps.alias("p"), F.col("q").alias("score"))))
