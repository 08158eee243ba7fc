"""Approximate summaries against exact answers, streaming restarts, upserts
and request handling.

Inputs built here are made up for the test; the table folders come from
TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from trilex.operators import counts, sketches
from trilex.plans import jobs, model
from trilex.streaming import ingest


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_vocabulary_estimate_within_two_percent(spark, scale):
    folder = f"{data_root()}/{scale}"
    est = jobs.approx_vocabulary_size(spark, folder).first().distinct_words_estimate
    exact = counts.unigram_counts(model.corpus_trigrams(jobs._corpus(spark, folder))).count()
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hot_contexts_bounds(spark, scale):
    folder = f"{data_root()}/{scale}"
    usable = jobs._usable(spark, folder)
    exact = {(r.w1, r.w2): r.c2 for r in usable.groupBy("w1", "w2").agg(F.sum("n").alias("c2")).collect()}
    n = sum(exact.values())
    got = {(r.w1, r.w2): r.c2_estimate for r in jobs.approx_hot_contexts(spark, folder).collect()}
    for ctx, c2 in exact.items():
        if c2 >= 0.001 * n:
            assert ctx in got
    for ctx, est in got.items():
        assert exact[ctx] >= 0.0009 * n
        assert abs(est - exact[ctx]) <= 0.0001 * n


def test_misra_gries_with_small_budget(spark):
    # many light keys and two heavy ones, with a tiny counter budget
    rows = [(f"k{i % 997}", "x", 1) for i in range(20000)] + [("hot", "a", 5000), ("warm", "b", 2500)] * 4
    df = spark.createDataFrame(rows, "w1 string, w2 string, n long").repartition(7)
    got = {r.w1: r.estimate for r in sketches.heavy_hitters(df, ["w1", "w2"], "n", 0.05, 0.01).collect()}
    n = 20000 + 30000
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 20000) <= 0.01 * n and abs(got["warm"] - 10000) <= 0.01 * n


def test_misra_gries_with_empty_tasks(spark):
    # one made-up row spread over more tasks than rows
    df = spark.createDataFrame([("a", "b", 5)], "w1 string, w2 string, n long").repartition(6)
    got = [tuple(r) for r in sketches.heavy_hitters(df, ["w1", "w2"], "n", 0.001, 0.0001).collect()]
    assert got == [("a", "b", 5.0)]


def test_score_quantiles_rank_error(spark):
    folder = f"{data_root()}/sf0.01"
    scores = sorted(r.score for r in jobs._saved_scores(spark, folder, "q_test").collect())
    n = len(scores)
    for r in jobs.approx_score_quantiles(spark, folder).collect():
        lo = sum(1 for s in scores if s < r.score)
        hi = sum(1 for s in scores if s <= r.score)
        target = r.p * n
        assert lo - 0.005 * n <= target <= hi + 0.005 * n


def _split_table(spark, src, dst, parts, name="ngram_lines"):
    """Copy a table into ``parts`` files named so that they sort in table order."""
    df = spark.read.parquet(src)
    total = df.count()
    ordered = df.withColumn("_i", F.monotonically_increasing_id())
    ids = sorted(r._i for r in ordered.select("_i").collect())
    bounds = [ids[(total * k) // parts] for k in range(parts)] + [ids[-1] + 1]
    for k in range(parts):
        piece = ordered.where((F.col("_i") >= bounds[k]) & (F.col("_i") < bounds[k + 1])).drop("_i")
        piece.coalesce(1).write.parquet(f"{dst}/tmp{k}")
        part = [p for p in os.listdir(f"{dst}/tmp{k}") if p.endswith(".parquet")][0]
        shutil.move(f"{dst}/tmp{k}/{part}", f"{dst}/{name}-{k:03d}.parquet")


def test_stream_counts_survive_restart(spark, out_dir):
    folder = f"{data_root()}/odd"
    incoming = os.path.join(out_dir, "incoming")
    os.makedirs(incoming)
    _split_table(spark, f"{folder}/ngram_lines.parquet", incoming, 4)
    out = os.path.join(out_dir, "ingest")
    ckpt = os.path.join(out_dir, "ckpt")
    # first run sees two files, then stops; the restart sees all four
    first = [f for f in sorted(os.listdir(incoming)) if f.endswith(".parquet")][2:]
    hidden = os.path.join(out_dir, "hidden")
    os.makedirs(hidden)
    for f in first:
        shutil.move(os.path.join(incoming, f), os.path.join(hidden, f))
    q = ingest.start_ingest(ingest.corpus_stream(spark, incoming, "ngram_lines*.parquet"), out, ckpt)
    q.awaitTermination()
    last = spark.read.parquet(os.path.join(out, "increments")).agg(F.max("batch")).first()[0]
    ingest.compact_counts(spark, out, last)
    for f in first:
        shutil.move(os.path.join(hidden, f), os.path.join(incoming, f))
    q = ingest.start_ingest(ingest.corpus_stream(spark, incoming, "ngram_lines*.parquet"), out, ckpt)
    q.awaitTermination()
    got = {(r.w1, r.w2, r.w3): r.n3 for r in ingest.current_counts(spark, out).collect()}
    want = {(r.w1, r.w2, r.w3): r.n3 for r in model.corpus_trigrams(jobs._corpus(spark, folder)).collect()}
    assert got == want
    rejects = sorted(r.record_no for r in ingest.quarantined(spark, out).collect())
    assert rejects == sorted(r.record_no for r in jobs.quarantine_malformed_lines(spark, folder).collect())


def test_upsert_applies_a_batch_once(spark, out_dir):
    schema = "w1 string, w2 string, w3 string, n3 long"
    table = os.path.join(out_dir, "counts")
    model.apply_count_batch(spark, table, spark.createDataFrame([("a", "b", "c", 2)], schema), "base")
    batch = spark.createDataFrame([("a", "b", "c", 3), ("x", "y", "z", 1)], schema)
    once = {tuple(r[:3]): r.n3 for r in model.apply_count_batch(spark, table, batch, "b1").collect()}
    again = {tuple(r[:3]): r.n3 for r in model.apply_count_batch(spark, table, batch, "b1").collect()}
    assert once == again == {("a", "b", "c"): 5, ("x", "y", "z"): 1}


def test_requests_per_minute_match_a_brute_force_count(spark):
    from trilex.streaming import jobs as stream_jobs

    folder = f"{data_root()}/odd"
    got = {r.minute_start: r.requests for r in stream_jobs.streaming_requests_per_minute(spark, folder).collect()}
    reqs = spark.read.parquet(f"{folder}/prediction_requests.parquet").select("request_id", "requested_at").distinct()
    rows = reqs.collect()
    latest = max(r.requested_at for r in rows)
    watermark = latest - datetime.timedelta(hours=2)
    want: dict = {}
    for r in rows:
        start = r.requested_at.replace(second=0, microsecond=0)
        if start + datetime.timedelta(minutes=1) <= watermark:
            want[start] = want.get(start, 0) + 1
    assert got == want


def test_refreshed_model_equals_a_batch_build(spark):
    from trilex.streaming import jobs as stream_jobs

    folder = f"{data_root()}/odd"
    streamed = {(r.w1, r.w2, r.w3): (r.rank, round(r.score, 12)) for r in stream_jobs.streaming_model_refresh(spark, folder).collect()}
    built = {(r.w1, r.w2, r.w3): (r.rank, round(r.score, 12)) for r in jobs.build_next_word_model(spark, folder).collect()}
    assert streamed == built


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_whole_tables(spark, tmp_path, parts):
    """A table may be one file or a folder of part files."""
    from trilex.streaming import jobs as stream_jobs

    lines = [(i, f"a b c{i % 4}\t2000\t{i + 1}\t1\t1") for i in range(12)]
    table = spark.createDataFrame(lines, "record_no long, line string")
    table.repartition(parts).write.parquet(str(tmp_path / "ngram_lines.parquet"))
    got = {r.w3: r.n3 for r in stream_jobs.streaming_trigram_counts(spark, str(tmp_path)).collect()}
    assert got == {f"c{k}": sum(i + 1 for i in range(12) if i % 4 == k) for k in range(4)}
