"""Many small files are read in few batches, as every batch has a fixed cost."""

import glob

import pytest
from pyspark.sql import functions as F

from trilex.streaming import ingest, jobs


@pytest.fixture
def lines(spark, tmp_path):
    """Six files with one record each, the last of which can't be counted."""
    rows = [(i, f"a b c{i}\t2000\t{i + 1}") for i in range(5)] + [(5, "a b\t2000\t1")]
    spark.createDataFrame(rows, "record_no long, line string").repartition(6, "record_no").write.option(
        "maxRecordsPerFile", 1).parquet(str(tmp_path / "ngram_lines.parquet"))
    return str(tmp_path)


def requests(spark, folder, *times):
    """A file of made-up requests for each time, the first one written first."""
    for i, time in enumerate(times):
        row = spark.range(i, i + 1).select(
            F.col("id").alias("request_id"), F.lit(1).cast("long").alias("session_id"), F.lit("a b").alias("typed_text"),
            F.lit("c").alias("next_word"), F.lit(time).cast("timestamp").alias("requested_at"), F.lit(time).cast("timestamp").alias("received_at"),
        )
        row.write.mode("append").parquet(f"{folder}/prediction_requests.parquet")


def test_requests_in_many_files_are_answered_together(spark, tmp_path):
    requests(spark, tmp_path, "2026-03-01 10:00:00", "2026-03-01 10:01:00", "2026-03-01 10:02:00")
    best = spark.createDataFrame([("a", "b", "c", 0.5)], "w1 string, w2 string, w3 string, score double")
    stream = jobs.requests_stream(spark, jobs.table_files(str(tmp_path), "prediction_requests"))
    jobs.start_prediction_lookup(stream, best, str(tmp_path / "out")).awaitTermination()
    assert len(glob.glob(f"{tmp_path}/out/answers/batch=*")) == 1
    assert {tuple(r) for r in jobs.answered(spark, str(tmp_path / "out")).collect()} == {(i, "a", "b", "c", 0.5) for i in range(3)}


def test_minutes_of_a_backlog_count_whatever_the_order_of_files(spark, tmp_path):
    requests(spark, tmp_path, "2026-03-01 18:00:00", "2026-03-01 10:00:00", "2026-03-01 10:00:30")
    rows = jobs.streaming_requests_per_minute(spark, str(tmp_path)).collect()
    assert [(r.minute_start.minute, r.requests) for r in rows] == [(0, 2)]


def test_rejects_of_many_files_are_stored_together(spark, lines, tmp_path):
    out = str(tmp_path / "rejects")
    assert [tuple(r) for r in jobs.streaming_reject_quarantine(spark, lines, out).collect()] == [(5, "a b\t2000\t1", "short_gram")]
    assert len(glob.glob(f"{out}/quarantine/batch=*")) == 1


def test_batches_end_at_their_size(spark, lines, tmp_path):
    stream = ingest.corpus_stream(spark, f"{lines}/ngram_lines.parquet", batch_bytes=1)
    ingest.start_ingest(stream, str(tmp_path / "small"), str(tmp_path / "checkpoint")).awaitTermination()
    files = glob.glob(f"{lines}/ngram_lines.parquet/part-*")
    assert len(glob.glob(f"{tmp_path}/small/increments/batch=*")) == len(files) > 5


def test_counts_of_many_files_are_added_together(spark, lines, tmp_path):
    out = str(tmp_path / "counts")
    assert {r.w3: r.n3 for r in jobs.streaming_trigram_counts(spark, lines, out).collect()} == {f"c{i}": i + 1 for i in range(5)}
    assert len(glob.glob(f"{out}/increments/batch=*")) == 1


def test_a_backlog_of_files_republishes_the_model_once(spark, lines, monkeypatch):
    published = []
    write = jobs.write_ranked_model
    monkeypatch.setattr(jobs, "write_ranked_model", lambda ranked, path: (published.append(path), write(ranked, path)))
    assert jobs.streaming_model_refresh(spark, lines).count() == 5
    assert len(published) == 1


def test_copies_in_later_batches_are_dropped_without_a_state_store(spark, tmp_path):
    for rows in ([(1, "a b c\t2000\t2"), (2, "a b\t2000\t1")], [(1, "a b c\t2000\t2"), (2, "a b\t2000\t1"), (3, "a b c\t2001\t5")]):
        spark.createDataFrame(rows, "record_no long, line string").coalesce(1).write.mode("append").parquet(str(tmp_path / "lines"))
    out = str(tmp_path / "out")
    stream = ingest.corpus_stream(spark, str(tmp_path / "lines"), batch_bytes=1)
    ingest.start_ingest(stream, out, str(tmp_path / "checkpoint")).awaitTermination()
    assert len(glob.glob(f"{out}/increments/batch=*")) == 2
    assert [r.n3 for r in ingest.current_counts(spark, out).collect()] == [7]
    assert [r.record_no for r in ingest.quarantined(spark, out).collect()] == [2]
    assert not glob.glob(f"{tmp_path}/checkpoint/state/*")


def test_models_of_a_stream_are_built_with_adaptive_plans(spark, lines, tmp_path):
    adaptive = []
    stream = ingest.corpus_stream(spark, f"{lines}/ngram_lines.parquet")
    note = lambda session, _: adaptive.append(session.conf.get("spark.sql.adaptive.enabled"))
    ingest.start_ingest(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"), after_batch=note).awaitTermination()
    assert adaptive == ["true"]
