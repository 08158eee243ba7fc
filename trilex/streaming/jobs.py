"""Streaming jobs over a folder of tables.

Each function starts a stream over a table's files, runs it until the
available input is processed (``availableNow``), and returns the stored
result. The same code with a processing-time trigger runs continuously;
progress lives in the checkpoint folder, so a stopped job restarts where it
left off when it is given the same folder ``out`` again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trilex.config import run_dir
from trilex.operators import prediction, ranking, scoring
from trilex.plans import model
from trilex.plans.staging import read_parquet_or_empty, stage
from trilex.sinks.text import write_ranked_model
from trilex.sources.tables import read_table
from trilex.streaming import ingest

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("typed_text", T.StringType()),
        T.StructField("next_word", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def table_files(data_dir: str, name: str) -> str:
    """The path of a table for a file stream, whether it is one file or a folder of parts.

    A stream refuses the plain path of a single file, but takes a pattern that matches only it.
    """
    return f"{data_dir.rstrip('/')}/{{{name}}}.parquet"


def _run_ingest(spark: SparkSession, data_dir: str, out_dir: str, after_batch=None) -> None:
    lines = ingest.corpus_stream(spark, table_files(data_dir, "ngram_lines"))
    q = ingest.start_ingest(lines, out_dir, f"{out_dir}/_checkpoint", after_batch=after_batch)
    q.awaitTermination()


def streaming_trigram_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Trigram counts kept current from a stream of corpus records."""
    out = out or run_dir(spark, "stream_counts")
    _run_ingest(spark, data_dir, out)
    return ingest.current_counts(spark, out)


def streaming_reject_quarantine(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Unusable corpus records appended to a quarantine table as they arrive."""
    out = out or run_dir(spark, "stream_quarantine")
    _run_ingest(spark, data_dir, out)
    return ingest.quarantined(spark, out)


def requests_stream(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """A stream of prediction requests from the Parquet files in ``folder`` (see :func:`table_files`)."""
    return ingest.file_stream(spark, REQUEST_SCHEMA, glob).parquet(folder)


def start_prediction_lookup(requests: DataFrame, best: DataFrame, out_dir: str):
    """Start answering a stream of requests with a fixed best-continuation table.

    Retried requests are dropped by request_id with state kept in the
    checkpoint, so each request is answered once across retries and restarts;
    answers land in ``out_dir/answers/batch=N``.
    """
    ingest.use_rocksdb_state(requests.sparkSession)
    answers = prediction.predict_next_word(prediction.request_contexts(requests), best)
    return (
        answers.writeStream.foreachBatch(ingest.per_batch_sink(f"{out_dir}/answers"))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def answered(spark: SparkSession, out_dir: str) -> DataFrame:
    """All answers stored so far by :func:`start_prediction_lookup`."""
    schema = "request_id long, w1 string, w2 string, predicted_word string, predicted_score double, batch long"
    return read_parquet_or_empty(spark, f"{out_dir}/answers", schema).drop("batch")


def streaming_prediction_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each streamed request once with the fixed model's best next word."""
    out = run_dir(spark, "stream_predictions")
    trigrams = stage(model.saved_trigram_counts(read_table(spark, data_dir, "saved_trigrams")), f"{out}/trigrams")
    best = stage(ranking.best_continuations(scoring.score_trigrams(trigrams)), f"{out}/best")
    start_prediction_lookup(requests_stream(spark, table_files(data_dir, "prediction_requests")), best, out).awaitTermination()
    return answered(spark, out)


def streaming_requests_per_minute(spark: SparkSession, data_dir: str, lateness: str = "2 hours") -> DataFrame:
    """Requests per minute of request time; a minute is closed and emitted once
    the watermark (latest request time minus ``lateness``) passes its end.
    Retries of a request inside the lateness allowance count once."""
    ingest.use_rocksdb_state(spark)
    out = run_dir(spark, "stream_per_minute")
    reqs = requests_stream(spark, table_files(data_dir, "prediction_requests")).withWatermark("requested_at", lateness)
    once = reqs.dropDuplicatesWithinWatermark(["request_id"])
    per_minute = once.groupBy(F.window("requested_at", "1 minute")).agg(
        F.count(F.lit(1)).cast("long").alias("requests")
    )
    rows = per_minute.select(
        F.col("window.start").alias("minute_start"), F.col("window.end").alias("minute_end"), "requests"
    )
    q = (
        rows.writeStream.outputMode("append")
        .foreachBatch(ingest.per_batch_sink(f"{out}/minutes"))
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    schema = "minute_start timestamp, minute_end timestamp, requests long, batch long"
    return read_parquet_or_empty(spark, f"{out}/minutes", schema).drop("batch")


def streaming_model_refresh(spark: SparkSession, data_dir: str, every: int = 1) -> DataFrame:
    """Ingest corpus records and republish the ranked model every ``every`` batches."""
    out = run_dir(spark, "stream_model")

    def republish(session: SparkSession, batch_id: int) -> None:
        if batch_id % every:
            return
        counts_now = ingest.compact_counts(session, out, batch_id)
        ranked = ranking.rank_continuations(scoring.score_trigrams(counts_now))
        write_ranked_model(ranked, f"{out}/model")
        ranked.write.mode("overwrite").parquet(f"{out}/published")

    _run_ingest(spark, data_dir, out, after_batch=republish)
    schema = "w1 string, w2 string, w3 string, score double, rank int"
    return read_parquet_or_empty(spark, f"{out}/published", schema)
