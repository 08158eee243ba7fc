"""Active spells of typing sessions, followed as requests stream in.

A session's requests form a spell as long as no more than ``GAP`` lies between two of
them. A spell is stored once, when no request can change it any more: when requests made
more than ``lateness`` after its last gap have been read. Request ids, open spells and the
position in the input are kept in the checkpoint, so a stopped stream goes on where it was.

An end of the stream can't be seen from its requests, so :func:`finish` adds a mark made
far in the future, which closes all spells that are still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trilex.operators import prediction
from trilex.plans.staging import path_exists, read_parquet_or_empty
from trilex.streaming import ingest
from trilex.streaming.jobs import REQUEST_SCHEMA

GAP = "24 hours"
LONGEST_DELAY = "3 days"
SPELLS = "session_id long, started_at timestamp, ended_at timestamp, requests long, labeled long, hits_at_3 long"


def suggestion_lists(top: DataFrame) -> DataFrame:
    """(w1, w2, words): each context's suggestions in one row; ``top`` has a row for each."""
    return top.groupBy("w1", "w2").agg(F.collect_list("w3").alias("words"))


def follow(
    spark: SparkSession, arrivals: str, suggestions: DataFrame, out_dir: str,
    lateness: str = f"{LONGEST_DELAY} 1 second", batch_bytes: int = 1 << 30,
) -> StreamingQuery:
    """Start reading the request files in ``arrivals``, oldest first, and storing closed spells in ``out_dir``.

    Requests received more than LONGEST_DELAY after they were made are left out. ``lateness``
    says how much older than the newest request read so far a request has to be to come too late;
    it has to exceed LONGEST_DELAY and what the files' order adds to it. Files are taken in batches of about ``batch_bytes``.
    """
    ingest.use_rocksdb_state(spark)
    if not path_exists(spark, f"{out_dir}/end"):
        spark.createDataFrame([], REQUEST_SCHEMA).write.parquet(f"{out_dir}/end")
    files = spark.readStream.schema(REQUEST_SCHEMA).option("maxBytesPerTrigger", batch_bytes)
    requests = files.parquet(arrivals).unionByName(files.parquet(f"{out_dir}/end"))
    in_time = requests.where(F.col("received_at") <= F.col("requested_at") + F.expr(f"interval {LONGEST_DELAY}"))
    once = prediction.request_contexts(in_time.withWatermark("requested_at", lateness))
    answered = once.join(suggestions, ["w1", "w2"], "left")
    labeled = F.col("next_word").isNotNull()
    spells = answered.groupBy("session_id", F.session_window("requested_at", GAP)).agg(
        F.min("requested_at").alias("started_at"), F.max("requested_at").alias("ended_at"), F.count(F.lit(1)).alias("requests"),
        F.count_if(labeled).alias("labeled"), F.count_if(F.array_contains("words", F.col("next_word"))).alias("hits_at_3"),
    )
    return (
        spells.drop("session_window").writeStream.outputMode("append")
        .foreachBatch(ingest.per_batch_sink(f"{out_dir}/spells"))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def finish(spark: SparkSession, arrivals: str, suggestions: DataFrame, out_dir: str, **settings) -> DataFrame:
    """Read what is left, close all open spells and return every spell. No requests can follow."""
    follow(spark, arrivals, suggestions, out_dir, **settings).awaitTermination()
    last = spark.sql("SELECT timestamp '9000-01-01' AS requested_at, timestamp '9000-01-01' AS received_at")
    for field in REQUEST_SCHEMA.fields:
        if field.name not in last.columns:
            last = last.withColumn(field.name, F.lit(None).cast(field.dataType))
    last.write.mode("append").parquet(f"{out_dir}/end")
    follow(spark, arrivals, suggestions, out_dir, **settings).awaitTermination()
    return spells(spark, out_dir)


def spells(spark: SparkSession, out_dir: str) -> DataFrame:
    """All spells closed so far: session_id, started_at, ended_at, requests, labeled, hits_at_3."""
    return read_parquet_or_empty(spark, f"{out_dir}/spells", f"{SPELLS}, batch long").drop("batch")
