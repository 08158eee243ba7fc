"""Structured Streaming ingestion of corpus records and prediction requests.

Corpus records arrive as files of (record_no, line). Each micro-batch is stored
with ``foreachBatch`` and handled from there, in folders named by batch id that
are overwritten on replay: together with the checkpoint this makes a restart
neither lose nor repeat a batch. A copy of a record may be redelivered at any
later time, so the record numbers of a batch are compared with those of all
earlier ones. That is one join of numbers per batch, where a lookup per record
in a state store would take most of the time of a large backlog.

Outputs of an ingestion folder:

- ``arrivals/batch=N``: the records as they came, copies included;
- ``repeats/batch=N``: record numbers of the batch that earlier ones had;
- ``quarantine/batch=N``: rejected lines with their reason;
- ``increments/batch=N``: the batch's trigram count sums.

The current count table is the newest snapshot plus the increments after it
(:func:`current_counts`); :func:`compact_counts` folds increments into a new
snapshot at any time, so reads do not grow with the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from trilex.operators import counts, records
from trilex.plans.staging import read_parquet_or_empty, stage
from trilex.sources.corpus import LINES_SCHEMA

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCH_BYTES = 1 << 30


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state (all request ids seen) in RocksDB."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if "RocksDB" not in (spark.conf.get(key, "") or ""):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def file_stream(spark: SparkSession, schema, glob: str = "*", batch_bytes: int = BATCH_BYTES) -> DataStreamReader:
    """A reader of Parquet files whose names match ``glob``, oldest first, in batches of about ``batch_bytes``.

    Every batch has a fixed cost (state is loaded and stored again, models are looked up or
    published), so a backlog of many small files is read in few batches.
    """
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).option("pathGlobFilter", glob)


def corpus_stream(spark: SparkSession, folder: str, glob: str = "*", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stream of corpus records from the Parquet files in ``folder`` (see :func:`file_stream`)."""
    return file_stream(spark, LINES_SCHEMA, glob, batch_bytes).parquet(folder)


ARRIVALS_SCHEMA = f"{LINES_SCHEMA}, batch long"


def _new_records(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    """The stored batch without records that earlier batches had; copies within it remain."""
    arrivals = read_parquet_or_empty(spark, f"{out_dir}/arrivals", ARRIVALS_SCHEMA)
    arrived = arrivals.where(F.col("batch") == batch_id).select("record_no", "line")
    earlier = arrivals.where(F.col("batch") < batch_id).select("record_no")
    if not batch_id:
        return arrived
    # only numbers move; the few repeats are stored, so that they can be broadcast to the lines
    repeats = arrived.select("record_no").join(earlier, "record_no", "left_semi").distinct()
    return arrived.join(stage(repeats, f"{out_dir}/repeats/batch={batch_id}"), "record_no", "left_anti")


def _write_batch(spark: SparkSession, out_dir: str, extra: Callable[[SparkSession, int], None] | None):
    """Handles batches in ``spark``: the session of a stream plans without adaptive execution."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/arrivals/batch={batch_id}")
        new = _new_records(spark, out_dir, batch_id)
        rejects = records.dedupe_records(records.rejected_lines(new))
        rejects.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        trigrams = counts.trigram_counts(records.corpus_records(new))
        trigrams.write.mode("overwrite").parquet(f"{out_dir}/increments/batch={batch_id}")
        if extra is not None:
            extra(spark, batch_id)

    return write


def start_ingest(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    after_batch: Callable[[SparkSession, int], None] | None = None,
) -> StreamingQuery:
    """Start the corpus ingestion stream into ``out_dir``.

    ``after_batch(spark, batch_id)`` runs after each batch is stored (used to
    republish a model).
    """
    writer = lines.writeStream.foreachBatch(_write_batch(lines.sparkSession, out_dir, after_batch)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


INCREMENT_SCHEMA = "w1 string, w2 string, w3 string, n3 long, batch long"


def _latest_snapshot(spark: SparkSession, out_dir: str) -> int:
    """Highest batch id folded into a stored snapshot, or -1."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{out_dir}/snapshots")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return -1
    done = [
        int(st.getPath().getName().split("=", 1)[1])
        for st in fs.listStatus(root)
        if st.getPath().getName().startswith("upto=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    ]
    return max(done, default=-1)


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The trigram count table: the latest snapshot plus the increments after it."""
    inc = read_parquet_or_empty(spark, f"{out_dir}/increments", INCREMENT_SCHEMA)
    upto = _latest_snapshot(spark, out_dir)
    if upto >= 0:
        snap = spark.read.parquet(f"{out_dir}/snapshots/upto={upto}").select(*counts.WORDS, "n3")
        inc = inc.where(F.col("batch") > upto).select(*counts.WORDS, "n3").unionByName(snap)
    return counts.trigram_counts(inc, count="n3")


def compact_counts(spark: SparkSession, out_dir: str, upto: int) -> DataFrame:
    """Fold every increment up to batch ``upto`` into a new snapshot.

    Nothing is deleted: later reads start from the newest complete snapshot
    (one with a success marker) and add only the increments after it, so the
    work per read stops growing with the number of batches.
    """
    inc = read_parquet_or_empty(spark, f"{out_dir}/increments", INCREMENT_SCHEMA)
    base = _latest_snapshot(spark, out_dir)
    if base >= upto:  # a replayed batch: the snapshot is complete and may be in use
        return spark.read.parquet(f"{out_dir}/snapshots/upto={base}")
    rows = inc.where((F.col("batch") > base) & (F.col("batch") <= upto)).select(*counts.WORDS, "n3")
    if base >= 0:
        rows = rows.unionByName(
            spark.read.parquet(f"{out_dir}/snapshots/upto={base}").select(*counts.WORDS, "n3")
        )
    path = f"{out_dir}/snapshots/upto={upto}"
    counts.trigram_counts(rows, count="n3").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """All quarantined lines stored so far."""
    stored = read_parquet_or_empty(
        spark, f"{out_dir}/quarantine", "record_no long, line string, reason string, batch long"
    )
    return stored.select("record_no", "line", "reason")


def per_batch_sink(path: str):
    """foreachBatch writer storing each batch under ``path/batch=N`` (replay-safe)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write
