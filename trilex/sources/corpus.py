"""Readers for the raw n-gram corpus.

The corpus is a key/value record file: a meaningless 64-bit record number and a
text line ``w1 w2 w3 TAB year TAB count ...``. It arrives either as a Hadoop
SequenceFile or as a columnar table of ``(record_no, line)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_SCHEMA = "record_no long, line string"


def read_ngram_sequencefile(spark: SparkSession, path: str, keep_key: bool = False) -> DataFrame:
    """Scan a SequenceFile of (LongWritable, Text) corpus records.

    Only the text line is kept unless ``keep_key``. Hadoop's own reader hands keys and
    values over as text objects, which Spark encodes as rows, all within the JVM.
    """
    context, jvm = spark.sparkContext._jsc, spark._jvm
    load = jvm.java.lang.Thread.currentThread().getContextClassLoader().loadClass
    text = load("org.apache.hadoop.io.Text")
    reader = load("org.apache.hadoop.mapreduce.lib.input.SequenceFileAsTextInputFormat")
    pairs = context.newAPIHadoopFile(path, reader, text, text, context.hadoopConfiguration())
    encoders = jvm.org.apache.spark.sql.Encoders
    encoder = encoders.tuple(encoders.bean(text), encoders.bean(text))
    rows = DataFrame(spark._jsparkSession.createDataset(pairs.rdd(), encoder).toDF(), spark)
    # a text object's buffer may be longer than its text
    value = lambda name: F.substring(F.col(f"{name}.bytes"), F.lit(1), F.col(f"{name}.length")).cast("string")
    line = value("_2").alias("line")
    return rows.select(value("_1").cast("long").alias("record_no"), line) if keep_key else rows.select(line)


def read_ngram_table(spark: SparkSession, path: str) -> DataFrame:
    """The corpus stored as a Parquet table of (record_no, line)."""
    return spark.read.parquet(path).select("record_no", "line")


def convert_sequencefile(spark: SparkSession, path: str, out_path: str) -> DataFrame:
    """Convert a SequenceFile corpus to a Parquet table of (record_no, line), which later
    jobs read column by column. Returns the new table."""
    read_ngram_sequencefile(spark, path, keep_key=True).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def corpus_lines(records: DataFrame) -> DataFrame:
    """Only the text lines of corpus records, every stored row kept as it is."""
    return records.select("line")
