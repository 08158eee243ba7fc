"""Staging intermediate tables.

A trigram count table feeds four aggregations and two joins. Spark only
shares a shuffle between branches whose plans are identical, and inferred
null filters make the branches differ, so without staging the corpus would be
scanned and parsed once per branch. Writing the table once as Parquet and
reading it back cuts the lineage (a lost executor recomputes from the staged
files, not from the corpus), and each branch then reads only the columns it
needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from trilex.config import run_dir


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def scratch_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder for tables that only the ``with`` block needs; it is deleted when the block ends.

    What the block returns must be staged elsewhere.
    """
    folder = run_dir(spark, name)
    try:
        yield folder
    finally:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


def path_exists(spark, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_parquet_or_empty(spark, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one of ``schema`` when a write
    produced no rows there (a partitioned write makes no folder for an absent
    partition value)."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
