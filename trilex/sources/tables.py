"""Locating the tables of a data folder.

A data folder holds one Parquet table per relation, named ``<table>.parquet``:
``ngram_lines`` (corpus records), ``saved_trigrams`` / ``saved_unigrams`` /
``partial_scores`` (text tables kept as lines with their file names),
``prediction_requests``, ``documents`` and ``conversations``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
