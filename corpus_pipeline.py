"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before it kept and works on all of
them; every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trilex.config import run_dir
from trilex.llm import jaccard_join, jobs, mixing, packing, repeated_text, toxicity
from trilex.plans.staging import stage
from trilex.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    scored = toxicity.score_texts(docs, jobs.toxicity_model(spark, data_dir))
    return scored.where("predicted = 0").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are 80 per cent similar: the one with the smallest id.

    Rows are told apart by a stored number, as ids may be missing or repeated.
    """
    folder = run_dir(spark, "distinct")
    rows = stage(docs.withColumn("_row", F.monotonically_increasing_id()), f"{folder}/rows")
    groups = jaccard_join.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("_row"), F.col("component_id").alias("_group"))
    members = stage(rows.select("_row", "doc_id").join(groups, "_row"), f"{folder}/members")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))["_row"]
    kept = members.groupBy("_group").agg(first.alias("_kept"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    others = members.join(kept, "_group").where("_row != _kept").select("_row")
    return rows.join(others, "_row", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, their texts without the strings of 200 bytes that occur again.

    Bytes of a character that a cut splits go with it.
    """
    left = repeated_text.without_repeats(docs, whole_characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("text_bytes").cast("string"))
    return left.withColumn("text", F.coalesce(text, "text")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix of sources by weight: a document is repeated, cut or left out as its source's target asks."""
    return mixing.mixed_documents(docs, docs.count())


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is stored before the next stage reads it."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), f"{folder}/{name}")
    return docs
