"""The text jobs over a folder of tables, with the settings used in production.

Each function takes a session and a data folder and returns its result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trilex.config import run_dir
from trilex.llm import importance, jaccard_join, mixing, ngram_lm, packing, quality_rules, repeated_text, sharding, topk, toxicity, url_rules, whitening
from trilex.llm.columns import word_count
from trilex.llm.url_rules import UrlRule
from trilex.plans.staging import stage
from trilex.sources.tables import read_table

URL_RULES = [
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
]


def _fold(n: int) -> Column:
    """Documents fall into ``n`` parts by the checksum of their id's digits; null ids into part 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n, F.lit(0))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, the longest rule that fits and its verdict for every page."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    documents = read_table(spark, data_dir, "documents")
    measures = stage(quality_rules.measured(documents), f"{run_dir(spark, 'quality')}/measures")
    judged = quality_rules.judge(measures, read_table(spark, data_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    documents = read_table(spark, data_dir, "documents")
    sized = stage(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size")),
        f"{run_dir(spark, 'mix')}/sizes",
    )
    return mixing.mix_sources(sized, sized.count()).select("doc_id", "size", "source_size", "target", "taken")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards with row counts at most one apart; equal texts stay together where they fit."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def pack_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' tokens packed into sequences of 1024; the vocabulary is in the folder TOKENIZER_DIR names."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    vectors = topk.scaled_vectors(read_table(spark, data_dir, "embeddings"))
    return topk.top_inner_products(vectors, vectors.where("id % 20 = 0"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened principal components of every vector, one row each."""
    offset = 1_000_000
    vectors = whitening.whole_vectors(read_table(spark, data_dir, "embeddings"), offset=offset)
    fitted = whitening.fit(vectors, fill=offset)
    whitened = stage(whitening.whiten(vectors, fitted), f"{run_dir(spark, 'whitening')}/vectors")
    error = whitening.identity_error(whitened, len(fitted.variances))
    shares = F.array(*[F.lit(float(v / fitted.total)) for v in fitted.variances]).cast("array<double>")
    return whitened.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words spread like those of the benchmark texts."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    target = importance.bucket_counts(read_table(spark, data_dir, "benchmark"))
    gains = importance.bucket_gains(importance.bucket_counts(documents), target)
    weighted = stage(importance.weigh(documents, gains), f"{run_dir(spark, 'importance')}/weights")
    return importance.resample(weighted).select("doc_id", "n_features", "weight", "score", "rank")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.SubwordSoftmax:
    """The classifier, trained on labelled documents outside the held-out third.

    A document labelled more than once counts as toxic if any label says so.
    """
    documents = read_table(spark, data_dir, "documents").where(_fold(3) != 1).select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return toxicity.train(documents, labels)


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to be marked toxic."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_texts(documents, toxicity_model(spark, data_dir))
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose sets of four-word shingles are 85 per cent similar."""
    return jaccard_join.near_duplicates(read_table(spark, data_dir, "documents"), jaccard_join.Similarity(4, 85))


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur again, as a checksum."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_text.without_repeats(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text_bytes", 256).alias("kept_sha256")
    )


def score_document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, by words alone and by a two-word model.

    A fifth of the documents is held out; a fourth of the others serves to learn the weights.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    part = F.when(_fold(5) == 1, 0).when(_fold(5) == 0, 1).otherwise(2)
    return ngram_lm.score_texts(documents, part).select(
        "doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
