"""All stages on a small data folder, each on what the one before kept."""

import os

import pytest

import corpus_pipeline

DATA = os.environ.get("TEST_DATA_DIR", "")
pytestmark = pytest.mark.skipif(not (DATA and os.environ.get("TOKENIZER_DIR")), reason="test data or tokenizers are not set")


def test_stages_keep_columns_and_pack_the_mix(spark, tmp_path):
    folder = f"{DATA}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        counts.append(docs.count())
        if name != "packing":
            assert docs.columns == columns
    assert counts[0] >= counts[1] > counts[2] == counts[3]
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0
