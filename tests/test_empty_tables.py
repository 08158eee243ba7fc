"""Every job runs on tables without rows and returns an empty (or one-row
summary) result instead of failing."""

from __future__ import annotations

import glob
import os

import pytest

from tests.conftest import data_root
from trilex.cli import _jobs

ONE_ROW = {"vocabulary_profile", "total_word_count", "next_word_hit_rate", "approx_vocabulary_size",
           "approx_score_quantiles", "count_unigrams_job", "unigram_table_consistency_check"}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for path in glob.glob(f"{data_root()}/sf0.001/*.parquet"):
        spark.read.parquet(path).limit(0).coalesce(1).write.parquet(os.path.join(folder, os.path.basename(path)))
    return folder


@pytest.mark.parametrize("name", sorted(_jobs()))
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    rows = _jobs()[name](spark, empty_dir).count()
    assert rows == 0 or (name in ONE_ROW and rows <= 7)
