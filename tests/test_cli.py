"""The command line runs jobs end to end on a table folder."""

from __future__ import annotations

import glob
import os

from tests.conftest import data_root
from trilex.cli import main
from trilex.plans import jobs, model
from trilex.sinks.text import write_gram_table


def test_job_command(spark, out_dir):
    folder = f"{data_root()}/sf0.001"
    result = os.path.join(out_dir, "top")
    assert main(["job", "top_k_continuations", "--data", folder, "--out", result]) == 0
    assert spark.read.parquet(result).count() == jobs.top_k_continuations(spark, folder).count()


def test_model_commands(spark, out_dir):
    folder = f"{data_root()}/sf0.001"
    built = os.path.join(out_dir, "built")
    assert main(["build-model", "--corpus", f"{folder}/ngram_lines.parquet", "--out", built]) == 0
    assert glob.glob(os.path.join(built, "model", "part-*"))
    counts_dir = os.path.join(out_dir, "counts")
    saved = spark.read.parquet(f"{folder}/saved_trigrams.parquet")
    write_gram_table(model.saved_trigram_counts(saved), counts_dir, "n3")
    rebuilt = os.path.join(out_dir, "rebuilt")
    assert main(["rebuild-model", "--counts", counts_dir, "--out", rebuilt]) == 0
    lines = spark.read.text(os.path.join(rebuilt, "model")).count()
    assert lines == jobs.rebuild_model_from_saved_counts(spark, folder).count()
