"""Round trips through the text and SequenceFile formats the jobs exchange.

All rows here are made up for the test.
"""

from __future__ import annotations

import glob
import os

import pytest

from trilex.operators import counts
from trilex.sinks import text as sinks
from trilex.sources import corpus, saved

TRI_SCHEMA = "w1 string, w2 string, w3 string, n3 long"


def test_sequencefile_round_trip(spark, out_dir):
    lines = ["danny went home\t1991\t5", "danny went bowling\t1992\t4", "שׁלום עולם 😀\t2001\t3"]
    path = os.path.join(out_dir, "seq")
    rdd = spark.sparkContext.parallelize([(2**40 + i, line) for i, line in enumerate(lines)], 2)
    rdd.saveAsSequenceFile(path)
    back = corpus.read_ngram_sequencefile(spark, path)
    assert back.columns == ["line"]
    assert sorted(r.line for r in back.collect()) == sorted(lines)
    keyed = corpus.read_ngram_sequencefile(spark, path, keep_key=True)
    assert sorted(r.record_no for r in keyed.collect()) == [2**40, 2**40 + 1, 2**40 + 2]
    table = corpus.convert_sequencefile(spark, path, os.path.join(out_dir, "table"))
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, keyed.collect()))


def test_gram_table_survives_odd_words(spark, out_dir):
    rows = [('"', "a", "b", 3), ("", "x", "y", 4), ("a b".split()[0], "é", "😀", 2**40), ("a\rb", "c\r", "\rd", 5)]
    df = spark.createDataFrame(rows, TRI_SCHEMA)
    path = os.path.join(out_dir, "tri")
    sinks.write_gram_table(df, path, "n3")
    back = saved.read_trigram_counts(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_scores_keep_every_bit(spark, out_dir):
    rows = [("a", "b", "c", 1.2e-4), ("a", "b", "d", 0.1 + 0.2), ("q", "r", "s", float("nan")), ("\r", "c\rd", "e", 2.5)]
    df = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, score double")
    path = os.path.join(out_dir, "scores")
    sinks.write_gram_table(df, path, "score")
    back = {(r.w1, r.w2, r.w3): r.score for r in saved.read_scores(spark, path).collect()}
    assert back[("a", "b", "c")] == 1.2e-4
    assert back[("a", "b", "d")] == 0.1 + 0.2
    assert back[("\r", "c\rd", "e")] == 2.5 and len(back) == 4
    assert back[("q", "r", "s")] != back[("q", "r", "s")]


def test_unigram_folder_reads_only_matching_files(spark, out_dir):
    folder = os.path.join(out_dir, "uni")
    os.makedirs(folder)
    with open(os.path.join(folder, "unigrams-r-00000"), "w", encoding="utf-8") as f:
        f.write("a\t5\nb\t7\n*\t36\n")
    with open(os.path.join(folder, "unigrams-r-00001"), "w", encoding="utf-8") as f:
        f.write("c\t24\n")
    with open(os.path.join(folder, "old-unigrams-r-00000"), "w", encoding="utf-8") as f:
        f.write("a\t1\n*\t1\n")
    words, total = saved.read_unigram_counts(spark, folder)
    assert sorted(map(tuple, words.collect())) == [("a", 5), ("b", 7), ("c", 24)]
    assert [r.c0 for r in total.collect()] == [36]


def test_total_row_refused_when_star_is_a_word(spark, out_dir):
    tri = spark.createDataFrame([("a", "*", "b", 2), ("a", "b", "c", 5)], TRI_SCHEMA)
    with pytest.raises(ValueError):
        sinks.write_gram_table(
            counts.unigram_counts(tri), os.path.join(out_dir, "u"), "n", total=counts.total_word_count(tri)
        )
    ok = spark.createDataFrame([("a", "b", "c", 5)], TRI_SCHEMA)
    path = os.path.join(out_dir, "u2")
    sinks.write_gram_table(counts.unigram_counts(ok), path, "n", total=counts.total_word_count(ok))
    words, total = saved.read_unigram_counts(spark, path, glob="part-*")
    assert total.first().c0 == 15 and words.count() == 3


def _file_lines(path):
    out = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_places_are_those_of_the_files(spark, out_dir):
    """Files whose lines are in no order, read in many splits."""
    path = os.path.join(out_dir, "unsorted")
    lines = [f"{i * 7919 % 1000} x\ry" for i in range(1000)]
    spark.createDataFrame([(x,) for x in lines], "value string").repartition(3).write.text(path)
    written = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(f, encoding="utf-8", newline="\n") as fh:
            written += [line.rstrip("\n") for line in fh]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        placed = sinks.lines_with_positions(spark, path).orderBy("position").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.line for r in placed] == written
    assert [r.position for r in placed] == list(range(1, 1001))


def test_lines_are_read_back_unchanged(spark, out_dir):
    path = os.path.join(out_dir, "plain")
    lines = ["a b\tc", " lead", "trail ", "", "\ttab"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    assert [r.line for r in sinks.read_text_lines(spark, path).collect()] == lines


def test_clean_corpus_builds_with_an_empty_quarantine(spark, out_dir):
    from trilex.plans import model

    # a made-up corpus with no unusable line
    lines = spark.createDataFrame([(1, "a b c\t1990\t2"), (2, "a b d\t1991\t1")], "record_no long, line string")
    ranked, rejects = model.build_model(lines, os.path.join(out_dir, "build"))
    assert rejects.count() == 0
    assert sorted((r.w3, r.rank) for r in ranked.collect()) == [("c", 1), ("d", 2)]


def test_a_stopped_build_resumes_from_its_counts(spark, out_dir):
    from trilex.plans import model

    # a made-up corpus
    lines = spark.createDataFrame([(1, "a b c\t1990\t2"), (2, "a b d\t1991\t1")], "record_no long, line string")
    whole, _ = model.build_model(lines, os.path.join(out_dir, "whole"))
    stopped = os.path.join(out_dir, "stopped")
    with pytest.raises(FileNotFoundError):
        model.resume_model(spark, stopped)
    model.count_and_quarantine(lines, f"{stopped}/stage")
    assert sorted(model.resume_model(spark, stopped).collect()) == sorted(whole.collect())
    assert _file_lines(f"{stopped}/model") == _file_lines(os.path.join(out_dir, "whole/model"))


def test_a_replayed_batch_keeps_its_snapshot(spark, out_dir):
    from trilex.streaming import ingest

    counted = spark.createDataFrame([("a", "b", "c", 2)], TRI_SCHEMA)
    counted.write.parquet(os.path.join(out_dir, "increments/batch=0"))
    ingest.compact_counts(spark, out_dir, 0)
    files = glob.glob(os.path.join(out_dir, "snapshots/upto=0/part-*"))
    assert ingest.compact_counts(spark, out_dir, 0).count() == 1
    assert glob.glob(os.path.join(out_dir, "snapshots/upto=0/part-*")) == files
