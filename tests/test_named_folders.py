"""Jobs called again on the same folder: output is replaced, batches and stream input count once. All rows are made up."""

import glob
import os

from trilex.plans import jobs
from trilex.streaming import jobs as stream_jobs


def write_tables(spark, folder, saved, corpus):
    spark.createDataFrame([("part-0", x) for x in saved], "part_file string, line string").write.mode("overwrite").parquet(f"{folder}/saved_trigrams.parquet")
    rows = spark.createDataFrame(corpus, "record_no long, line string").coalesce(1)
    rows.write.mode("append").parquet(f"{folder}/ngram_lines.parquet")
    return folder


def written(path):
    return "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(os.path.join(path, "part-*"))))


def test_a_batch_counts_once_and_models_are_replaced(spark, out_dir):
    data, out = write_tables(spark, f"{out_dir}/data", ["a b c\t5", "a b d\t1"], [(1, "a b c\t1990\t2")]), f"{out_dir}/out"
    first = sorted(map(tuple, jobs.incremental_count_update(spark, data, out).collect()))
    assert first == [("a", "b", "c", 7), ("a", "b", "d", 1)]
    assert sorted(map(tuple, jobs.incremental_count_update(spark, data, out).collect())) == first
    jobs.rebuild_model_from_saved_counts(spark, data, out)
    old = written(f"{out}/model")
    write_tables(spark, data, ["x y z\t3"], [])
    for job in (jobs.rebuild_model_from_saved_counts, jobs.write_ranked_model):
        job(spark, data, out)
        new = written(f"{out}/model")
        assert new.startswith("x y z\t") and new.count("\n") == 1 and old.count("\n") == 2


def test_retraining_twice_changes_nothing(spark, out_dir):
    data, out = write_tables(spark, f"{out_dir}/data", ["a b c\t5"], []), f"{out_dir}/out"
    asked = spark.createDataFrame([(1, "a b", "d"), (2, "a b", "c")], "request_id long, typed_text string, next_word string")
    asked.write.parquet(f"{data}/prediction_requests.parquet")
    once = jobs.retrain_with_typed_words(spark, data, out).collect()
    assert {(r.w3, r.n3) for r in once} == {("c", 6), ("d", 1)}
    assert jobs.retrain_with_typed_words(spark, data, out).collect() == once
    assert written(f"{out}/model").count("\n") == 2


def test_a_stopped_stream_goes_on(spark, out_dir):
    data, counts, rejects = f"{out_dir}/data", f"{out_dir}/counts", f"{out_dir}/rejects"
    write_tables(spark, data, [], [(1, "a b c\t1990\t2"), (2, "bad")])
    assert [r.n3 for r in stream_jobs.streaming_trigram_counts(spark, data, counts).collect()] == [2]
    assert stream_jobs.streaming_reject_quarantine(spark, data, rejects).count() == 1
    # a record delivered again, and new ones
    write_tables(spark, data, [], [(1, "a b c\t1990\t2"), (3, "a b c\t1991\t4"), (4, "worse")])
    assert [r.n3 for r in stream_jobs.streaming_trigram_counts(spark, data, counts).collect()] == [6]
    assert {r.record_no for r in stream_jobs.streaming_reject_quarantine(spark, data, rejects).collect()} == {2, 4}
