"""Builds that stop after any step, and count tables that learn. The corpus and the requests are made up."""

import glob

import pytest

from trilex.plans import model, staged

CORPUS = [(1, "a b c\t1990\t2"), (2, "a b d\t1991\t1"), (3, "b c a\t1991\t4"), (3, "b c a\t1991\t4"), (4, "a b\t1990\t1"),
          (5, "a * c\t1990\t7"), (6, "a b\rx c\t1990\t3"), (7, "שׁ \U0001f600 c\t1990\t3")]
TRIGRAMS = "w1 string, w2 string, w3 string, n3 long"
STEPS = ["counts", "word_counts", "total", "trigram_term", "lower_order_term", "scores"]


class Stopped(Exception):
    pass


def store(spark, rows, path):
    spark.sparkContext.parallelize(rows, 3).saveAsSequenceFile(path)
    return path


def lines_of(folder):
    text = []
    for file in sorted(glob.glob(f"{folder}/part-*")):
        with open(file, encoding="utf-8", newline="\n") as f:
            text += f.read().split("\n")[:-1]
    return text


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    return store(spark, CORPUS, str(tmp_path_factory.mktemp("corpus") / "seq"))


@pytest.fixture(scope="module")
def whole(spark, corpus, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("whole"))
    return staged.build_in_steps(spark, corpus, out).collect(), lines_of(f"{out}/model")


def test_equals_the_plain_build(spark, corpus, whole, out_dir):
    table = spark.createDataFrame(CORPUS, "record_no long, line string")
    plain, _ = model.build_model(table, out_dir)
    assert [(r.w1, r.w2, r.w3, r.rank) for r in whole[0]] == [(r.w1, r.w2, r.w3, r.rank) for r in plain.collect()]
    assert whole[1] == lines_of(f"{out_dir}/model") and len(whole[1]) == 6
    for row in whole[0]:
        assert row.score == row.trigram_term + row.lower_order_term


@pytest.mark.parametrize("marked", [False, True])
@pytest.mark.parametrize("step", STEPS)
def test_a_stopped_build_resumes(spark, corpus, whole, out_dir, monkeypatch, step, marked):
    """Stopped after a step, or after its table was written but not yet marked as finished."""
    run = staged.Steps.run

    def stop(self, name, write):
        if name != step:
            return run(self, name, write)
        run(self, name, write) if marked else write(f"{self.folder}/{name}")
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(staged.Steps, "run", stop)
        with pytest.raises(Stopped):
            staged.build_in_steps(spark, corpus, out_dir)
    counted = staged.Steps(spark, f"{out_dir}/build").finished("counts")
    source = "/no/such/corpus" if counted else corpus  # only the first step reads it
    assert staged.build_in_steps(spark, source, out_dir).collect() == whole[0]
    assert lines_of(f"{out_dir}/model") == whole[1]
    assert [r.record_no for r in staged.rejected_lines(spark, out_dir, "build").collect()] == [4]


def test_a_new_build_replaces_the_model(spark, corpus, whole, out_dir):
    staged.build_in_steps(spark, store(spark, [(1, "x y z\t1990\t2")], f"{out_dir}/other"), out_dir, "first")
    assert len(lines_of(f"{out_dir}/model")) == 1
    staged.build_in_steps(spark, corpus, out_dir, "second")
    assert lines_of(f"{out_dir}/model") == whole[1]


def requests(spark, rows):
    return spark.createDataFrame(rows, "request_id long, typed_text string, next_word string")


def counted(df):
    return {(r.w1, r.w2, r.w3): r.n3 for r in df.collect()}


@pytest.fixture
def table(spark, out_dir):
    saved = spark.createDataFrame([("a", "b", "c", 5), ("b", "c", "a", 1)], TRIGRAMS)
    model.apply_count_batch(spark, f"{out_dir}/t", saved, "saved")
    return f"{out_dir}/t"


ASKED = [(1, "x a b", "c"), (1, "x a b", "c"), (2, "a b", "new"), (3, "a b", None), (4, "a b", ""), (5, "a b", "two words"),
         (6, "a", "c"), (7, None, "c"), (8, "a b", "c\u00a0")]
