"""Physical-plan properties the jobs rely on at scale.

The small tables here are made up for the test; what is checked is the plan.
"""

from __future__ import annotations

import os

from trilex.operators import records, scoring


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def saved_trigrams(spark, out_dir):
    rows = [("a", "b", f"c{i}", i + 1) for i in range(50)] + [("x", "y", "z", 3)]
    path = os.path.join(out_dir, "tri")
    spark.createDataFrame(rows, "w1 string, w2 string, w3 string, n3 long").write.parquet(path)
    return spark.read.parquet(path)


def test_scoring_reads_only_needed_columns(spark, out_dir):
    path = os.path.join(out_dir, "wide")
    wide = spark.createDataFrame([("a", "b", "c", 1, "unused")], "w1 string, w2 string, w3 string, n3 long, note string")
    wide.write.parquet(path)
    plan = plan_text(scoring.score_trigrams(spark.read.parquet(path)))
    assert "note" not in plan
    assert "ReadSchema: struct<w1:string,w2:string,w3:string,n3:bigint>" in plan


def test_dedupe_is_hash_based(spark):
    lines = spark.createDataFrame([(1, "a b c\t1990\t2"), (1, "a b c\t1990\t2")], "record_no long, line string")
    plan = plan_text(records.usable_records(lines))
    assert "SortAggregate" not in plan
    assert "HashAggregate" in plan
