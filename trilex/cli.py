"""Command line for running the jobs with spark-submit or python -m trilex.

    python -m trilex build-model --corpus CORPUS.parquet --out DIR [--drop-ties]
    python -m trilex resume-model --out DIR [--drop-ties]
    python -m trilex rebuild-model --counts COUNTS_DIR --out DIR
    python -m trilex job NAME --data DATA_DIR --out RESULT_DIR

``build-model`` reads a (record_no, line) corpus table and writes DIR/stage
(trigram counts and quarantine) and DIR/model (the published text model).
``resume-model`` goes on from DIR/stage when a build stopped after it.
``rebuild-model`` starts from a saved trigram count folder of text files.
``job`` runs one function of :mod:`trilex.plans.jobs` (or a streaming job)
over a folder of tables and stores its result as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from trilex.config import with_recommended_conf


def _jobs() -> dict:
    """Functions of the job modules that run over a folder of tables: (spark, data_dir)."""
    import inspect

    from trilex.plans import jobs
    from trilex.streaming import jobs as stream_jobs

    table = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                table[name] = fn
    return table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trilex", description="Trigram next-word model jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build-model", help="corpus table to published model")
    b.add_argument("--corpus", required=True)
    b.add_argument("--out", required=True)
    b.add_argument("--drop-ties", action="store_true")
    c = sub.add_parser("resume-model", help="stored counts of a stopped build to published model")
    c.add_argument("--out", required=True)
    c.add_argument("--drop-ties", action="store_true")
    r = sub.add_parser("rebuild-model", help="saved trigram counts (text) to published model")
    r.add_argument("--counts", required=True)
    r.add_argument("--out", required=True)
    j = sub.add_parser("job", help="run one job over a folder of tables")
    j.add_argument("name")
    j.add_argument("--data", required=True)
    j.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = with_recommended_conf(SparkSession.builder.appName(f"trilex {args.command}")).getOrCreate()
    from trilex.plans import model
    from trilex.sources.corpus import read_ngram_table
    from trilex.sinks.text import read_text_lines

    if args.command == "build-model":
        ranked, rejects = model.build_model(read_ngram_table(spark, args.corpus), args.out, args.drop_ties)
        print(f"model rows: {ranked.count()}, rejected lines: {rejects.count()}")
    elif args.command == "resume-model":
        print(f"model rows: {model.resume_model(spark, args.out, args.drop_ties).count()}")
    elif args.command == "rebuild-model":
        ranked = model.rebuild_model(read_text_lines(spark, args.counts), args.out)
        print(f"model rows: {ranked.count()}")
    else:
        table = _jobs()
        if args.name not in table:
            parser.error(f"unknown job {args.name!r}; one of: {', '.join(sorted(table))}")
        table[args.name](spark, args.data).write.mode("overwrite").parquet(args.out)
        print(f"{args.name}: written to {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
