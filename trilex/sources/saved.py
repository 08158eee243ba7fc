"""Readers for the text tables the jobs exchange.

Saved tables are folders of text part files:

- trigram counts: ``w1 w2 w3 TAB count``
- unigram counts: ``word TAB count``, with the corpus total under the word ``*``
- scores (partial or final): ``w1 w2 w3 TAB value``

Each reader has two forms: one that scans a folder of text files, and one
(``parse_*``) that takes a DataFrame of lines, so the same parsing serves text
folders and tables that keep the lines with their file names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trilex.functions import parse
from trilex.functions.order import RESERVED_WORD

UNIGRAM_FILE_PREFIX = "unigrams"
LINE_END = "\n"  # the only one the writers use: words may hold a carriage return


def text_lines(spark: SparkSession, *paths: str, **options: str) -> DataFrame:
    """The lines of text folders as written, in a column ``line``."""
    return spark.read.options(**options).text(list(paths), lineSep=LINE_END).withColumnRenamed("value", "line")


def _three_words(words: Column) -> list[Column]:
    return [F.get(words, i).alias(f"w{i + 1}") for i in range(3)]


def parse_trigram_lines(lines: DataFrame) -> DataFrame:
    """One typed row per saved line: w1, w2, w3 and n3 (null if not an integer)."""
    words = parse.saved_words("line")
    return lines.select(*_three_words(words), parse.saved_integer("line").alias("n3"))


def positive_trigram_counts(lines: DataFrame) -> DataFrame:
    """Saved trigram counts with non-positive or unparsable counts skipped.

    Repeats of a trigram stay separate rows; summing them is
    :func:`trilex.operators.counts.trigram_counts`.
    """
    typed = parse_trigram_lines(lines)
    return typed.where(F.col("n3") > 0)


def read_trigram_counts(spark: SparkSession, path: str) -> DataFrame:
    """Load a saved trigram count folder of text part files."""
    return parse_trigram_lines(text_lines(spark, path))


def unigram_part_lines(lines: DataFrame, prefix: str = UNIGRAM_FILE_PREFIX) -> DataFrame:
    """Lines of a unigram table whose file name starts with ``prefix``."""
    return lines.where(F.col("part_file").startswith(prefix))


def parse_unigram_lines(lines: DataFrame) -> DataFrame:
    """word and n of each ``word TAB count`` line, the total row included."""
    fields = parse.tab_fields("line")
    return lines.select(F.get(fields, 0).alias("word"), parse.saved_integer("line").alias("n"))


def unigram_counts_from_lines(lines: DataFrame) -> DataFrame:
    """Word counts of a unigram table, without the total row."""
    u = parse_unigram_lines(lines)
    return u.where(F.col("word") != F.lit(RESERVED_WORD))


def unigram_total_from_lines(lines: DataFrame) -> DataFrame:
    """The one-row corpus total ``c0`` held under the reserved word ``*``."""
    u = parse_unigram_lines(lines)
    return u.where(F.col("word") == F.lit(RESERVED_WORD)).select(F.col("n").alias("c0"))


def _unigram_text(spark: SparkSession, path: str, glob: str | None) -> DataFrame:
    return text_lines(spark, path, pathGlobFilter=glob or f"{UNIGRAM_FILE_PREFIX}*")


def read_unigram_counts(spark: SparkSession, path: str, glob: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Load a unigram folder's part files matching ``glob``: (word counts, total).

    Files whose names do not match (leftovers of older runs) are ignored.
    """
    lines = _unigram_text(spark, path, glob)
    return unigram_counts_from_lines(lines), unigram_total_from_lines(lines)


def parse_score_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """w1, w2, w3 and score of each ``w1 w2 w3 TAB value`` line; NaN stays NaN.

    ``keep`` names input columns to carry along (for example the table name).
    """
    words = parse.saved_words("line")
    return lines.select(*keep, *_three_words(words), parse.saved_double("line").alias("score"))


def read_scores(spark: SparkSession, *paths: str) -> DataFrame:
    """Load one or several score folders in one scan."""
    return parse_score_lines(text_lines(spark, *paths))
