"""Validating corpus lines and turning them into typed records.

Every rule is a column expression evaluated once per line in the scan's stage;
usable rows and rejects are two filters over the same projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilex.functions import parse


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add w1, w2, w3, n, year and reason to corpus lines (other columns kept).

    ``reason`` is ``ok`` for usable lines, else the first failing rule:
    ``short_gram``, ``empty_last_word`` or ``bad_count``. Words are only
    meaningful on usable rows. The line is split into fields once, and the
    fields into words once, in two projections, so no split is repeated.
    """
    fields = lines.select("*", parse.tab_fields("line").alias("_fields"))
    parts = fields.select(
        *lines.columns,
        F.split(F.rtrim(F.get("_fields", 0)), " ", -1).alias("_words"),
        parse.digits_to_long(F.get("_fields", 2)).alias("n"),
        parse.digits_to_long(F.get("_fields", 1)).alias("year"),
    )
    words = F.col("_words")
    return parts.select(
        *lines.columns,
        F.get(words, 0).alias("w1"),
        F.get(words, 1).alias("w2"),
        F.get(words, 2).alias("w3"),
        "n",
        "year",
        parse.corpus_reason(words, F.col("n")).alias("reason"),
    )


def _fields_of(lines: DataFrame, usable: bool, *columns: str) -> DataFrame:
    """``columns`` of the usable lines, or of the others (see :func:`classify_lines`).

    A line gives one element or none. A filter would be moved before the projections
    that split a line, and split each line again for every rule.
    """
    kept = (F.col("reason") == parse.USABLE) == F.lit(usable)
    return classify_lines(lines).select(F.inline(F.when(kept, F.array(F.struct(*columns)))))


def dedupe_records(rows: DataFrame) -> DataFrame:
    """Keep one row per record; redelivered copies are identical rows.

    Copies repeat the record key and everything else, so a distinct over all
    columns keeps exactly one row per record key. Grouping on the columns
    themselves keeps the aggregation hash-based (a "first value" per key would
    need a sort-based one for strings), and the shuffle hashes the record
    key with the rest of the row, which spreads evenly whatever the words.
    """
    return rows.distinct()


def records_by_trigram(rows: DataFrame, *more: str) -> DataFrame:
    """One row per record, all records of a trigram in one partition (``more``: columns that spread further).

    Copies of a record hold the same words, so they meet there too, and sums per trigram
    need no other shuffle. A trigram has a record for each year, which is little for a task.
    """
    return dedupe_records(rows.repartition("w1", "w2", "w3", *more))


def split_malformed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable lines, rejects with their reason) of a corpus."""
    classified = classify_lines(lines)
    usable = classified.where(F.col("reason") == parse.USABLE)
    rejects = classified.where(F.col("reason") != parse.USABLE)
    return usable, rejects


def rejected_lines(lines: DataFrame) -> DataFrame:
    """record_no, line and reason of every unusable corpus line."""
    return _fields_of(lines, False, "record_no", "line", "reason")


def ngram_records(lines: DataFrame, keep: tuple[str, ...] = ("record_no",)) -> DataFrame:
    """Typed records (w1, w2, w3, n) of usable lines; the year is dropped."""
    usable, _ = split_malformed(lines)
    return usable.select(*keep, "w1", "w2", "w3", "n")


def usable_records(lines: DataFrame) -> DataFrame:
    """Usable records once per record key: record_no, w1, w2, w3, n, year.

    Copies of a record are identical, so they are usable or not together;
    filtering and projecting before the dedupe shuffle moves only the parsed
    fields of usable lines, not the raw text.
    """
    return records_by_trigram(_fields_of(lines, True, "record_no", "w1", "w2", "w3", "n", "year"))


def usable_counts(lines: DataFrame) -> DataFrame:
    """Only record_no and n of usable records, once per record key, for totals that need no words."""
    return dedupe_records(_fields_of(lines, True, "record_no", "n"))


def corpus_records(lines: DataFrame) -> DataFrame:
    """Records of a corpus with redelivered copies removed: w1, w2, w3, n."""
    return usable_records(lines).select("w1", "w2", "w3", "n")


def dated_records(lines: DataFrame) -> DataFrame:
    """Usable records once per record key, if their year has one to four digits: record_no, w1, w2, w3, n, year."""
    year = F.get(parse.tab_fields("line"), 1)
    years = lines.select("record_no", "line", F.when(year.rlike(r"\A[0-9]{1,4}\z"), year.cast("int")).alias("calendar_year"))
    usable, _ = split_malformed(years)
    dated = usable.where(F.col("calendar_year").isNotNull())
    return records_by_trigram(dated.select("record_no", "w1", "w2", "w3", "n", F.col("calendar_year").alias("year")))


def decade(year: str = "year"):
    """Year rounded down to a multiple of ten, as an int; null for a null year."""
    return (F.floor(F.col(year) / 10) * 10).cast("int")
