"""Column expressions that turn text lines into typed fields.

Corpus lines look like ``w1 w2 w3 TAB year TAB match_count TAB ...``. Field 0
loses its trailing spaces and is split on single spaces, so leading and inner
empty words are real words. A line is usable when it has at least three words,
a non-empty third word and a count field of ASCII digits worth at least one;
otherwise the first failing rule names its reason.

Saved tables (counts, unigrams, scores) use ``words TAB value``.

All of this is built from Spark's own string functions, so it is evaluated in
generated code next to the scan, with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outcomes of corpus validation, in the order the rules are checked.
USABLE = "ok"
SHORT_GRAM = "short_gram"
EMPTY_LAST_WORD = "empty_last_word"
BAD_COUNT = "bad_count"
REJECT_REASONS = (SHORT_GRAM, EMPTY_LAST_WORD, BAD_COUNT)

# \A and \z anchor the whole value: Java's $ would also accept a trailing CR or LF.
ASCII_DIGITS = r"\A[0-9]+\z"
SIGNED_INTEGER = r"\A[-+]?[0-9]+\z"


def tab_fields(line: str | Column = "line") -> Column:
    """The TAB-separated fields of a line, empty fields kept."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, "\t", -1)


def gram_words(line: str | Column = "line") -> Column:
    """Words of a corpus line's field 0, trailing spaces removed first."""
    return F.split(F.rtrim(F.get(tab_fields(line), 0)), " ", -1)


def digits_to_long(text: Column) -> Column:
    """A string of ASCII digits as a 64-bit integer; null otherwise or on overflow."""
    return F.when(text.rlike(ASCII_DIGITS), text.try_cast("long"))


def corpus_count(line: str | Column = "line") -> Column:
    """Field 2 of a corpus line as a count, null unless it is ASCII digits."""
    return digits_to_long(F.get(tab_fields(line), 2))


def corpus_year(line: str | Column = "line") -> Column:
    """Field 1 of a corpus line as a year, null unless it is ASCII digits."""
    return digits_to_long(F.get(tab_fields(line), 1))


def corpus_reason(words: Column, count: Column) -> Column:
    """Validation outcome of one corpus line from its words and parsed count."""
    return (
        F.when(F.coalesce(F.size(words), F.lit(0)) < 3, F.lit(SHORT_GRAM))
        .when(F.get(words, 2) == "", F.lit(EMPTY_LAST_WORD))
        .when(count.isNull() | (count < 1), F.lit(BAD_COUNT))
        .otherwise(F.lit(USABLE))
    )


def saved_words(line: str | Column = "line") -> Column:
    """Words of a saved table line's field 0, split on single spaces as written."""
    return F.split(F.get(tab_fields(line), 0), " ", -1)


def saved_integer(line: str | Column = "line") -> Column:
    """Field 1 of a saved line as a signed 64-bit integer, null if not an integer."""
    text = F.get(tab_fields(line), 1)
    return F.when(text.rlike(SIGNED_INTEGER), text.try_cast("long"))


def saved_double(line: str | Column = "line") -> Column:
    """Field 1 of a saved line as a double; decimal, E-notation and NaN are accepted."""
    return F.get(tab_fields(line), 1).try_cast("double")
