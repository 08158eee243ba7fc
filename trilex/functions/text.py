"""Tokenizing prose and typed text with Spark's regular-expression functions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A token is a maximal run of characters other than space, TAB, CR and LF.
TOKEN_SEPARATORS = "[ \t\r\n]+"
# Typed text is split at runs of space, TAB, CR, LF and the no-break space.
TYPED_SPACE = "[ \t\r\n\u00a0]+"


def tokens(text: str | Column) -> Column:
    """Array of tokens of a text, case and punctuation kept.

    Splitting at separator runs leaves an empty string only where the text
    starts or ends with a separator; removing empty strings gives exactly the
    maximal non-separator runs, at less cost than extracting every match.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(c, TOKEN_SEPARATORS, -1), "")


def trigram_structs(toks: Column) -> Column:
    """Array of (w1, w2, w3) structs, one per run of three consecutive tokens.

    ``toks`` should be a column reference: it is read several times, and an
    inline tokenizer expression would be evaluated once per reference.
    """
    n = F.size(toks) - 2
    return F.when(
        n >= 1,
        F.arrays_zip(
            F.slice(toks, 1, n).alias("w1"),
            F.slice(toks, 2, n).alias("w2"),
            F.slice(toks, 3, n).alias("w3"),
        ),
    )


def typed_words(text: str | Column) -> Column:
    """Words of typed text: trimmed of white space, split at white-space runs."""
    c = F.col(text) if isinstance(text, str) else text
    trimmed = F.regexp_replace(c, F.lit(f"^{TYPED_SPACE}|{TYPED_SPACE}\\z"), F.lit(""))
    return F.split(trimmed, TYPED_SPACE, -1)


def last_two_words(words: Column) -> tuple[Column, Column]:
    """The last two words of an array, both null when there are fewer than two."""
    n = F.size(words)
    has = F.coalesce(n, F.lit(0)) >= 2
    return F.when(has, F.get(words, n - 2)), F.when(has, F.get(words, n - 1))


def last_words(words: Column) -> tuple[Column, Column]:
    """The last two words of typed text, each null where the text has no such word."""
    n = F.when(words != F.array(F.lit("")), F.size(words))  # splitting an empty text gives one empty word
    return F.when(n >= 2, F.get(words, n - 2)), F.when(n >= 1, F.get(words, n - 1))


@F.pandas_udf(StringType())
def normal_form(words: pd.Series) -> pd.Series:
    """Words in lower case (in no particular language), then in Unicode form NFC."""
    return words.map(lambda word: unicodedata.normalize("NFC", word.lower()), na_action="ignore")
