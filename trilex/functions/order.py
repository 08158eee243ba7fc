"""Word order used by every sorted output.

The project's dictionary order puts the exact word ``*`` first and compares
all other words by UTF-16 code units. Spark's default string order compares
UTF-8 bytes, which differs from UTF-16 for characters above U+FFFF against
those in U+E000..U+FFFF (an emoji sorts after a Hebrew presentation form in
UTF-8 but before it in UTF-16), so words are compared as UTF-16BE bytes,
behind one flag byte that puts ``*`` first. The key is a built-in binary
expression, compared as unsigned bytes with a sort prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESERVED_WORD = "*"


def word_sort_key(col: str | Column) -> Column:
    """One binary value whose byte order is word order: a leading 0 byte for
    the word ``*`` and 1 for every other word, then the UTF-16BE bytes."""
    c = F.col(col) if isinstance(col, str) else col
    flag = F.when(c == F.lit(RESERVED_WORD), F.lit(bytearray(b"\x00"))).otherwise(F.lit(bytearray(b"\x01")))
    return F.concat(flag, F.encode(c, "UTF-16BE"))


# A sort key is (expression, ascending). Sorting evaluates its key expressions
# on every comparison, so keys that are not plain columns are materialized
# once per row (with_sort_keys) before a large sort.
SortKey = tuple[Column, bool]


def words_keys(*cols: str) -> list[SortKey]:
    """Ascending word order over several word columns, one after another."""
    return [(word_sort_key(c), True) for c in cols]


def score_desc_keys(col: str = "score") -> list[SortKey]:
    """Score descending with NaN below every number."""
    return [(F.isnan(F.col(col)), True), (F.col(col), False)]


def continuation_keys(group_cols: tuple[str, ...] = ()) -> list[SortKey]:
    """Global model order: groups, then context words, then best first, ties by w3."""
    return [(F.col(g), True) for g in group_cols] + words_keys("w1", "w2") + score_desc_keys() + words_keys("w3")


def within_context_keys() -> list[SortKey]:
    """Order of continuations inside one context: best first, ties by w3."""
    return score_desc_keys() + words_keys("w3")


def as_orders(keys: list[SortKey]) -> list[Column]:
    """Sort expressions of keys, for small inputs and window specifications."""
    return [e.asc() if asc else e.desc() for e, asc in keys]


def with_sort_keys(df: DataFrame, keys: list[SortKey], prefix: str = "_key") -> tuple[DataFrame, list[Column], list[str]]:
    """Add each key as a column; return (frame, sort orders on those columns, column names)."""
    names = [f"{prefix}{i}" for i in range(len(keys))]
    keyed = df.select("*", *[e.alias(n) for (e, _), n in zip(keys, names)])
    orders = [F.col(n).asc() if asc else F.col(n).desc() for (_, asc), n in zip(keys, names)]
    return keyed, orders, names


def sort_by_keys(df: DataFrame, keys: list[SortKey]) -> DataFrame:
    """``df`` globally sorted by ``keys``, each key computed once per row."""
    keyed, orders, names = with_sort_keys(df, keys)
    return keyed.orderBy(*orders).drop(*names)


def words_order(*cols: str) -> list[Column]:
    """Sort expressions for ascending word order (small inputs, windows)."""
    return as_orders(words_keys(*cols))


def within_context_order() -> list[Column]:
    return as_orders(within_context_keys())
