"""Column expressions and row numbering shared by the text jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    Spark may copy an expression into every place that names it, also into the
    body of a higher-order function, where it would run once per element. A
    lambda variable is computed once.
    """
    return F.transform(F.array(value), use)[0]


def word_count(text: Column) -> Column:
    """Number of words (runs of characters other than ASCII white space); null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def hash_bucket(n: int, *keys: Column | str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(n)).cast("int")


def with_rank(
    rows: DataFrame, groups: Sequence[str], order: Sequence[str], buckets: int = 256, name: str = "rank"
) -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    A group may hold any share of the rows: it is numbered in ``buckets``
    pieces, each shifted by the rows in the pieces before it, so no task sees a
    whole group. The numbers follow ``order`` only within a piece. ``groups``
    must not be null, and ``order`` must tell rows apart for repeatable numbers.
    ``rows`` is read twice; pass a stored table.
    """
    cut = rows.withColumn("_piece", hash_bucket(buckets, *order))
    keys = [*groups, "_piece"]
    earlier = Window.partitionBy(*groups).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        cut.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    )
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        cut.withColumn("_within", within)
        .join(before, keys)
        .withColumn(name, (F.col("_before") + F.col("_within") - 1).cast("long"))
        .drop("_piece", "_within", "_before")
    )


def free_names(rows: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores added as it takes not to be a column of ``rows``."""
    taken = {c.lower() for c in rows.columns}
    longest = max(map(len, taken), default=0)
    return [next(n for k in range(longest + 2) if (n := name + "_" * k).lower() not in taken) for name in names]


def broadcast_if_small(rows: DataFrame, limit: int = 1_000_000) -> DataFrame:
    """``rows`` for a join, to be broadcast if there are at most ``limit``. They are counted; pass a cheap table."""
    return F.broadcast(rows) if rows.count() <= limit else rows
