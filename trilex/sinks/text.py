"""Text writers for the tables the jobs exchange.

Lines are built with ``concat_ws`` and written with the plain text writer, which
neither quotes nor trims: a word that is empty, is a quote character or holds
any Unicode is written as it is. (The CSV writer would quote ``"`` and trim a
leading space.) Doubles are written in Java's shortest round-trip form, so a
score read back is bit-for-bit the score written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trilex.config import run_dir
from trilex.functions.order import RESERVED_WORD, continuation_keys, sort_by_keys, with_sort_keys
from trilex.plans.staging import stage
from trilex.sources.saved import text_lines


def gram_line(words: list[str], value: str) -> Column:
    """``w1 w2 w3 TAB value`` (or ``word TAB value``) as one string column."""
    return F.concat(
        F.concat_ws(" ", *[F.col(w) for w in words]), F.lit("\t"), F.col(value).cast("string")
    ).alias("value")


def _word_columns(df: DataFrame) -> list[str]:
    return [c for c in ("w1", "w2", "w3") if c in df.columns] or ["word"]


def write_gram_table(
    df: DataFrame, path: str, value: str | None = None, total: DataFrame | None = None
) -> None:
    """Write counts or scores as ``words TAB value`` lines, replacing ``path``.

    ``total`` (a one-row ``c0`` table) adds the reserved ``*`` row to a unigram
    table; that is refused when ``*`` is also a real word, since the two rows
    could not be told apart when read back.
    """
    words = _word_columns(df)
    value = value or next(c for c in df.columns if c not in words)
    lines = df.select(gram_line(words, value))
    if total is not None:
        if words != ["word"]:
            raise ValueError("a total row only belongs in a unigram table")
        if df.where(F.col("word") == F.lit(RESERVED_WORD)).limit(1).count() > 0:
            raise ValueError("the word '*' occurs in the table and would clash with the total row")
        total_line = total.select(
            F.concat(F.lit(RESERVED_WORD + "\t"), F.col("c0").cast("string")).alias("value")
        )
        lines = lines.unionByName(total_line)
    lines.write.mode("overwrite").text(path)


def write_ranked_model(ranked: DataFrame, path: str, single_file: bool = False, ordered: bool = True) -> None:
    """Write a ranked model as ``w1 w2 w3 TAB score`` lines in published order.

    ``ranked`` from :func:`trilex.operators.ranking.rank_continuations` is
    already globally sorted and range-partitioned (``ordered=True``); its part
    files, joined in file-name order, list every context's continuations best
    first. Otherwise the rows are sorted here. ``single_file`` writes one file,
    which serializes the write and is meant for small models.
    """
    if single_file:
        keyed, orders, names = with_sort_keys(ranked, continuation_keys())
        ranked = keyed.repartition(1).sortWithinPartitions(*orders).drop(*names)
    elif not ordered:
        ranked = sort_by_keys(ranked, continuation_keys())
    ranked.select(gram_line(["w1", "w2", "w3"], "score")).write.mode("overwrite").text(path)


def lines_with_positions(spark, path: str) -> DataFrame:
    """Lines of a text folder with their 1-based place in the part files joined
    in file-name order: (position, part_file, line).

    Files are read in splits, and a task sees the lines of a split in their
    order. So lines are numbered within their split, and shifted by the lines
    of the splits before it (one row per split, broadcast).
    """
    lines = text_lines(spark, path).select(
        F.col("_metadata.file_name").alias("part_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"),
        "line",
    )
    lines = stage(lines, f"{run_dir(spark, 'positions')}/lines")
    earlier = Window.orderBy("part_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        lines.groupBy("part_file", "_start")
        .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .select("part_file", "_start", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    )
    return lines.join(F.broadcast(splits), ["part_file", "_start"]).select(
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("position"), "part_file", "line"
    )


def read_text_lines(spark, path: str) -> DataFrame:
    """Lines of a text folder with the name of the file each came from."""
    part_file = F.element_at(F.split(F.input_file_name(), "/"), -1).alias("part_file")
    return text_lines(spark, path).select(part_file, "line")
