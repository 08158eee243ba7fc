"""Judge URLs by rules for hosts and paths, by a sorted sweep.

A host's labels in reverse order, each followed by a dot, make a key under
which a host and all its subdomains are neighbours: ``example.net`` becomes
``net.example.``. A rule for ``net`` then covers the interval from ``net.`` up
to ``net/``, the next possible key. Such intervals nest or are apart, never
overlap by halves, so a sweep over their ends needs only a stack of the rules
open at each point.

The rules come as an argument, so their ends fit on the driver. URLs are dealt
evenly over buckets whatever their hosts; each bucket gets a copy of the ends,
sorts both together and lets every URL take the stack of the last end before
it. No host gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trilex.llm.columns import hash_bucket

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
STACK = "array<struct<path:string,rule:string,verdict:string>>"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for URLs on ``host`` or a subdomain whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty if it is null or has no ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def host_key(host: str) -> str:
    return "".join(f"{label}." for label in reversed(host.split(".")))


def open_rules(rules: Sequence[UrlRule]) -> list[tuple[str, list[tuple[str, str, str]]]]:
    """The points where the set of rules that cover a host changes, in key order,
    each with the rules open from there on, longest first."""
    by_host: dict[str, list[UrlRule]] = {}
    for rule in rules:
        by_host.setdefault(host_key(rule.host), []).append(rule)
    ends = [(key.encode(), 1, key) for key in by_host] + [((key[:-1] + "/").encode(), 0, key) for key in by_host]
    stack: list[list[UrlRule]] = []
    states: dict[str, list[tuple[str, str, str]]] = {}
    for at, opens, key in sorted(ends):
        if opens:
            stack.append(by_host[key])
        else:
            stack.pop()
        covering = sorted((r for level in stack for r in level), key=lambda r: (-len(r.name), r.name))
        states[at.decode()] = [(r.path, r.name, r.verdict) for r in covering]
    return list(states.items())


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow", key: str = "page_id", url: str = "url"
) -> DataFrame:
    """One row (``key``, host, path, rule, verdict) for every row of ``pages``.

    The longest rule that fits wins (host and path lengths together, then by
    name); without one, ``rule`` is null and ``verdict`` is ``default``. Null and
    malformed URLs have an empty host and path, which no rule fits. Repeated
    rows are judged each; columns of ``pages`` other than the two named are left
    out.
    """
    spark = pages.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    host, path = url_parts(F.col("_url"))
    rows = pages.select(F.col(key).alias("_id"), F.col(url).alias("_url")).select(
        "_id", "_url", host.alias("host"), path.alias("path")
    )
    labels = F.array_join(F.reverse(F.split("host", r"\.", -1)), ".")
    points = rows.select(
        hash_bucket(buckets, "_id", "_url").alias("bucket"),
        F.concat(labels, F.lit(".")).alias("at"),
        F.lit(1).alias("is_page"),
        "_id", "host", "path",
        F.lit(None).cast(STACK).alias("stack"),
    )
    ends = spark.createDataFrame(open_rules(rules), f"at string, stack {STACK}").select(
        F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"), "at", F.lit(0).alias("is_page"), "stack"
    )
    sweep = Window.partitionBy("bucket").orderBy("at", "is_page").rowsBetween(Window.unboundedPreceding, 0)
    swept = points.unionByName(ends, allowMissingColumns=True).withColumn(
        "stack", F.last("stack", ignorenulls=True).over(sweep)
    )
    fits = F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"]))
    return swept.where("is_page = 1").withColumn("fit", F.get(fits, F.lit(0))).select(
        F.col("_id").alias(key), "host", "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.lit(default)).alias("verdict"),
    )
