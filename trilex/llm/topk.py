"""Exact search for the largest inner products by the threshold algorithm.

Vectors are dealt into segments. Each segment sorts its rows once per dimension.
A query reads all those lists at the same pace, each from the end its component
favours, and scores every row it meets. What the next entries of all lists could
add up to is a bound for every row not met yet; once it is below the query's
k-th score, the segment is done. With many dimensions of equal weight the lists
soon show most rows before that happens; from half of the rows on, scoring the
rest in one pass costs less than reading on, and loses nothing.

Queries meet each segment in blocks, so a task holds one segment and one block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trilex.llm.columns import hash_bucket

SEGMENT_ROWS = 8192
BLOCK_QUERIES = 2048
FIRST_DEPTH = 8
FOUND = "query_id long, vec_id long, score long"


class SortedLists:
    """Rows of one segment, in order of their ids, with a sorted list per dimension."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.order = np.argsort(rows, axis=0, kind="stable")
        self.sorted = np.take_along_axis(rows, self.order, axis=0)

    def bounds(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """The most that a row not among the first ``depth`` entries of any list can score."""
        high, low = self.sorted[-depth - 1], self.sorted[depth]
        return np.maximum(queries, 0) @ high + np.minimum(queries, 0) @ low

    def met(self, query: np.ndarray, depth: int) -> np.ndarray:
        """Rows among the first ``depth`` entries of the lists, from the end that ``query`` favours."""
        seen = np.zeros(len(self.ids), bool)
        seen[self.order[-depth:, query > 0]] = True
        seen[self.order[:depth, query < 0]] = True
        return np.flatnonzero(seen)

    def _best(self, scores: np.ndarray, places: np.ndarray, k: int) -> np.ndarray:
        """Positions of the k best scores in each row; equal scores go by place, that is by id."""
        rank = scores.astype(np.int64) * len(self.ids) - places
        rank[scores == -np.inf] = -np.iinfo(np.int64).max  # the smallest number has no negative
        return np.argpartition(-rank, k - 1, axis=-1)[..., :k] if scores.shape[-1] > k else np.argsort(-rank, axis=-1)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query number, id, score) of every query's k best rows other than its own."""
        total, dims = self.rows.shape
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        open_queries = np.arange(len(queries))
        depth = FIRST_DEPTH
        while len(open_queries) and depth * dims <= total // 2:
            bounds = self.bounds(queries[open_queries], depth)
            left = []
            for q, bound in zip(open_queries.tolist(), bounds.tolist()):
                rows = self.met(queries[q], depth)
                rows = rows[self.ids[rows] != query_ids[q]]
                scores = self.rows[rows] @ queries[q]
                if np.count_nonzero(scores > bound) < k:
                    left.append(q)
                    continue
                best = self._best(scores, rows, k)
                found.append((np.full(len(best), q), self.ids[rows[best]], scores[best]))
            open_queries, depth = np.array(left, np.int64), depth * 8
        places = np.arange(total)
        for start in range(0, len(open_queries), 256):
            some = open_queries[start : start + 256]
            scores = queries[some] @ self.rows.T
            scores[self.ids == query_ids[some][:, None]] = -np.inf
            best = self._best(scores, places, k)
            kept = np.take_along_axis(scores, best, axis=1)
            real = kept > -np.inf
            found.append((np.repeat(some, real.sum(axis=1)), self.ids[best[real]], kept[real]))
        return tuple(np.concatenate(c) if found else np.empty(0, np.int64) for c in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def _matrix(table: pa.Table, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors; shorter vectors count as ending in zeros."""
    ids = table.column("id").to_numpy()
    vectors = table.column("vector").combine_chunks()
    lengths = np.asarray(vectors.value_lengths())
    rows = np.zeros((len(ids), dims))
    rows[np.arange(dims) < lengths[:, None]] = vectors.flatten().to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], rows[order]


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 20,
    segment_rows: int = SEGMENT_ROWS, block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Each query's ``k`` highest inner products: query_id, rank (from 1), vec_id, score.

    Both tables have (id long, vector array<double>) with whole components; sums
    are exact up to 2^53 (products of rank and segment size up to 2^63). Rows with
    the query's id are the query itself and no candidates. Equal scores go to the
    smaller id. Rows without an id take no part; a repeated query is answered once.
    """
    queries = queries.where("id is not null").dropDuplicates(["id"])
    vectors = vectors.where("id is not null")
    segments = max(1, -(-vectors.count() // segment_rows))
    blocks = max(1, -(-queries.count() // block_queries))

    def search(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names=["query_id", "vec_id", "score"])
        widths = [np.asarray(t.column("vector").combine_chunks().value_lengths()).max() for t in (left, right)]
        ids, rows = _matrix(left, max(widths))
        query_ids, wanted = _matrix(right, max(widths))
        which, found, scores = SortedLists(ids, rows).search(query_ids, wanted, k)
        return pa.table([query_ids[which], found, scores.astype(np.int64)], names=["query_id", "vec_id", "score"])

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.select("id", "vector", hash_bucket(segments, "id").alias("segment"), every(blocks).alias("block"))
    right = queries.select("id", "vector", hash_bucket(blocks, "id", F.lit(1)).alias("block"), every(segments).alias("segment"))
    found = left.groupBy("segment", "block").cogroup(right.groupBy("segment", "block")).applyInArrow(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def scaled_vectors(embeddings: DataFrame, scale: float = 64.0) -> DataFrame:
    """(id, vector) with every component x as floor(scale * x); vectors that are null
    or hold a null or non-finite component are left out."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return embeddings.where(F.col("embedding").isNotNull() & F.forall("embedding", finite)).select(
        F.col("vec_id").cast("long").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
    )
