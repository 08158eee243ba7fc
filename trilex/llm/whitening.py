"""Whitening of vectors with whole components, from exact sums.

The covariance needs the sum of products of every two dimensions. It is counted in
bits: components, less the smallest of their dimension, are cut into bit planes, and each
plane holds one bit of 64 rows in a word. Two planes ANDed, their ones counted and
weighted by both places give their part of a product sum. So all sums are whole numbers,
however far the data lies from zero, and the covariance is centred before anything is rounded.

A task adds up its own rows and hands on one number per pair of dimensions. Only
these sums and the eigenvectors, whose size the dimensions set, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 16
LARGEST = 1 << 50  # larger components are no longer exact after scaling
WHITENED = "id long, deviation decimal(38,0), whitened array<double>"


def bit_planes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(dimension, bit, words) of every plane that has a one; ``rows`` are not negative."""
    count, dims = rows.shape
    bits = [int(top).bit_length() for top in rows.max(axis=0)]
    planes = np.zeros((sum(bits), -(-count // 64) * 8), np.uint8)
    place = 0
    for dim, width in enumerate(bits):
        column = rows[:, dim]
        for bit in range(width):
            packed = np.packbits((column >> bit & 1).astype(bool))
            planes[place, : len(packed)] = packed
            place += 1
    return np.repeat(np.arange(dims), bits), np.array([b for n in bits for b in range(n)], np.int64), planes.view(np.uint64)


def product_sums(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sum of every dimension, and of the products of every two, as Python integers."""
    count, dims = rows.shape
    low = rows.min(axis=0)
    dim, bit, planes = bit_planes(rows - low)
    sums, products = np.zeros(dims, object), np.zeros((dims, dims), object)
    for plane in range(len(planes)):
        ones = np.bitwise_count(planes[: plane + 1] & planes[plane]).sum(axis=1, dtype=np.int64)
        for other in np.flatnonzero(ones).tolist():
            part = int(ones[other]) << int(bit[plane] + bit[other])
            products[dim[plane], dim[other]] += part
            if other != plane:
                products[dim[other], dim[plane]] += part
        sums[dim[plane]] += int(ones[plane]) << int(bit[plane])
    low = low.astype(object)
    products += np.outer(low, sums) + np.outer(sums, low) + count * np.outer(low, low)
    return sums + count * low, products


def dense(batch: pa.RecordBatch, dims: int, fill: int) -> np.ndarray:
    """The vectors of a batch as rows; those with fewer components go on with ``fill``."""
    vectors = batch.column("vector")
    lengths = np.asarray(vectors.value_lengths())
    rows = np.full((len(lengths), dims), fill, np.int64)
    rows[np.arange(dims) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows


class Whitening(NamedTuple):
    """``axes``: one column per component, by falling ``variances``; ``total``: the trace of the covariance."""

    count: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total: float
    fill: int


def fit(vectors: DataFrame, components: int = 32, fill: int = 0) -> Whitening:
    """Principal components of all vectors (id, vector array<bigint>).

    Directions in which the vectors don't vary are no components. Shorter vectors go on
    with ``fill``. Without vectors there are no components.
    """
    dims = vectors.agg(F.max(F.size("vector"))).first()[0] or 0

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, products = 0, np.zeros(dims, object), np.zeros((dims, dims), object)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                rows = dense(batch.slice(start, BLOCK_ROWS), dims, fill)
                more = product_sums(rows)
                count, sums, products = count + len(rows), sums + more[0], products + more[1]
        if count:
            first, second = np.triu_indices(dims)
            values = [count, *sums, *products[first, second]]
            yield pa.record_batch([
                pa.array(np.concatenate([[-1], np.full(dims, -1), first]), pa.int32()),
                pa.array(np.concatenate([[-1], np.arange(dims), second]), pa.int32()),
                pa.array([Decimal(int(v)) for v in values], pa.decimal128(38, 0)),
            ], names=["a", "b", "total"])

    parts = vectors.select("vector").mapInArrow(add_up, "a int, b int, total decimal(38,0)")
    totals = {(r.a, r.b): int(r.total) for r in parts.groupBy("a", "b").agg(F.sum("total").alias("total")).collect()}
    count = totals.get((-1, -1), 0)
    sums = [totals.get((-1, i), 0) for i in range(dims)]
    if not count or not dims:
        return Whitening(count, sums, np.zeros((dims, 0)), np.zeros(0), 0.0, fill)
    # whole numbers up to the one division, which rounds correctly
    covariance = np.array([
        [(count * totals[min(i, j), max(i, j)] - sums[i] * sums[j]) / count**2 for j in range(dims)] for i in range(dims)
    ])
    variances, axes = np.linalg.eigh(covariance)
    total = float(np.trace(covariance))
    kept = np.flatnonzero(variances > total * dims * np.finfo(float).eps)[::-1][:components]
    return Whitening(count, sums, axes[:, kept], variances[kept], total, fill)


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """(id, deviation, whitened) of every vector.

    ``whitened`` has one number per component. ``deviation`` is the sum over the
    dimensions of (count * x - sum)^2, exact.
    """
    count, dims = fitted.count, len(fitted.sums)
    scaled = fitted.axes / np.sqrt(fitted.variances)
    base = [s // count for s in fitted.sums] if count else []
    rest = [s - count * b for s, b in zip(fitted.sums, base)]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = dense(batch, dims, fitted.fill) - np.array(base, np.int64)
            largest = (int(np.abs(rows).max(initial=0)) + 1) * count
            kind = np.int64 if largest**2 * dims < 1 << 63 else object  # exact either way
            off = rows.astype(kind) * count - np.array(rest, kind)
            deviation = (off * off).sum(axis=1)
            whitened = (off / count).astype(float) @ scaled
            ends = np.arange(len(rows) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.record_batch([
                batch.column("id"),
                pa.array([Decimal(int(d)) for d in deviation], pa.decimal128(38, 0)),
                pa.ListArray.from_arrays(ends, whitened.ravel()),
            ], names=["id", "deviation", "whitened"])

    return vectors.select("id", "vector").mapInArrow(project, WHITENED)


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest entry, in size, of the whitened vectors' covariance minus the identity."""
    names = ["count", "sums", "products"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, products = 0, np.zeros(components), np.zeros((components, components))
        for batch in batches:
            rows = batch.column("whitened").flatten().to_numpy().reshape(-1, components)
            count, sums, products = count + len(rows), sums + rows.sum(axis=0), products + rows.T @ rows
        if count:
            values = np.concatenate([[count], sums, products.ravel()])
            yield pa.record_batch([pa.array(np.arange(len(values))), pa.array(values)], names=["place", "total"])

    if not components:
        return 0.0
    parts = whitened.select("whitened").mapInArrow(add_up, "place long, total double")
    totals = np.array([r.total for r in parts.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()])
    means = totals[1 : components + 1] / totals[0]
    covariance = totals[components + 1 :].reshape(components, components) / totals[0] - np.outer(means, means)
    return float(np.abs(covariance - np.eye(components)).max())


def whole_vectors(embeddings: DataFrame, scale: float = 64.0, offset: int = 0) -> DataFrame:
    """(id, vector) of a table (vec_id, embedding), every component c as floor(scale * c) + offset.

    Vectors that are null, or hold a null, a non-finite or a component beyond 2^50 after
    scaling, are left out.
    """
    usable = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double") * scale) < float(LARGEST))
    return embeddings.where(F.col("embedding").isNotNull() & F.forall("embedding", usable)).select(
        F.col("vec_id").cast("long").alias("id"),
        F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + F.lit(offset)).alias("vector"),
    )
