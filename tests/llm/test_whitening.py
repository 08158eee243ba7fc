"""Exact sums against Python integers, and whitened vectors against numpy. All vectors are made up for the test."""

import numpy as np
import pytest

from trilex.llm import jobs, whitening

VECTORS = "vec_id long, embedding array<double>, deviation string, n int"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "own", 1) for i, v in enumerate(rows)], VECTORS).repartition(4)


@pytest.mark.parametrize("low, high, count", [(-30, 40, 1000), (10**6 - 3, 10**6 + 3, 129), (-(2**49), 2**49, 70), (5, 6, 64), (0, 2, 1)])
def test_product_sums_are_exact(low, high, count):
    rows = np.random.default_rng(1).integers(low, high, (count, 5))
    sums, products = whitening.product_sums(rows)
    whole = rows.astype(object)
    assert (sums == whole.sum(axis=0)).all() and (products == whole.T @ whole).all()


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(900, 12)) @ rng.normal(size=(12, 12)) / 4
    data[:, 3] = 0.5  # no component can come from this
    table = whitening.whole_vectors(vectors(spark, data.tolist()), offset=10**6)
    fitted = whitening.fit(table, components=8, fill=10**6)
    got = {r.id: r for r in whitening.whiten(table, fitted).collect()}
    x = np.floor(64 * data)
    covariance = np.cov(x.T, bias=True)
    variances, axes = np.linalg.eigh(covariance)
    want = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :8] / np.sqrt(variances[::-1][:8])
    have = np.array([got[i].whitened for i in range(900)])
    signs = np.sign((want * have).sum(axis=0))
    assert np.allclose(have * signs, want, atol=1e-9)
    assert np.allclose(fitted.variances / fitted.total, variances[::-1][:8] / np.trace(covariance))
    whole = x.astype(int).astype(object)
    deviation = ((900 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(got[i].deviation) for i in range(900)] == deviation.tolist()
    assert whitening.identity_error(whitening.whiten(table, fitted), 8) < 1e-10


def test_constant_dimensions_are_no_components(spark):
    table = whitening.whole_vectors(vectors(spark, [[float(i), 7.0, float(i)] for i in range(10)]))
    assert len(whitening.fit(table).variances) == 1


def test_odd_vectors(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [None, [1.0, None], [nan, 1.0], [1.0, -inf], [1e300, 1.0], [], [2.0], [2.0, 0.0], [3.0, 5.0], [3.0, 5.0]]
    vectors(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.whiten_embeddings(spark, str(tmp_path)).collect()
    # an empty vector and a short one go on with zeros; repeated vectors count twice
    assert {r.vec_id for r in got} == {5, 6, 7, 8, 9} and {r.n for r in got} == {5} and len(got) == 10
    by = {(r.vec_id, r.component): r.whitened for r in got}
    assert np.allclose([by[6, 1], by[8, 2]], [by[7, 1], by[9, 2]])
    assert all(r.identity_error < 1e-9 for r in got)


def test_no_vectors(spark, tmp_path):
    vectors(spark, []).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.whiten_embeddings(spark, str(tmp_path)).count() == 0


def test_huge_components_stay_exact(spark):
    table = whitening.whole_vectors(vectors(spark, [[2.0**43, 1.0], [-(2.0**43), 2.0], [0.5, 3.0]]))
    got = {r.id: int(r.deviation) for r in whitening.whiten(table, whitening.fit(table)).collect()}
    x = [[2**49, 64], [-(2**49), 128], [32, 192]]
    sums = [sum(c) for c in zip(*x)]
    assert got == {i: sum((3 * c - s) ** 2 for c, s in zip(row, sums)) for i, row in enumerate(x)}
