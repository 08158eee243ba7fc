"""Inner-product search against scoring every pair."""

import math
import random

import pytest

from trilex.llm.topk import scaled_vectors, top_inner_products


def brute_force(vectors, queries, k):
    rows = []
    for q, a in queries.items():
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors if i != q)
        rows += [(q, r, i, int(-s)) for r, (s, i) in enumerate(scores[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("dims,spread", [(2, 50), (3, 3), (24, 20)])
def test_search_matches_brute_force(spark, dims, spread):
    rng = random.Random(dims)
    vectors = [(i, [float(rng.randint(-spread, spread)) for _ in range(dims)]) for i in range(900)]
    vectors += [(i, vectors[7][1]) for i in range(900, 1200)]  # many equal rows
    df = spark.createDataFrame(vectors, "id long, vector array<double>")
    got = top_inner_products(df, df.where("id % 20 = 0"), 20, segment_rows=300, block_queries=25)
    assert sorted(map(tuple, got.collect())) == brute_force(vectors, {i: v for i, v in vectors if i % 20 == 0}, 20)


def test_one_segment_gives_all_neighbours(spark):
    rng = random.Random(5)
    vectors = [(i, [float(rng.randint(-20, 20)) for _ in range(24)]) for i in range(120)]
    df = spark.createDataFrame(vectors, "id long, vector array<double>")
    got = top_inner_products(df, df, 20)
    assert sorted(map(tuple, got.collect())) == brute_force(vectors, dict(vectors), 20)


def test_odd_vectors(spark):
    rows = [(0, [0.5, -0.01]), (1, None), (2, [1.0, None]), (3, [math.nan, 1.0]), (4, [math.inf, 0.0]), (5, [1.0, 1.0]),
            (6, []), (None, [1.0, 1.0]), (5, [1.0, 1.0])]
    vectors = scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert sorted((r.id, r.vector) for r in vectors.where("id < 5").collect()) == [(0, [32.0, -1.0])]
    got = top_inner_products(vectors, vectors, 20).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 5, 1984), (0, 2, 5, 1984), (0, 3, 6, 0), (5, 1, 0, 1984), (5, 2, 6, 0),
                                       (6, 1, 0, 0), (6, 2, 5, 0), (6, 3, 5, 0)]
    assert top_inner_products(vectors.where("id > 90"), vectors.where("id > 90")).count() == 0
