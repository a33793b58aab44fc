"""Exact vector search against all products."""

from __future__ import annotations

import numpy as np

from fundwatch.llm import vector_search


def test_top_products_match_all_products(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(9, 8))[rng.integers(0, 9, 900)] + rng.normal(scale=0.1, size=(900, 8))
    vectors[300:600] = vectors[300]  # many ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    data = vector_search.whole_numbers(df)
    got = vector_search.top_products(data.where("vec_id % 20 = 0"), data, 20, block_rows=128,
                                     query_rows=16).collect()
    whole = np.floor(vectors.astype("f4").astype(float) * 64)
    want = set()
    for q in range(0, 900, 20):
        scores = whole @ whole[q]
        order = [k for k in np.lexsort((np.arange(900), -scores)) if k != q][:20]
        want |= {(q, r + 1, int(k), int(scores[k])) for r, k in enumerate(order)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    data = vector_search.whole_numbers(df)
    assert [tuple(r) for r in vector_search.top_products(data.where("vec_id = 0"), data).collect()] == [
        (0, 1, 1, 64 * 128)]
    assert vector_search.top_products(data.limit(0), data.limit(0)).isEmpty()


def test_queries_are_not_sent_to_far_cells(spark):
    rng = np.random.default_rng(2)
    vectors = np.floor(np.concatenate([side + rng.normal(size=(400, 4)) for side in (30.0, -30.0)]) * 8)
    centres = vectors[[0, 400]]
    radii = np.linalg.norm(vectors.reshape(2, 400, 4) - centres[:, None], axis=2).max(1)
    products = vectors @ vectors.T
    useful = vector_search.within_reach(vectors, np.sort(products)[:, -20], centres, radii)
    assert (useful == np.repeat([[True, False], [False, True]], 400, axis=0)).all()
    data = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, vector array<double>")
    found = vector_search.top_products(data, data, 5, block_rows=100, query_rows=100).collect()
    np.fill_diagonal(products, -np.inf)
    best = np.sort(products)[:, :-6:-1]
    assert len(found) == 800 * 5 and all(best[r.query_id, r.rank - 1] == r.score for r in found)
