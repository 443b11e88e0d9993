"""Top-k search against all inner products."""

import numpy as np
import pytest

from roadmetrics.llm import topk


@pytest.mark.parametrize("scale", [5, 10**9])
def test_results_equal_all_inner_products(spark, monkeypatch, scale):
    monkeypatch.setattr(topk, "BLOCK", 16)
    monkeypatch.setattr(topk, "CHUNK", 100)
    monkeypatch.setattr(topk, "QUERIES", 7)
    rng = np.random.default_rng(scale)
    data = rng.integers(-scale, scale + 1, (400, 6))
    data[:60] = data[0]  # ties
    ids = rng.permutation(1000)[:400]
    rows = [(int(i), v.tolist(), "x") for i, v in zip(ids, data)]
    odd = [(2000, None, "x"), (None, [1] * 6, "x"), (2001, [1, None, 1, 1, 1, 1], "x"), rows[5]]
    df = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, score string").repartition(5)
    got = {}
    for r in topk.top_k(df.where("vec_id % 5 = 0"), df, 20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    expected = {}
    for i, v in zip(ids, data):
        if i % 5 == 0:
            scores = sorted((-int(sum(int(a) * int(b) for a, b in zip(v, w))), int(j)) for j, w in zip(ids, data) if j != i)[:20]
            expected[int(i)] = [(-s, j) for s, j in scores]
    assert got == expected


def test_few_vectors_and_short_ones(spark):
    df = spark.createDataFrame([(1, [2, 3]), (2, [1]), (3, [])], "vec_id long, vector array<long>")
    got = [tuple(r) for r in topk.top_k(df, df, 20).orderBy("query_id", "rank").collect()]
    assert got == [(1, 1, 2, 2), (1, 2, 3, 0), (2, 1, 1, 2), (2, 2, 3, 0), (3, 1, 1, 0), (3, 2, 2, 0)]
    assert topk.top_k(df.limit(0), df).collect() == []
    assert topk.top_k(df, df.limit(0)).collect() == []
