"""Top-k search against scoring every pair."""

from __future__ import annotations

import math

import numpy as np

from tidewater.llm import top_k

SCHEMA = "vec_id long, embedding array<float>, score string, rank string"


def test_matches_all_pairs(spark, monkeypatch):
    # Made-up vectors with ties, repeated vectors and broken components.
    monkeypatch.setattr(top_k, "BLOCK_VECTORS", 400)
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", 9)
    rng = np.random.default_rng(2)
    values = rng.normal(0, 0.12, (1500, 12)).astype(np.float32)
    values[100:400] = values[100]
    values[:, 3] = 0.25
    values[700:720] = 0
    rows = [(i, v.tolist(), None, "x") for i, v in enumerate(values)]
    rows += [(2000, None, None, None), (2100, [math.nan] * 12, None, None), (2200, [None] + [0.5] * 11, None, None), (2300, [math.inf] + [0.5] * 11, None, None)]
    whole = np.floor(values.astype(np.float64) * 1024).astype(np.int64)
    expected = []
    for q in range(0, 1500, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:10]
        expected += [(q, r + 1, int(i), int(scores[i])) for r, i in enumerate(order)]
    vectors = top_k.whole_numbers(spark.createDataFrame(rows, SCHEMA))
    found = top_k.top_k(vectors, vectors.where("vec_id % 50 = 0"), 10)
    assert sorted(map(tuple, found.collect())) == expected


def test_few_or_no_vectors(spark):
    vectors = top_k.whole_numbers(spark.createDataFrame([(0, [1.0, -1.0], None, None), (1, [2.0, 0.5], None, None)], SCHEMA))
    assert [tuple(r) for r in top_k.top_k(vectors, vectors.where("vec_id = 0"), 10).collect()] == [(0, 1, 1, 1024 * 1536)]
    assert top_k.top_k(vectors.where("false"), vectors, 10).count() == 0
