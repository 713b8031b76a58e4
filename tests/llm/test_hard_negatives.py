"""Hard negatives against scoring every pair."""

from __future__ import annotations

import math

import numpy as np

from tidewater.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank string, code string"


def brute_force(rows):
    """Hard negatives of rows (vec_id, vector of floats, label), all of them whole."""
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[2] for r in rows])
    whole = np.floor(np.array([r[1] for r in rows], np.float32).astype(np.float64) * 256).astype(np.int64)
    out = []
    for a in np.flatnonzero(ids % 100 == 0):
        scores = whole @ whole[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and ids[i] != ids[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            out += [(int(ids[a]), int(ids[p]), r, int(ids[i]), int(scores[p]), int(scores[i])) for r, i in enumerate(fits[:10], 1)]
    return sorted(out)


def test_matches_all_pairs(spark, monkeypatch):
    # Made-up vectors with ties, repeated vectors, a lone label and broken components.
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", 400)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 4)
    rng = np.random.default_rng(4)
    values = (rng.normal(0, 0.3, (1500, 12)) + 0.2).astype(np.float32)
    values[100:400] = values[100]
    values[700:720] = 0
    rows = [(i, v.tolist(), int(rng.integers(0, 3))) for i, v in enumerate(values)]
    rows[900] = (900, rows[900][1], 7)
    broken = [(2000, None, 1), (2100, [math.nan] * 12, 1), (2200, [None] + [0.5] * 11, 1), (2300, [math.inf] + [0.5] * 11, 1), (2400, [0.5] * 12, None)]
    found = hard_negatives.embedding_negatives(spark.createDataFrame([(*r, "s", "r", "c") for r in rows + broken], SCHEMA))
    expected = brute_force(rows)
    assert len(expected) > 300
    assert sorted(map(tuple, found.collect())) == expected


def test_scores_lie_in_their_intervals_and_most_vectors_stay_closed():
    rng = np.random.default_rng(8)
    centres = rng.normal(0, 60, (20, 64))
    vectors = np.floor(centres[rng.integers(0, 20, 4000)] + rng.normal(0, 25, (4000, 64))).astype(np.int64)
    vectors[:3] = 0
    turns = hard_negatives.rotations(64)
    coded = hard_negatives.encode(vectors, turns)
    for anchor in vectors[::200]:
        low, high = hard_negatives.intervals(*coded, anchor, turns)
        scores = vectors @ anchor
        assert (low <= scores).all() and (scores <= high).all()
        if anchor.any():
            assert (high >= hard_negatives.least_of_best(low, 10)).mean() < 0.25


def test_few_or_no_vectors(spark):
    docs = spark.createDataFrame([(0, [1.0], 1, "", "", ""), (1, [1.0, 2.0], 1, "", "", ""), (2, [0.5], 2, "", "", "")], SCHEMA)
    assert [tuple(r) for r in hard_negatives.embedding_negatives(docs).collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert hard_negatives.embedding_negatives(docs.where("false")).count() == 0
    assert hard_negatives.embedding_negatives(docs.where("vec_id > 0")).count() == 0
