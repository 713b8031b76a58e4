"""Base scores against a direct count, and model scores that predict held-out texts better."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import isclose, log10
from zlib import crc32

import numpy as np

from tidewater.llm import language_model

SCHEMA = "doc_id long, text string, score string, key string"


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_scores(spark, monkeypatch):
    # Invented texts in which some words nearly always follow others.
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 50_000)
    monkeypatch.setattr(language_model, "PACK_TOKENS", 2_000)
    rng = random.Random(9)
    follow = {i: rng.sample(range(300), 3) for i in range(300)}
    docs = []
    for i in range(900):
        word, text = rng.randrange(300), []
        for _ in range(rng.randint(0, 120)):
            word = rng.choice(follow[word]) if rng.random() < 0.8 else int(rng.paretovariate(0.5)) % 300
            text.append(f"W{word}")
        docs.append((i, " ".join(text), "x", None))
    docs += [(5, docs[5][1], None, None), (None, "no id w1", None, None), (2000, None, None, None), (2001, " \n", None, None)]
    counts, held = Counter(), lambda d: crc32(("" if d is None else str(d)).encode()) % 10 == 0
    for d, t, *_ in docs:
        if not held(d):
            counts.update(tokens(t))
    total, types = sum(counts.values()), len(counts)
    expected = [(str(d), held(d), len(w), sum(counts[x] > 0 for x in w), total, sum(log10((counts[x] + 0.1) / (total + 0.1 * (types + 1))) for x in w))
                for d, t, *_ in docs for w in [tokens(t)]]
    found = language_model.score_documents(spark.createDataFrame(docs, SCHEMA).repartition(4)).collect()
    assert len(found) == len(expected)
    for r, e in zip(sorted(found, key=lambda r: (str(r.doc_id), r.base_score)), sorted(expected, key=lambda e: (e[0], e[5]))):
        assert (str(r.doc_id), *tuple(r)[1:5]) == e[:5]
        assert isclose(r.base_score, e[5], rel_tol=1e-9)
        assert r.score < 0
    out = [r for r in found if r.held_out]
    assert sum(r.score for r in out) > 0.85 * sum(r.base_score for r in out)


def test_interpolation_against_direct_count(spark, monkeypatch):
    # Invented texts; half of all tokens are the same two words.
    rng = random.Random(4)
    texts = [" ".join(["of the"] * rng.randint(0, 30) + [f"w{rng.randrange(40)}" for _ in range(rng.randint(0, 60))]) for _ in range(300)]
    weights = np.tile([0.5, 0.3, 0.2], (language_model.GROUPS, 1))
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 10_000)
    monkeypatch.setattr(language_model, "PACK_TOKENS", 1_000)
    monkeypatch.setattr(language_model, "learn_weights", lambda *_: weights)
    words, bigrams = Counter(), Counter()
    for i, t in enumerate(texts):
        if crc32(str(i).encode()) % 10:
            words.update(tokens(t))
            bigrams.update(zip([None, *tokens(t)], tokens(t)))
    found = language_model.score_documents(spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert len(found) == len(texts)
    for r in found:
        own = tokens(texts[r.doc_id])
        expected = sum(log10(0.5 * bigrams[b, w] / max(words[b], 1) + 0.3 * words[w] / words.total() + 0.2 / (len(words) + 1))
                       for b, w in zip([None, *own], own))
        assert isclose(r.score, expected, rel_tol=1e-9)


def test_empty_table(spark):
    assert language_model.score_documents(spark.createDataFrame([], SCHEMA)).count() == 0
