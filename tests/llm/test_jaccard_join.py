"""The similarity join against a comparison of all pairs of small texts."""

from __future__ import annotations

import random
import re

from tidewater.llm import jaccard_join

SCHEMA = "doc_id long, text string, component_id string, set_id string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} - {()}
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def expected(texts):
    """Smallest reachable row of every row, by comparing all pairs."""
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b) and root[j] < root[i]:
                    root[i] = root[j]
                    changed = True
    return [(i, len(s), root[i]) for i, s in enumerate(sets)]


def test_matches_all_pairs(spark, monkeypatch):
    # Invented texts: families of edited copies, one of them larger than a block.
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    common = " ".join(rng.choices(words, k=12))
    texts = []
    for family in (60, 9, 4, 2, 2, 1, 1, 1):
        base = rng.choices(words, k=rng.randint(20, 90))
        for _ in range(family):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy) + (" " + common if rng.random() < 0.3 else ""))
    texts += [texts[0].upper(), texts[0].replace(" ", " \t\n "), None, "", "  ", "one", "One", "one two", "É one", "é one",
              "a b c d", "a b c d", "a b c d e", " ".join(words * 30), " ".join(words * 30) + " x", "a a a a a a a a"]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = jaccard_join.link_documents(docs).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, found.collect())) == expected(texts)


def test_empty_table(spark):
    assert jaccard_join.link_documents(spark.createDataFrame([], SCHEMA)).count() == 0
