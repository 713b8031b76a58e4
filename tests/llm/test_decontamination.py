"""Containment search against a comparison of every item with every document."""

from __future__ import annotations

import random

import pyarrow as pa

from tests.llm.test_jaccard_join import shingles
from tidewater.llm import decontamination
from tidewater.llm.shingles import text_words

DOCS = "doc_id long, text string, item_id string"
ITEMS = "item_id long, text string, doc_id string"


def held(item, text):
    """Distinct shingles of an item, and how many of them a text holds."""
    own = shingles(item)
    size = len(next(iter(own), ()))
    words = (text or "").lower().split()
    grams = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if size else set()
    return len(own), len(own & grams)


def test_matches_all_pairs(spark, monkeypatch):
    # Invented items and documents; some documents quote an item whole, in part or edited.
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", 7)
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 600)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 5, 8, 20, 60]))), "x") for i in range(24)]
    items += [(3, items[3][1], None), (100, None, None), (101, " ", None), (None, "only w1 here", None)]
    docs = []
    for i in range(80):
        text = rng.choices(words, k=rng.choice([0, 4, 40, 900]))
        quote = (rng.choice(items)[1] or "").split()
        if quote and rng.random() < 0.6:
            quote[rng.randrange(len(quote))] = rng.choice(words)
        docs.append((i, " ".join(text[:20] + quote + text[20:]).upper(), "y"))
    docs += [(5, docs[5][1], None), (200, None, None), (201, "see only W1 here", None)]
    expected = [(d, i, n, k) for d, text, _ in docs for i, item, _ in items
                for n, k in [held(item, text)] if n and 4 * k >= 3 * n]
    frames = spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS)
    found = [tuple(r) for r in decontamination.find_items(*frames).collect()]
    key = lambda r: tuple((v is None, v) for v in r)
    assert sorted(found, key=key) == sorted(expected, key=key)
    dirty = {(d, t) for d, t, _ in docs if any(n and 4 * k >= 3 * n for _, item, _ in items for n, k in [held(item, t)])}
    kept = [tuple(r) for r in decontamination.drop_contaminated(*frames).collect()]
    assert sorted(kept, key=str) == sorted([d for d in docs if d[:2] not in dirty], key=str)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    one = spark.createDataFrame([(1, "a b c d e f", None)], DOCS)
    assert decontamination.find_items(docs, items).count() == 0
    assert decontamination.drop_contaminated(one, items).count() == 1


def test_a_size_class_has_an_index_of_its_own():
    # Invented items of 4, 12, 13 and 200 shingles, and a very long text that quotes two of them.
    texts = [" ".join(f"{name}{i}" for i in range(n + 4)) for name, n in (("a", 4), ("b", 12), ("c", 13), ("d", 200))]
    index = decontamination.ItemIndex([0, 1, 2, 3], pa.array(texts))
    assert [sorted(set(owners)) for _, owners in index.classes[5]] == [[0], [1, 2], [3]]
    quoting = " ".join(["filler"] * 300_000 + texts[2].split()[:14] + ["filler"] + texts[3].split())
    assert index.find(next(text_words(pa.array([quoting])))) == [(2, 13, 10), (3, 200, 200)]
