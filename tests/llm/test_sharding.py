"""Shards hold every row once, in gapless slots, and are of nearly equal size."""

from __future__ import annotations

import random
from collections import defaultdict
from zlib import crc32

from pyspark.sql import functions as F

from tidewater.llm import sharding

SCHEMA = "doc_id long, text string, size string, key string, shard string"


def test_even_and_complete(spark):
    # Invented rows: a third of them share one text, some are long, some are null or repeated.
    rng = random.Random(6)
    rows = [(i, "same text in many rows" if i % 3 == 0 else "é" * int(rng.expovariate(0.01)), "x", None, None) for i in range(9000)]
    rows += [(i, "copied twice " * 20, None, None, None) for i in range(9000, 9006)] + [(5, None, None, None, None)] * 3
    rows += [(9006, "long " * 2000, None, None, None), (None, "", None, None, None)]
    found = sharding.deal(spark.createDataFrame(rows, SCHEMA).repartition(5), 16).collect()
    size = lambda t: len((t or "").encode()) + 1
    key = lambda r: tuple((v is None, v) for v in r)
    assert sorted((tuple(r)[:3] for r in found), key=key) == sorted(((d, size(t), crc32((t or "").encode())) for d, t, *_ in rows), key=key)
    slots, sizes, homes = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        homes[r.text_crc32].add(r.shard)
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(sizes.values()) / 16
    assert max(abs(s - mean) for s in sizes.values()) <= 0.01 * mean + 10_001
    assert len(homes[crc32(("copied twice " * 20).encode())]) == 1


def test_few_or_no_rows(spark):
    assert sharding.deal(spark.createDataFrame([], SCHEMA), 16).count() == 0
    row = sharding.deal(spark.createDataFrame([(1, "a", None, None, None)], SCHEMA), 16).collect()
    assert [(r.doc_id, r.slot) for r in row] == [(1, 0)]


def test_pairs_next_to_a_hot_text_stay_together(spark):
    # Made-up texts: one is a third of all rows, all others come twice.
    rows = spark.range(45_000).selectExpr("id as doc_id", "if(id % 3 = 0, 'the same notice everywhere', concat('text ', id div 3)) as text")
    placed = sharding.deal(rows, 16).join(rows, "doc_id")
    assert placed.count() == 45_000
    torn = placed.where("doc_id % 3 > 0").groupBy("text").agg(F.countDistinct("shard").alias("n")).where("n > 1")
    assert torn.count() == 0
    sizes = [r.bytes for r in placed.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()]
    assert len(sizes) == 16 and max(sizes) < 1.02 * min(sizes)
