"""Range-split ordered scans equal a direct per-key scan, for any split points."""

from __future__ import annotations

import random

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.operators.ordered import (BUCKET, OrderBuckets, Running, keyed_running,
                                         shared_running_max)

KEYS = ["a", "b", "", None, "A", "a "]


def _brute(rows):
    """Per key in seq order: sum, max, min, count of non-null values, previous value."""
    out = {}
    state = {}
    for seq, key, value in sorted(rows, key=lambda r: r[0]):
        s = state.setdefault(key, {"sum": None, "max": None, "min": None, "n": 0, "prev": None,
                                   "seen": False})
        prev = s["prev"] if s["seen"] else None
        if value is not None:
            s["sum"] = value if s["sum"] is None else s["sum"] + value
            s["max"] = value if s["max"] is None else max(s["max"], value)
            s["min"] = value if s["min"] is None else min(s["min"], value)
            s["n"] += 1
        out[seq] = (s["sum"], s["max"], s["min"], s["n"], prev)
        s["prev"], s["seen"] = value, True
    return out


rows_strategy = st.lists(
    st.tuples(st.sampled_from(KEYS + ["a"] * 6),
              st.one_of(st.none(), st.integers(-5, 2_147_483_647))),
    min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, n_splits=st.integers(0, 6), seed=st.integers(0, 1000))
def test_keyed_running_matches_direct_scan(spark, rows, n_splits, seed):
    rnd = random.Random(seed)
    seqs = rnd.sample(range(0, 10_000), len(rows))
    data = [(s, k, v) for s, (k, v) in zip(seqs, rows)]
    splits = tuple(sorted(rnd.sample(range(0, 10_000), n_splits)))
    df = spark.createDataFrame(data, "seq long, key string, value int")
    got = keyed_running(df, ["key"], ["seq"],
                        [Running("s", "sum", "value"), Running("mx", "max", "value"),
                         Running("mn", "min", "value"), Running("n", "count", "value"),
                         Running("p", "prev", "value")],
                        buckets=OrderBuckets(tuple(float(x) for x in splits)))
    actual = {r.seq: (r.s, r.mx, r.mn, r.n, r.p) for r in got.collect()}
    assert actual == _brute(data)


def test_initial_state_acts_as_earlier_input(spark):
    earlier = [(1, "a", 5), (2, "b", 7)]
    later = [(3, "a", 1), (4, "a", 2), (5, "c", 9)]
    init = spark.createDataFrame([("a", 5, 5), ("b", 7, 7)], "key string, s long, p int")
    df = spark.createDataFrame(later, "seq long, key string, value int")
    got = keyed_running(df, ["key"], ["seq"],
                        [Running("s", "sum", "value"), Running("p", "prev", "value")],
                        buckets=OrderBuckets((3.5,)), initial=init)
    full = _brute(earlier + later)
    assert {r.seq: (r.s, r.p) for r in got.collect()} == {
        s: (full[s][0], full[s][4]) for s in (3, 4, 5)}


def test_shared_running_max_sees_all_keys_strictly_before(spark):
    rnd = random.Random(7)
    data = [(s, rnd.choice("xyz"), rnd.randint(0, 100)) for s in rnd.sample(range(500), 80)]
    df = spark.createDataFrame(data, "seq long, key string, t long")
    b = OrderBuckets((100.0, 200.0, 300.0)).assign(df, "seq")
    got = {r.seq: r.m for r in shared_running_max(b, ["seq"], "t", "m").collect()}
    ordered = sorted(data)
    best = None
    for seq, _, t in ordered:
        assert got[seq] == best
        best = t if best is None else max(best, t)


def test_quantile_buckets_are_balanced(spark):
    df = spark.range(0, 10_000).selectExpr("id * id as seq")
    b = OrderBuckets.from_data(df, "seq", 8)
    counts = (b.assign(df, "seq").groupBy(BUCKET).count().toPandas()["count"])
    assert len(counts) == 8
    assert counts.max() < 2 * counts.min()
    assert isinstance(counts, pd.Series)
