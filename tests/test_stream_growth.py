"""A stream's batch costs what its own rows cost, however much came before or lies beside them."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T

from tidewater.operators.ordered import OrderBuckets, Running, keyed_running
from tidewater.session import files_listed_by_cores
from tidewater.sources import topic
from tidewater.streaming import jobs


def _messages(spark, *seq_and_offset):
    # Readings made up for the test.
    return spark.createDataFrame([(seq, "t", 0, offset, None, bytearray(b"g,1,2")) for seq, offset in seq_and_offset],
                                 T.StructType([T.StructField(f.name, f.dataType) for f in topic.MESSAGE_SCHEMA]))


def test_last_values_of_ranges_are_found_without_sorting(spark, capsys):
    rows = spark.createDataFrame([("a", 1, 5), ("a", 2, 6), ("b", 3, 7)], "id string, seq long, height int")
    known = keyed_running(rows, ["id"], ["seq"], [Running("before", "prev", "height")], OrderBuckets((2.0,)))
    assert sorted((r.seq, r.before) for r in known.collect()) == [(1, None), (2, 5), (3, None)]
    known.explain()
    assert "SortAggregate" not in capsys.readouterr().out


def test_many_files_are_listed_by_one_task_per_core(spark, tmp_path):
    for i in range(60):
        (tmp_path / f"{i}.log").write_text("g,1,2\n")
    context = spark.sparkContext
    context.setJobGroup("listing", "")
    with files_listed_by_cores(spark):
        spark.read.text([str(p) for p in tmp_path.iterdir()])
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
    context.setLocalProperty("spark.jobGroup.id", None)
    assert stages and all(s.numTasks <= context.defaultParallelism for s in stages)


class _Engine:
    """Stands in for the engine's state, timers and clock."""

    def __init__(self):
        self.state, self.timers, self.now, self.calls = None, set(), 0, 0

    def getValueState(self, name, schema):
        return self

    def exists(self):
        return self.state is not None

    def get(self):
        return self.state

    def update(self, value):
        self.state = value

    def clear(self):
        self.state = None

    def registerTimer(self, due):
        self.calls += 1
        self.timers.add(due)

    def deleteTimer(self, due):
        self.timers.remove(due)

    def getCurrentProcessingTimeInMs(self):
        return self.now

    def getExpiryTimeInMs(self):
        return min(self.timers)


def test_gauges_that_are_due_together_share_a_timer():
    engine, handler = _Engine(), jobs._debounce_class(10)()
    handler.init(engine)
    arrive = lambda *gauges: pd.concat(handler.handleInputRows((0,), iter([pd.DataFrame({"id": gauges})]), engine))
    kinds = lambda rows: sorted(zip(rows["id"], rows["kind"], rows["timer_ms"]))
    assert kinds(arrive("a", "b", "c", "a")) == [("a", "registered", 10), ("b", "registered", 10), ("c", "registered", 10)]
    engine.now = 5
    assert kinds(arrive("a")) == [("a", "deleted", 10), ("a", "registered", 15)]
    assert engine.timers == {10, 15} and engine.calls == 2
    engine.now = 12
    assert kinds(pd.concat(handler.handleExpiredTimer((0,), engine, engine))) == [("b", "fired", 10), ("c", "fired", 10)]
    engine.now = 13
    assert kinds(arrive("a")) == [("a", "deleted", 15), ("a", "registered", 23)]
