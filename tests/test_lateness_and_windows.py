"""Late data classes and firings, and window boundaries, on worked cases."""

from __future__ import annotations

from tidewater.operators import windows
from tidewater.operators.ordered import OrderBuckets


def _readings(spark, ts_list, gid="s", heights=None):
    heights = heights or [1] * len(ts_list)
    data = [(i, gid, ts, h) for i, (ts, h) in enumerate(zip(ts_list, heights))]
    return spark.createDataFrame(data, "seq long, id string, ts long, height int")


def test_tumbling_event_windows(spark):
    r = _readings(spark, [1549044122, 1549044123, 1549044124, 1549044125])
    got = sorted((w.window_start_ms // 1000, w.reading_count)
                 for w in windows.tumbling_event(r, 5000).collect())
    assert got == [(1549044120, 3), (1549044125, 1)]


def test_sliding_windows_hold_a_row_once_or_twice(spark):
    r = _readings(spark, [0, 1, 2, 3, 4])
    got = sorted((w.window_start_ms // 1000, w.reading_count)
                 for w in windows.sliding_event(r, 3000, 2000).collect())
    assert got == [(-2, 1), (0, 3), (2, 3), (4, 1)]


def test_sessions_merge_touching_spans(spark):
    r = _readings(spark, [24, 25, 26, 29, 35])
    got = sorted((s.session_start_ms // 1000, s.session_end_ms // 1000, s.reading_count)
                 for s in windows.sessions(r, 5000, OrderBuckets((26000.0,))).collect())
    assert got == [(24, 34, 4), (35, 40, 1)]
    r2 = _readings(spark, [35, 40])
    got2 = [(s.session_start_ms // 1000, s.session_end_ms // 1000)
            for s in windows.sessions(r2, 5000).collect()]
    assert got2 == [(35, 45)]


def test_count_windows(spark):
    rows = spark.createDataFrame([(i, "k") for i in range(1, 8)], "v long, line string")
    tumbling = sorted((g.first_v, g.last_v) for g in
                      windows.count_tumbling(rows, "line", "v", 3,
                                             OrderBuckets((2.5, 5.5))).collect())
    assert tumbling == [(1, 3), (4, 6)]
    sliding = sorted((f.fire_no, f.last_v, f.line_count) for f in
                     windows.count_sliding(rows, "line", "v", 3, 2,
                                           OrderBuckets((3.5,))).collect())
    assert sliding == [(1, 2, 2), (2, 4, 3), (3, 6, 3)]
