"""Keyed windows: event-time and arrival-time, tumbling, sliding, session and count.

Time windows over complete input are plain grouped aggregates on a computed
window start, so they get map-side partial aggregation and a hot key costs no
more than any other.  Bounds are epoch milliseconds (``*_ms``) or timestamps.
Count windows and sessions depend on order within a key and use the
range-split scans of :mod:`tidewater.operators.ordered`.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.parsing import event_time
from tidewater.session import stage
from tidewater.operators.event_time import event_ms, tumbling_start_ms
from tidewater.operators.ordered import BUCKET, OrderBuckets, Running, keyed_running


def _reading_aggs():
    return [F.count(F.lit(1)).alias("reading_count"),
            F.sum(F.col("height").cast("bigint")).alias("height_sum")]


def tumbling_event(readings: DataFrame, size_ms: int = 5000) -> DataFrame:
    """Count and height sum per gauge and epoch-aligned window of ``size_ms``."""
    start = tumbling_start_ms(event_ms(F.col("ts")), size_ms)
    return (readings.groupBy("id", start.alias("window_start_ms"))
            .agg(*_reading_aggs())
            .select("id", "window_start_ms",
                    (F.col("window_start_ms") + F.lit(int(size_ms))).alias("window_end_ms"),
                    "reading_count", "height_sum"))


def sliding_starts(t_ms: Column, size_ms: int, slide_ms: int) -> Column:
    """Starts of every window ``[s, s + size)``, ``s`` a multiple of ``slide``, holding ``t_ms``."""
    last = tumbling_start_ms(t_ms, slide_ms)
    n = -(-int(size_ms) // int(slide_ms))
    candidates = F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                             lambda k: last - k.cast("bigint") * F.lit(int(slide_ms)))
    return F.filter(candidates, lambda s: t_ms < s + F.lit(int(size_ms)))


def sliding_event(readings: DataFrame, size_ms: int = 3000, slide_ms: int = 2000) -> DataFrame:
    """Count and height sum per gauge and overlapping event-time window."""
    t = event_ms(F.col("ts"))
    exploded = readings.select("id", "height",
                               F.explode(sliding_starts(t, size_ms, slide_ms))
                               .alias("window_start_ms"))
    return (exploded.groupBy("id", "window_start_ms").agg(*_reading_aggs())
            .select("id", "window_start_ms",
                    (F.col("window_start_ms") + F.lit(int(size_ms))).alias("window_end_ms"),
                    "reading_count", "height_sum"))


def hourly_peak(readings: DataFrame) -> DataFrame:
    """Largest height and reading count per gauge and hour of event time."""
    hour = event_time(F.try_subtract("ts", F.pmod(F.col("ts"), F.lit(3600).cast("bigint"))))
    return (readings.groupBy("id", hour.alias("window_start"))
            .agg(F.max("height").alias("max_height"),
                 F.count(F.lit(1)).alias("reading_count")))


def window_contents(counted: DataFrame, size_ms: int = 5000) -> DataFrame:
    """Per gauge and window: bounds, seqs ascending and heights in the same order."""
    return (counted.groupBy("id", "window_start_ms")
            .agg(F.sort_array(F.collect_list(F.struct("seq", "height"))).alias("rows"))
            .select("id", "window_start_ms",
                    (F.col("window_start_ms") + F.lit(int(size_ms))).alias("window_end_ms"),
                    F.transform("rows", lambda r: r["seq"]).alias("seqs"),
                    F.transform("rows", lambda r: r["height"]).alias("heights")))


def sessions(readings: DataFrame, gap_ms: int = 5000,
             buckets: OrderBuckets | None = None) -> DataFrame:
    """Per gauge sessions: each reading opens ``[t, t + gap)``; touching spans merge.

    A new session starts where ``ts`` exceeds the previous ``ts`` of the gauge
    by more than the gap.  One ordered scan over ranges of event time marks
    the starts (the previous reading is carried across ranges).  Within each
    (range, gauge) slice, rows are grouped into partial sessions by a running
    count of starts -- no further shuffle, the rows are already partitioned
    by range.  A slice's leading partial that continues a session begun in an
    earlier range takes that session's start from a per-(range, gauge) table
    of last starts (at most one row per range and gauge), and the partial
    sessions -- far fewer than rows -- merge per session.
    """
    r = readings.select("id", "seq", "ts", event_ms(F.col("ts")).alias("t_ms"))
    order = ["t_ms", "seq"]
    if buckets is not None:
        r = buckets.assign(r, "t_ms")
    with_prev = keyed_running(r, ["id"], order, [Running("prev_ms", "prev", "t_ms")])
    is_start = (F.col("prev_ms").isNull()
                | (F.col("t_ms") - F.col("prev_ms") > F.lit(int(gap_ms))))
    in_slice = (Window.partitionBy(BUCKET, "id").orderBy(*order)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = (with_prev.withColumn("_start_ms", F.when(is_start, F.col("t_ms")))
              .withColumn("_piece", F.count("_start_ms").over(in_slice)))
    pieces = (marked.groupBy(BUCKET, "id", "_piece")
              .agg(F.min("_start_ms").alias("_start_ms"),
                   F.max("t_ms").alias("_last_ms"),
                   F.count(F.lit(1)).alias("reading_count"),
                   F.collect_list("seq").alias("seqs")))
    pieces = stage(pieces)
    by_gauge = Window.partitionBy("id").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    open_before = (pieces.groupBy(BUCKET, "id").agg(F.max("_start_ms").alias("_slice_last"))
                   .select(BUCKET, "id", F.max("_slice_last").over(by_gauge).alias("_carried")))
    continued = (pieces.where(F.col("_piece") == 0)
                 .join(open_before, [BUCKET, "id"], "inner")
                 .withColumn("_start_ms", F.col("_carried")).drop("_carried"))
    whole = pieces.where(F.col("_piece") > 0).unionByName(continued)
    return (whole.groupBy("id", F.col("_start_ms").alias("session_start_ms"))
            .agg(F.max("_last_ms").alias("_last_ms"),
                 F.sum("reading_count").alias("reading_count"),
                 F.sort_array(F.flatten(F.collect_list("seqs"))).alias("seqs"))
            .select("id", "session_start_ms",
                    (F.col("_last_ms") + F.lit(int(gap_ms))).alias("session_end_ms"),
                    "reading_count", "seqs"))


def count_positions(rows: DataFrame, keys: Sequence[str], order: Sequence[str],
                    buckets: OrderBuckets | None = None, out: str = "n") -> DataFrame:
    """Add ``out``: the 1-based position of each row within its key, in order."""
    return keyed_running(rows, keys, order, [Running(out, "count")], buckets).drop(BUCKET)


def count_tumbling(rows: DataFrame, key: str, order: str, size: int = 3,
                   buckets: OrderBuckets | None = None) -> DataFrame:
    """Fire once per ``size`` consecutive rows of a key; an incomplete tail never fires.

    Output: key, group_no (1-based), first and last order value, row count.
    """
    pos = count_positions(rows.select(key, order), [key], [order], buckets)
    return (pos.groupBy(key, (F.floor((F.col("n") - 1) / F.lit(size)) + 1)
                        .cast("bigint").alias("group_no"))
            .agg(F.min(order).alias(f"first_{order}"), F.max(order).alias(f"last_{order}"),
                 F.count(F.lit(1)).alias(f"{key}_count"))
            .where(F.col(f"{key}_count") == F.lit(size)))


def count_sliding(rows: DataFrame, key: str, order: str, size: int = 3, slide: int = 2,
                  buckets: OrderBuckets | None = None) -> DataFrame:
    """Fire on every ``slide``-th row of a key, over that key's last ``size`` rows.

    Output: key, fire_no (1-based), the firing row's order value, and how many
    rows the firing holds (fewer than ``size`` only for early firings).
    """
    pos = count_positions(rows.select(key, order), [key], [order], buckets)
    return (pos.where(F.pmod(F.col("n"), F.lit(slide)) == 0)
            .select(key,
                    (F.col("n") / F.lit(slide)).cast("bigint").alias("fire_no"),
                    F.col(order).alias(f"last_{order}"),
                    F.least(F.col("n"), F.lit(size)).cast("bigint").alias(f"{key}_count")))
