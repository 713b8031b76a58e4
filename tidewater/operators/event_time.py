"""Event time and watermarks shared by all keys.

A watermark is the highest event time seen so far minus a delay; it never goes
back and is shared by every key, because it is assigned before the stream is
keyed.  The exact, order-based form used here is

    wm_before(row) = max(event time in ms of all rows with a smaller seq) - delay

(null, standing for minus infinity, on the first row).  With a delay of 1 ms
this is an ascending-timestamp watermark; with 0 it is a watermark announced
by each row (punctuated); with a fixed delay it is a bounded-out-of-orderness
watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordered import (OrderBuckets, ensure_buckets,
                                         shared_running_max)

MAX_BEFORE = "max_before_ms"


def event_ms(ts_seconds: Column) -> Column:
    """Epoch seconds to epoch milliseconds, as bigint."""
    return F.try_multiply(ts_seconds.cast("bigint"), F.lit(1000).cast("bigint"))


def with_max_before(readings: DataFrame, buckets: OrderBuckets | None = None,
                    order: str = "seq", ts: str = "ts", out: str = MAX_BEFORE) -> DataFrame:
    """Add ``out``: the highest ``ts * 1000`` among rows with a smaller ``order``.

    The result carries the bucket column and is partitioned by it.
    """
    staged = ensure_buckets(readings.withColumn("_t_ms", event_ms(F.col(ts))),
                            order, buckets)
    return (shared_running_max(staged, [order], "_t_ms", out, prior_source=staged)
            .drop("_t_ms"))


def wm_before(max_before: Column, delay_ms: int) -> Column:
    """Watermark in force before a row: the highest earlier event time minus the delay."""
    return max_before - F.lit(int(delay_ms))


def tumbling_start_ms(t_ms: Column, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` holding ``t_ms``."""
    size, off = F.lit(int(size_ms)), F.lit(int(offset_ms))
    return t_ms - F.pmod(t_ms - off, size)


def with_periodic_watermark(readings: DataFrame, clock: str, period_ms: int = 200,
                            delay_ms: int = 3000, buckets: OrderBuckets | None = None,
                            ts: str = "ts") -> DataFrame:
    """Watermark of a periodic rule polled every ``period_ms`` of arrival time.

    Arrival time (``clock``) is cut into epoch-aligned periods.  A row in
    period P sees ``max(0, highest ts*1000 among rows of earlier periods) -
    delay``; rows of the same period do not see each other.  Adds
    ``period_start`` (timestamp) and ``wm_ms``.

    Rows are first reduced to one maximum per period (a partial aggregate),
    the prefix maximum runs as an ordered scan over that per-period table, and
    the result is joined back on the period; a period holding many rows is a
    skewed join key that adaptive execution splits.
    """
    period_us = int(period_ms) * 1000
    staged = (readings
              .withColumn("_period", F.floor(F.unix_micros(F.col(clock)) / F.lit(period_us))
                          .cast("bigint"))
              .withColumn("_t_ms", event_ms(F.col(ts))))
    per_period = staged.groupBy("_period").agg(F.max("_t_ms").alias("_period_max"))
    per_period = ensure_buckets(per_period, "_period", buckets)
    earlier = (shared_running_max(per_period, ["_period"], "_period_max", "_before")
               .select("_period", "_before"))
    zero = F.lit(0).cast("bigint")
    return (staged.join(earlier, "_period", "inner")
            .withColumn("wm_ms", F.greatest(F.coalesce(F.col("_before"), zero), zero)
                        - F.lit(int(delay_ms)))
            .withColumn("period_start",
                        F.timestamp_micros(F.col("_period") * F.lit(period_us)))
            .drop("_before", "_t_ms", "_period"))
