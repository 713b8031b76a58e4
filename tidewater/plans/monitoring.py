"""Monitoring jobs over the gauge topic: silent gauges, delivery delays, daily levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import parsing
from tidewater.operators.event_time import event_ms
from tidewater.operators.ordered import OrderBuckets, Running, default_bucket_count, keyed_running
from tidewater.plans import files
from tidewater.session import stage
from tidewater.sources import topic
from tidewater.sources.tables import read_table

# Arrival-delay classes (arrival time minus event time), by upper bound in microseconds.
DELAY_CLASSES = [("negative", 0), ("under_1s", 1_000_000), ("1s_to_10s", 10_000_000),
                 ("10s_to_10min", 600_000_000), ("10min_to_1h", 3_600_000_000)]
DELAY_OVER = "1h_or_more"


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic.readings(read_table(spark, base_dir, "sensor_messages"))


def gaps(readings: DataFrame, min_gap_ms: int = 60_000,
         buckets: OrderBuckets | None = None) -> DataFrame:
    """Stretches of event time longer than ``min_gap_ms`` with no reading from a gauge.

    Each reading is paired with the gauge's previous reading in event-time
    order (carried across ranges of event time, so a busy gauge is spread
    over many tasks).  Output: id, gap_start_ms, gap_end_ms, gap_ms.
    """
    r = readings.select("id", "seq", event_ms(F.col("ts")).alias("t_ms"))
    if buckets is not None:
        r = buckets.assign(r, "t_ms")
    paired = keyed_running(r, ["id"], ["t_ms", "seq"], [Running("prev_ms", "prev", "t_ms")])
    return (paired.where(F.col("t_ms") - F.col("prev_ms") > F.lit(int(min_gap_ms)))
            .select("id", F.col("prev_ms").alias("gap_start_ms"),
                    F.col("t_ms").alias("gap_end_ms"),
                    (F.col("t_ms") - F.col("prev_ms")).alias("gap_ms")))


def gauge_gaps(spark: SparkSession, base_dir: str, min_gap_ms: int = 60_000) -> DataFrame:
    """Silences of more than a minute per gauge, to find dead or intermittent sensors."""
    readings = stage(_readings(spark, base_dir).select("id", "seq", "ts"))
    times = readings.select(event_ms(F.col("ts")).alias("t_ms"))
    buckets = OrderBuckets.from_data(times, "t_ms", default_bucket_count(readings))
    return gaps(readings, min_gap_ms, buckets)


def delay_class(delay_us) -> F.Column:
    """Name of the delay class holding ``delay_us`` (microseconds)."""
    expr = None
    for name, bound in DELAY_CLASSES:
        expr = (F.when(delay_us < F.lit(bound), F.lit(name)) if expr is None
                else expr.when(delay_us < F.lit(bound), F.lit(name)))
    return expr.otherwise(F.lit(DELAY_OVER))


def delivery_delay_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per topic partition and arrival-delay class (first deliveries of valid records).

    Delay is the record time minus the event time, in microseconds; grouped
    counts are partial aggregates before the shuffle.
    """
    r = _readings(spark, base_dir)
    # Exact for event times far outside the calendar, too.
    delay = F.unix_micros("kafka_timestamp") - F.col("ts").cast("decimal(20,0)") * 1_000_000
    return (r.groupBy("kafka_partition", delay_class(delay).alias("delay_class"))
            .agg(F.count(F.lit(1)).alias("records")))


def gauge_daily_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per gauge and UTC day of event time: lowest, highest and summed height, and readings."""
    r = _readings(spark, base_dir)
    return (r.groupBy("id", parsing.event_day(F.col("ts")).alias("day"))
            .agg(F.min("height").alias("min_height"), F.max("height").alias("max_height"),
                 F.sum(F.col("height").cast("bigint")).alias("height_sum"),
                 F.count(F.lit(1)).alias("readings")))


def gauge_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One history of live and log-file readings, with how often each came which way.

    Each side has its own conversion to id, ts and height plus its counts; a
    partial aggregate sums them before the shuffle.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    live = _readings(spark, base_dir).select("id", "ts", "height", one.alias("topic"), none.alias("file"))
    logged = files.sensor_file_ingest(spark, base_dir).select("id", "ts", "height", none.alias("topic"), one.alias("file"))
    return live.union(logged).groupBy("id", "ts", "height").agg(
        F.sum("topic").alias("topic_count"), F.sum("file").alias("file_count"))


def watermark_delay_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far readings trail the newest event time of their topic partition, in offset order.

    Exact percentiles come from the counts of each delay in whole seconds.
    """
    part = ["topic", "kafka_partition"]
    readings = stage(_readings(spark, base_dir).select(*part, "kafka_offset", "ts"))
    newest = keyed_running(readings, part, ["kafka_offset"], [Running("newest", "max", "ts")])
    delays = newest.groupBy(*part, (F.col("newest").cast("decimal(20,0)") - F.col("ts")).alias("behind_s")).agg(F.count("*").alias("n"))
    whole = Window.partitionBy(*part)
    upto = whole.orderBy("behind_s").rowsBetween(Window.unboundedPreceding, 0)
    ranked = delays.withColumns({"upto": F.sum("n").over(upto), "total": F.sum("n").over(whole)})
    within = lambda share: F.min(F.when(F.col("upto") * 1000 >= F.col("total") * share, F.col("behind_s")))
    return ranked.groupBy(*part).agg(
        F.sum("n").alias("readings"), F.coalesce(F.sum(F.when(F.col("behind_s") > 0, F.col("n"))), F.lit(0)).alias("behind"),
        within(900).alias("p90_s"), within(990).alias("p99_s"), within(999).alias("p999_s"), F.max("behind_s").alias("max_s"))
