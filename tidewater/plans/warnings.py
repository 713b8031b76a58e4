"""Warnings about gauges, and checks of the warnings that were given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import alarms, episodes
from tidewater.operators.event_time import event_ms
from tidewater.operators.ordered import OrderBuckets
from tidewater.operators.reaching import falling_buckets, first_reaching
from tidewater.plans.gauge import messages
from tidewater.session import stage, stage_blocks
from tidewater.sources import topic

#: Consumption numbers that make one batch of input, for reports per batch.
BATCH_SEQS = 1_000_000


def _staged(spark: SparkSession, base_dir: str, *extra) -> DataFrame:
    return stage_blocks(topic.readings(messages(spark, base_dir)).select("seq", "id", "ts", "height", *extra))


def high_level_alarm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gauges above 5 cm: did they stay there for five seconds of arrival time, or come back before?"""
    return episodes.high_levels(_staged(spark, base_dir, F.col("kafka_timestamp").alias("arrived_at")))


def silent_gauge_alarm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gauges that sent nothing for a minute of event time while others reported on, and their return."""
    return episodes.silences(_staged(spark, base_dir))


def reviewed(alarmed: DataFrame, readings: DataFrame, span_s: int = 5) -> DataFrame:
    """Check rising-level alarms against complete readings, late ones included.

    An alarm's span holds the gauge's readings in the ``span_s`` seconds after its anchor.
    Both sides are cut into bins of that length, so that a gauge's alarms meet only the
    readings of two bins and a busy gauge is dealt out by time.  The verdict is ``silent``
    without readings, ``rising`` if every one is higher than the one before (the anchor's
    before the first), else ``not_rising``.
    """
    anchor = readings.select(F.col("seq").alias("anchor_seq"), F.col("ts").alias("from_ts"), F.col("height").alias("from_height"))
    asked = stage(alarmed.join(anchor, "anchor_seq"))
    time_bin = lambda t: F.floor(t.cast("decimal(20,0)") / span_s)
    spans = asked.withColumn("bin", F.explode(F.array_distinct(F.array(
        time_bin(F.col("from_ts").cast("decimal(20,0)") + 1), time_bin(F.col("from_ts").cast("decimal(20,0)") + span_s)))))
    later = readings.select("id", time_bin(F.col("ts")).alias("bin"), "ts", "seq", "height")
    met = spans.join(later, ["id", "bin"]).where(
        (F.col("ts") > F.col("from_ts")) & (F.col("ts").cast("decimal(20,0)") <= F.col("from_ts").cast("decimal(20,0)") + span_s))
    order = Window.partitionBy("anchor_seq").orderBy("ts", "seq")
    rises = F.col("height") > F.coalesce(F.lag("height").over(order), F.col("from_height"))
    seen = met.select("anchor_seq", rises.alias("rises")).groupBy("anchor_seq").agg(
        F.count("*").alias("span_readings"), F.min("rises").alias("rising"))
    verdict = F.when(F.col("rising").isNull(), "silent").when(F.col("rising"), "rising").otherwise("not_rising")
    return asked.join(seen, "anchor_seq", "left").select(
        "id", "anchor_seq", "deadline_ms", F.coalesce("span_readings", F.lit(0).cast("bigint")).alias("span_readings"),
        verdict.alias("verdict"))


def alarm_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rising-level alarm with what the complete readings say: rising, not rising or silent."""
    readings = _staged(spark, base_dir)
    return reviewed(alarms.rising_alarms(readings), readings)


def alarm_firings(readings: DataFrame, buckets: OrderBuckets | None = None) -> DataFrame:
    """Rising-level alarms with ``fired_seq``, the reading that fires each.

    That reading brings the shared watermark to the deadline, and beyond where it stood
    before the anchor.  Alarms that only the end of input fires have none.
    ``buckets`` are ranges of the readings' seq.
    """
    found = alarms.rising_alarms(readings, buckets=buckets, with_watermark=True)
    times = readings.select("seq", event_ms(F.col("ts")).alias("t_ms"))
    # The watermark after a reading is the newest time minus 1 ms.
    needed = found.withColumn("needed_ms", F.greatest(F.col("deadline_ms") + 1, F.col("wm_before") + 2))
    return first_reaching(needed, "needed_ms", times, "t_ms", "seq", "reached_seq", falling_buckets(times, "t_ms")).select(
        "id", "anchor_seq", "deadline_ms", F.when(F.col("reached_seq").isNotNull(), F.greatest("reached_seq", "anchor_seq")).alias("fired_seq"))


def rising_alarm_stream_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every rising-level alarm, the reading that fires it and the batch of input it comes out with."""
    batch = lambda c: F.floor(F.col(c) / BATCH_SEQS).cast("bigint")
    return alarm_firings(_staged(spark, base_dir)).select(
        "id", "anchor_seq", "deadline_ms", batch("anchor_seq").alias("anchor_batch"), "fired_seq", batch("fired_seq").alias("emit_batch"))
