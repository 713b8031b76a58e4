"""Reports on gauges and their topic: high-water events, a status board and lost records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import episodes
from tidewater.operators.ordered import BUCKET, OrderBuckets, Running, default_bucket_count, keyed_running
from tidewater.plans.gauge import messages
from tidewater.plans.warnings import alarm_firings
from tidewater.session import stage_blocks
from tidewater.sources import topic
from tidewater.sources.tables import read_table


def high_water(readings: DataFrame, above: int = 5) -> DataFrame:
    """Longest runs of a gauge's readings above a level, in order of event time.

    Readings with equal times stand in order of ``seq``.  Returns id, start_seq, start_ts,
    end_seq, end_ts, peak_height, peak_ts (the first reading at the peak) and reading_count.
    """
    order = ["ts", "seq"]
    buckets = OrderBuckets.from_data(readings, "ts", default_bucket_count(readings))
    known = keyed_running(readings.select("id", "ts", "seq", "height"), ["id"], order, [Running("before", "prev", "height")], buckets)
    starts = (F.col("height") > above) & ~F.coalesce(F.col("before") > above, F.lit(False))
    in_slice = Window.partitionBy(BUCKET, "id").orderBy(*order)
    place, peak = F.struct(*order), F.struct((-F.col("height")).alias("falling"), *order)
    # Events are counted within a range of time. What stands before its first start belongs to an earlier range.
    parts = stage_blocks(known.withColumn("part", F.sum(starts.cast("int")).over(in_slice)).where(F.col("height") > above)
                         .groupBy(BUCKET, "id", "part").agg(F.min(place).alias("first"), F.max(place).alias("last"),
                                                            F.min(peak).alias("peak"), F.count("*").alias("reading_count")))
    # Only the last event of a range can go on in a later one, so few parts are put together.
    edge = parts.groupBy(BUCKET, "id").agg(F.max("part").alias("last_part"))
    placed = parts.join(edge, [BUCKET, "id"])
    inner = (F.col("part") > 0) & (F.col("part") < F.col("last_part"))
    number = F.sum((F.col("part") > 0).cast("int")).over(Window.partitionBy("id").orderBy(BUCKET, "part"))
    joined = placed.where(~inner).withColumn("event", number).groupBy("id", "event").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.min("peak").alias("peak"), F.sum("reading_count").alias("reading_count"))
    return placed.where(inner).select("id", "first", "last", "peak", "reading_count").unionByName(joined.drop("event")).select(
        "id", F.col("first.seq").alias("start_seq"), F.col("first.ts").alias("start_ts"), F.col("last.seq").alias("end_seq"),
        F.col("last.ts").alias("end_ts"), (-F.col("peak.falling")).alias("peak_height"), F.col("peak.ts").alias("peak_ts"), "reading_count")


def high_water_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every high-water event of every gauge, for flood statistics; late readings stand where they belong."""
    readings = stage_blocks(topic.readings(messages(spark, base_dir)).select("seq", "id", "ts", "height"))
    return high_water(readings).drop("end_seq")


def gauge_status_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per gauge for the people on duty: its level, since when it is high, silence and last alarm.

    The latest reading is the newest in event time.  Alarms that only the end of input would
    fire do not show.
    """
    records = messages(spark, base_dir)
    readings = stage_blocks(topic.readings(records).select("seq", "id", "ts", "height"))
    buckets = OrderBuckets.from_data(records, "msg_seq", default_bucket_count(records))
    latest = readings.groupBy("id").agg(F.max(F.struct("ts", "seq", "height")).alias("r")).select(
        "id", F.col("r.ts").alias("last_ts"), F.col("r.seq").alias("end_seq"), F.col("r.height").alias("height"))
    high = high_water(readings).select("end_seq", F.col("start_ts").alias("high_since"))
    silent = episodes.silences(readings, buckets=buckets).where("back_seq is null").select("id", F.lit(True).alias("silent")).distinct()
    alarmed = alarm_firings(readings, buckets).where("fired_seq is not null").groupBy("id").agg(F.max("deadline_ms").alias("last_alarm_ms"))
    return latest.join(high, "end_seq", "left").join(silent, "id", "left").join(alarmed, "id", "left").select(
        "id", "last_ts", "height", "high_since", F.coalesce("silent", F.lit(False)).alias("silent"), "last_alarm_ms")


def topic_loss_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offsets that no record has, per topic partition, to see whether records were lost before they were read.

    Each offset is compared with the one before it, so a partition is checked by many tasks;
    repeated deliveries have the same offset and count once.
    """
    part = ["topic", "kafka_partition"]
    offsets = read_table(spark, base_dir, "sensor_messages").select(*part, "kafka_offset")
    known = keyed_running(offsets, part, ["kafka_offset"], [Running("before", "prev", "kafka_offset")])
    step = F.col("kafka_offset").cast("decimal(20,0)") - F.col("before")
    steps = known.select(*part, "kafka_offset", F.coalesce(step, F.lit(1)).cast("decimal(20,0)").alias("step"))
    return steps.groupBy(*part).agg(
        F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"),
        F.count(F.when(F.col("step") > 0, 1)).alias("records"),
        F.coalesce(F.sum(F.when(F.col("step") > 1, F.col("step") - 1)), F.lit(0)).cast("decimal(20,0)").alias("missing"),
        F.count(F.when(F.col("step") > 1, 1)).alias("gaps"))
