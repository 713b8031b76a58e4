"""End-to-end gauge jobs over the raw topic table.

Each job takes a session and the folder holding the raw tables, reads
``sensor_messages``, and returns the job's result as a DataFrame.  The
operators they compose live in :mod:`tidewater.operators`.

Order-dependent jobs split the work by ranges of the consumption order, whose
split points come from the staged readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import parsing
from tidewater.operators import alarms, lateness, state, windows
from tidewater.operators.event_time import event_ms, with_periodic_watermark
from tidewater.operators.ordered import OrderBuckets, default_bucket_count
from tidewater.sources import topic
from tidewater.session import stage
from tidewater.sources.tables import read_table

TOPIC_TABLE = "sensor_messages"


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw topic records."""
    return read_table(spark, base_dir, TOPIC_TABLE)


def _staged_readings(msgs: DataFrame, *extra: str) -> DataFrame:
    """Readings written once to shared storage, for jobs that read them in several branches."""
    return stage(topic.readings(msgs).select("seq", "id", "ts", "height", *extra))


def sensor_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings of the gauge topic; see :func:`tidewater.sources.topic.readings`."""
    return topic.readings(messages(spark, base_dir)).select(*topic.READING_COLUMNS)


def sensor_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic records that do not parse, with raw value, position and reason."""
    return topic.quarantine(messages(spark, base_dir))


def sensor_reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected topic records per partition and first failing reason, to monitor producers."""
    return topic.reject_summary(messages(spark, base_dir))


def redelivery_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic records delivered more than once, with how often and where, to audit delivery."""
    return topic.redeliveries(messages(spark, base_dir))


def rising_alarm(spark: SparkSession, base_dir: str, duration_ms: int = 5000) -> DataFrame:
    """Alarms of gauges whose level keeps rising for ``duration_ms`` of event time.

    Ascending-timestamp watermark (highest event time so far minus 1 ms),
    shared by all gauges.
    """
    msgs = messages(spark, base_dir)
    return alarms.rising_alarms(_staged_readings(msgs), duration_ms=duration_ms, delay_ms=1)


def rising_alarm_punctuated(spark: SparkSession, base_dir: str,
                            duration_ms: int = 5000) -> DataFrame:
    """The rising alarm with each reading announcing its own time as the watermark."""
    msgs = messages(spark, base_dir)
    return alarms.rising_alarms(_staged_readings(msgs), duration_ms=duration_ms, delay_ms=0)


def alarm_count_per_sensor_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rising-level alarms per gauge and UTC day of the deadline, for a dashboard."""
    return alarms.alarms_per_day(rising_alarm(spark, base_dir))


def map_with_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading unchanged, plus the gauge's running height total."""
    msgs = messages(spark, base_dir)
    return state.running_total(_staged_readings(msgs))


def classified_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings classed on_time / late / dropped (5 s windows, 3 s delay, 2 s lateness)."""
    msgs = messages(spark, base_dir)
    return lateness.classify(_staged_readings(msgs))


def late_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings marked on_time / late / dropped (5 s windows, 3 s delay, 2 s lateness)."""
    return classified_readings(spark, base_dir).select(
        "seq", "id", "ts", "wm_before_ms", "window_start_ms", "late_class")


def late_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """5 s windows per gauge counting only on-time readings (3 s delay, no lateness)."""
    return lateness.window_counts_without_late(classified_readings(spark, base_dir))


def allowed_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every firing of 5 s windows per gauge with 3 s delay and 2 s allowed lateness."""
    return lateness.window_firings(classified_readings(spark, base_dir))


def late_side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings too late even for allowed lateness: the lateData side output."""
    return lateness.side_output(classified_readings(spark, base_dir))


def late_data_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """On-time, late and dropped readings per gauge and UTC day, to watch delivery delays."""
    return lateness.daily_summary(classified_readings(spark, base_dir))


def window_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """5 s windows under an ascending watermark; late readings are lost."""
    msgs = messages(spark, base_dir)
    c = lateness.classify(_staged_readings(msgs), delay_ms=1, lateness_ms=0)
    return windows.window_contents(c.where(F.col("late_class") == "on_time"))


def watermark_periodic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading with the watermark of a 200 ms periodic rule on arrival time."""
    r = _staged_readings(messages(spark, base_dir), "kafka_timestamp")
    return (with_periodic_watermark(r, clock="kafka_timestamp", period_ms=200, delay_ms=3000)
            .select("seq", "period_start", "wm_ms"))


def window_tumbling_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading count and height sum per gauge and 5 s event-time window, over complete input."""
    r = topic.readings(messages(spark, base_dir))
    return windows.tumbling_event(r, size_ms=5000)


def window_sliding_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading count and height sum per gauge in 3 s event-time windows advancing every 2 s."""
    r = topic.readings(messages(spark, base_dir))
    return windows.sliding_event(r, size_ms=3000, slide_ms=2000)


def window_session(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-gauge sessions with a 5 s gap, listing each session's seqs."""
    msgs = messages(spark, base_dir)
    readings = _staged_readings(msgs)
    # Event-time ranges from one column of the staged readings (a cheap scan).
    times = readings.select(event_ms(F.col("ts")).alias("t_ms"))
    buckets = OrderBuckets.from_data(times, "t_ms", default_bucket_count(msgs))
    return windows.sessions(readings, gap_ms=5000, buckets=buckets)


def window_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly peak level per gauge."""
    r = topic.readings(messages(spark, base_dir))
    return windows.hourly_peak(r)


def reading_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings rendered as ``WaterSensor(id,ts,height)`` text."""
    r = topic.readings(messages(spark, base_dir))
    return r.select("seq", parsing.water_sensor_text(F.col("id"), F.col("ts"),
                                                     F.col("height")).alias("text"))
