"""Stream jobs whose output depends on timing, checked by properties.

The engine's own watermark and wall-clock timers make exact output depend on
batch timing, so these compare with brute-force batch results by bounds.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.sources import topic
from tidewater.sources.tables import read_table
from tidewater.streaming import jobs


def _valid_deliveries(spark, base):
    return topic.parse_deliveries(read_table(spark, base, "sensor_messages")).where(
        F.col("reason").isNull())


def test_builtin_watermark_windows_are_closed_batch_windows(spark, small_dir):
    got = jobs.stream_window_builtin_watermark(spark, small_dir, stops=(0.5,)).collect()
    keys = [(r.id, r.window_start) for r in got]
    assert len(keys) == len(set(keys)) and keys
    full = (_valid_deliveries(spark, small_dir)
            .dropDuplicates(topic.RECORD_KEY)
            .groupBy("id", F.window(F.timestamp_seconds("ts"), "5 seconds").start.alias("ws"))
            .count().collect())
    bound = {(r.id, r.ws): r["count"] for r in full}
    for r in got:
        assert 1 <= r.reading_count <= bound[(r.id, r.window_start)]


def test_keyed_process_reports_every_reading(spark, small_dir):
    out = jobs.keyed_process(spark, small_dir)
    elements = out.where("kind = 'element'")
    deliveries = _valid_deliveries(spark, small_dir).select(
        F.col("msg_seq").alias("seq"), (F.col("ts") * 1000).alias("t"))
    assert elements.count() == deliveries.count()
    joined = elements.join(deliveries, "seq")
    assert joined.where("record_time_ms <> t").count() == 0
    assert elements.where("processing_time_ms <= 0").count() == 0


def test_processing_timers_are_set_delay_after_arrival(spark, small_dir):
    out = jobs.timer_processing_time(spark, small_dir, delay_ms=45_000)
    registered = out.where("kind = 'registered'")
    assert registered.count() > 0
    assert registered.where("timer_ms <> processing_time_ms + 45000").count() == 0
    fired = out.where("kind = 'fired'")
    assert fired.where("processing_time_ms < timer_ms").count() == 0
    # Every timer ends once: a later arrival deletes it, or it fires.
    deleted = out.where("kind = 'deleted'")
    assert fired.count() > 0 and deleted.count() > 0
    assert fired.count() + deleted.count() == registered.count()
