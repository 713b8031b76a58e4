"""Jobs survive event times that no calendar holds, and staged rows go away."""

from __future__ import annotations

import gc
import os
import tempfile
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tidewater.plans import day_report, forecast, gauge, gauge_reports, late_windows, levels, monitoring, warnings
from tidewater.session import local_path, stage


JOBS = [gauge.sensor_ingest, gauge.rising_alarm, gauge.rising_alarm_punctuated, gauge.alarm_count_per_sensor_day,
        gauge.map_with_state, gauge.late_classify, gauge.late_drop, gauge.allowed_lateness, gauge.late_side_output,
        gauge.late_data_summary, gauge.window_apply, gauge.watermark_periodic, gauge.window_tumbling_event,
        gauge.window_sliding_event, gauge.window_session, gauge.window_reduce, monitoring.gauge_gaps,
        monitoring.delivery_delay_summary, monitoring.gauge_daily_levels, monitoring.watermark_delay_profile,
        levels.hourly_max_rise, levels.daily_mean_level, levels.gauge_time_grid, warnings.high_level_alarm,
        warnings.silent_gauge_alarm, warnings.alarm_review, warnings.rising_alarm_stream_latency,
        late_windows.window_corrections, late_windows.late_window_state_size, day_report.gauge_day_report,
        gauge_reports.high_water_events, gauge_reports.gauge_status_board, forecast.level_forecast]


@pytest.fixture(scope="module")
def extremes(spark):
    # Made-up readings at both ends of what a bigint holds, among usual ones.
    times = [1775001600, -2 ** 63, 1775001601, 2 ** 63 - 1, 1775001602, -2 ** 63, 1775001690, 2 ** 63 - 1]
    rows = [(i, "river-gauge", 0, i, datetime(2026, 4, 1), f"{i % 2:06},{ts},{7 + i % 3}".encode()) for i, ts in enumerate(times)]
    base = tempfile.mkdtemp(prefix="extremes-")
    spark.createDataFrame(rows, "msg_seq long, topic string, kafka_partition int, kafka_offset long, "
                                "kafka_timestamp timestamp, value binary").write.parquet(f"{base}/sensor_messages.parquet")
    return base


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_smallest_and_largest_event_times(spark, extremes, job):
    assert job(spark, extremes).collect() is not None


def test_silence_at_the_largest_event_time(spark, extremes):
    # Gauge 0 never sends the largest time, so gauge 1's first one leaves it behind for good.
    found = {tuple(r) for r in warnings.silent_gauge_alarm(spark, extremes).collect()}
    assert ("000000", 3, 1775001601, None) in found


def test_staged_rows_are_deleted_when_released(spark):
    root = local_path(spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir"))
    staged = stage(spark.range(1000).withColumn("x", F.col("id") * 2))
    kept = set(os.listdir(root))
    assert kept and staged.count() == 1000
    del staged
    for _ in range(60):
        gc.collect()
        spark._jvm.System.gc()
        time.sleep(0.5)
        if not kept <= set(os.listdir(root)):
            return
    raise AssertionError("staged rows are still there")
