"""Stream forms give the batch result however the input is cut, and survive replays."""

from __future__ import annotations

import os
import tempfile

from duck import duck_result
from tidewater.plans import gauge_sql
from tidewater.streaming.jobs import resumable_alarm


def _alarms(df):
    return sorted((r.id, r.anchor_seq, r.deadline_ms) for r in df.collect())


def test_resumable_alarm_across_restarts(spark, small_dir):
    _, expected = duck_result(small_dir, gauge_sql.RISING_ALARM_SQL)
    got = resumable_alarm(spark, small_dir, stops=(0.2, 0.5))
    assert _alarms(got) == sorted(tuple(r) for r in expected)


def test_topic_ingest_stream_equals_batch(spark, small_dir):
    from duck import assert_matches_sql
    from tidewater.streaming.jobs import sensor_ingest_stream

    assert_matches_sql(sensor_ingest_stream(spark, small_dir, stops=(0.25, 0.5)), small_dir,
                       gauge_sql.SENSOR_INGEST_SQL)


def test_lateness_stream_equals_batch(spark, odd_dir):
    from duck import assert_matches_sql
    from tidewater.streaming.jobs import allowed_lateness_stream, late_side_output_stream

    assert_matches_sql(allowed_lateness_stream(spark, odd_dir, stops=(0.15, 0.5, 0.8)),
                       odd_dir, gauge_sql.ALLOWED_LATENESS_SQL)
    assert_matches_sql(late_side_output_stream(spark, odd_dir, stops=(0.4,)), odd_dir,
                       gauge_sql.LATE_SIDE_OUTPUT_SQL)


def test_engine_state_word_count_equals_batch(spark, odd_dir):
    from duck import assert_matches_sql
    from tidewater.plans import text_sql
    from tidewater.streaming.jobs import word_count_stream

    assert_matches_sql(word_count_stream(spark, odd_dir, stops=(0.2, 0.7)), odd_dir,
                       text_sql.WORD_COUNT_SQL)
