"""Warnings and late windows against plain SQL, and on small cases with known answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from duck import assert_matches_sql, duck_result
from tidewater.operators import episodes
from tidewater.operators.reaching import first_reaching
from tidewater.plans import day_report, gauge, gauge_reports, gauge_sql, late_windows, runs, text, text_sql, warnings, warnings_sql
from tidewater.sinks import releases
from tidewater.streaming import jobs

CASES = [
    (warnings.high_level_alarm, warnings_sql.HIGH_LEVEL_ALARM_SQL),
    (warnings.silent_gauge_alarm, warnings_sql.SILENT_GAUGE_ALARM_SQL),
    (warnings.alarm_review, warnings_sql.ALARM_REVIEW_SQL),
    (warnings.rising_alarm_stream_latency, warnings_sql.RISING_ALARM_STREAM_LATENCY_SQL),
    (late_windows.window_corrections, warnings_sql.WINDOW_CORRECTIONS_SQL),
    (late_windows.late_window_state_size, warnings_sql.LATE_WINDOW_STATE_SIZE_SQL),
    (gauge_reports.high_water_events, warnings_sql.HIGH_WATER_EVENTS_SQL),
    (gauge_reports.gauge_status_board, warnings_sql.GAUGE_STATUS_BOARD_SQL),
    (gauge_reports.topic_loss_report, warnings_sql.TOPIC_LOSS_REPORT_SQL),
    (day_report.gauge_day_report, warnings_sql.GAUGE_DAY_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, folder, job, sql):
    base = f"{data_dir}/{folder}"
    assert_matches_sql(job(spark, base), base, sql)


def test_many_small_batches_of_held_windows(spark, odd_dir):
    held = late_windows.held_windows(gauge.classified_readings(spark, odd_dir), batch_seqs=3000)
    assert_matches_sql(held, odd_dir, warnings_sql.late_window_state_size_sql(3000))


def test_all_verdicts_and_outcomes_occur(spark, small_dir):
    assert {r[0] for r in warnings.alarm_review(spark, small_dir).select("verdict").distinct().collect()} == {
        "silent", "rising", "not_rising"}
    assert {r[0] for r in warnings.high_level_alarm(spark, small_dir).select("outcome").distinct().collect()} == {
        "fired", "deleted"}


def test_first_reaching(spark):
    top = 2 ** 63 - 1
    rows = spark.createDataFrame([(1, 5), (2, 3), (3, 9), (4, 9), (5, -top - 1), (6, None)], "seq long, v long")
    asked = spark.createDataFrame([(1, 4), (2, 6), (3, 9), (4, 10), (5, None), (6, -top - 1), (7, top)], "q long, level long")
    got = first_reaching(asked, "level", rows, "v", "seq", "first")
    assert sorted(map(tuple, got.select("q", "first").collect())) == [(1, 1), (2, 3), (3, 3), (4, None), (5, None), (6, 1), (7, None)]


def test_silences_begin_and_end(spark):
    # Made-up readings: b falls silent twice, c is late from its first reading on.
    rows = [(1, "a", 0), (2, "b", 0), (3, "a", 60), (4, "a", 61), (5, "b", 1), (6, "a", 100), (7, "b", 100),
            (8, "c", 10), (9, "c", 20), (10, "a", 500), (11, "b", 430), (12, "b", 440)]
    found = episodes.silences(spark.createDataFrame(rows, "seq long, id string, ts long"))
    assert sorted(map(tuple, found.collect())) == [("b", 4, 0, 5), ("b", 6, 1, 7), ("b", 10, 100, 12), ("c", 8, 10, None)]


def test_corrections_complete_the_published_windows(spark, odd_dir, tmp_path):
    path = str(tmp_path / "windows")
    files = lambda: {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if "part-" in f}
    runs.run_published_windows(spark, odd_dir, path)
    before = files()
    assert runs.run_window_corrections(spark, odd_dir, path) > 0
    complete = gauge_sql.WINDOW_TUMBLING_EVENT_SQL
    published = lambda: spark.read.parquet(path).select(
        "id", "window_start_ms", (F.col("window_start_ms") + 5000).alias("window_end_ms"), "reading_count", "height_sum")
    assert_matches_sql(published(), odd_dir, complete)
    after = files()
    assert after != before
    assert runs.run_window_corrections(spark, odd_dir, path) == 0 and files() == after


def test_a_run_that_stops_halfway_leaves_the_last_outputs(spark, small_dir, tmp_path):
    out = str(tmp_path / "report")
    with pytest.raises(Exception):
        releases.latest(spark, out, "alarms")
    runs.run_gauge_day_report(spark, small_dir, out)
    tables = day_report.outputs(spark, small_dir)
    broken = {"alarms": tables["alarms"].limit(1), "day_report": tables["day_report"].select(F.raise_error(F.lit("made-up failure")))}
    with pytest.raises(Exception, match="made-up failure"):
        releases.publish(broken, out)
    assert_matches_sql(releases.latest(spark, out, "alarms"), small_dir, gauge_sql.RISING_ALARM_SQL)
    assert_matches_sql(releases.latest(spark, out, "quarantine"), small_dir, gauge_sql.SENSOR_QUARANTINE_SQL)
    assert_matches_sql(releases.latest(spark, out, "lateData"), small_dir, gauge_sql.LATE_SIDE_OUTPUT_SQL)
    assert_matches_sql(releases.latest(spark, out, "day_report"), small_dir, warnings_sql.GAUGE_DAY_REPORT_SQL)


def test_event_time_timers_fire_unless_a_newer_reading_deletes_them(spark, small_dir):
    found = jobs.silent_gauge_stream(spark, small_dir, rows_per_batch=1000).collect()
    assert found and len({(r.id, r.last_ms) for r in found}) == len(found)
    times = {}
    for r in gauge.sensor_ingest(spark, small_dir).select("id", "ts").collect():
        times.setdefault(r.id, set()).add(r.ts * 1000)
    assert all(r.last_ms in times[r.id] and r.watermark_ms >= r.due_ms == r.last_ms + 60_000 for r in found)
    # Most readings were followed by a newer one in time, which deleted their timers.
    assert len(found) < sum(map(len, times.values())) / 2


def test_offsets_that_no_record_has(spark, tmp_path):
    # Made-up deliveries: one record came twice, and offsets 3, 4 and 7 are missing.
    rows = [("t", 0, o) for o in (1, 2, 2, 5, 6, 8)] + [("t", 1, -2 ** 63), ("t", 1, 2 ** 63 - 1), ("u", 0, 9)]
    spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long").write.parquet(f"{tmp_path}/sensor_messages.parquet")
    found = gauge_reports.topic_loss_report(spark, str(tmp_path)).collect()
    assert sorted(tuple(map(str, r)) for r in found) == sorted(tuple(map(str, r)) for r in [
        ("t", 0, 1, 8, 5, 3, 2), ("t", 1, -2 ** 63, 2 ** 63 - 1, 2, 2 ** 64 - 2, 1), ("u", 0, 9, 9, 1, 0, 0)])


def test_search_term_weights(spark, odd_dir):
    _, expected = duck_result(odd_dir, text_sql.SEARCH_TERM_WEIGHTS_SQL)
    found = {(r.source, r.word): (r.occurrences, r.weight) for r in text.search_term_weights(spark, odd_dir).collect()}
    assert len(found) == len(expected)
    for source, word, occurrences, weight in expected:
        assert found[source, word] == (occurrences, pytest.approx(weight, abs=1e-9))
