"""Scheduled runs write every output, and the outputs equal the jobs' results."""

from __future__ import annotations

import os
import tempfile

from duck import assert_matches_sql
from tidewater.plans import gauge_sql, runs, text_sql


def test_runs_write_their_outputs(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="runs-")
    runs.run_sensor_ingest(spark, odd_dir, f"{out}/ingest")
    assert_matches_sql(spark.read.parquet(f"{out}/ingest/readings"), odd_dir,
                       gauge_sql.SENSOR_INGEST_SQL)
    assert_matches_sql(spark.read.parquet(f"{out}/ingest/quarantine"), odd_dir,
                       gauge_sql.SENSOR_QUARANTINE_SQL)

    runs.run_sensor_file_ingest(spark, odd_dir, f"{out}/files")
    assert_matches_sql(spark.read.parquet(f"{out}/files/readings"), odd_dir,
                       gauge_sql.SENSOR_FILE_INGEST_SQL)

    runs.run_threshold_router(spark, odd_dir, f"{out}/router")
    assert sorted(d for d in os.listdir(f"{out}/router/channels") if "=" in d) == [
        "channel=height", "channel=main"]
    routed = spark.read.parquet(f"{out}/router/channels").select(
        "path", "line_no", "channel", "main_text", "side_height")
    assert_matches_sql(routed, odd_dir, gauge_sql.THRESHOLD_ROUTER_SQL)

    runs.run_allowed_lateness(spark, odd_dir, f"{out}/late")
    assert_matches_sql(spark.read.parquet(f"{out}/late/firings"), odd_dir,
                       gauge_sql.ALLOWED_LATENESS_SQL)
    assert_matches_sql(spark.read.parquet(f"{out}/late/lateData"), odd_dir,
                       gauge_sql.LATE_SIDE_OUTPUT_SQL)

    runs.run_rising_alarm(spark, odd_dir, f"{out}/alarm")
    assert_matches_sql(spark.read.parquet(f"{out}/alarm/alarms"), odd_dir,
                       gauge_sql.RISING_ALARM_SQL)

    runs.run_word_count(spark, odd_dir, f"{out}/words")
    assert_matches_sql(spark.read.parquet(f"{out}/words/word_count"), odd_dir,
                       text_sql.WORD_COUNT_SQL)


def test_word_count_of_text_files(spark):
    folder = tempfile.mkdtemp(prefix="words-")
    # Made-up text lines for the test, with doubled and trailing spaces and an empty line.
    with open(os.path.join(folder, "notes.txt"), "w", encoding="utf-8") as f:
        f.write("a  b  \nb\n\nWord word\n")
    out = tempfile.mkdtemp(prefix="word-runs-")
    runs.run_word_count_files(spark, folder, out)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{out}/word_count").collect())
    assert got == [("", 2), ("Word", 1), ("a", 1), ("b", 2), ("word", 1)]
