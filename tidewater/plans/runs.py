"""Scheduled runs: each job reads its inputs once and writes every output it has.

These are the entry points a data team schedules.  Each writes Parquet under
``out_dir`` (replacing earlier output of the same run name), and where a job
has several outputs they come from one computation of the shared input:
partitioned by channel in one write, or staged once and written twice.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidewater.operators import lateness, routing
from tidewater.operators.alarms import alarms_per_day
from tidewater.operators.words import word_count
from tidewater.plans import day_report, gauge, late_windows, text, warnings
from tidewater.session import stage
from tidewater.sinks import releases
from tidewater.sinks.fanout import write_channels
from tidewater.sources import landing, topic
from tidewater.sources.tables import read_table
from tidewater.sources.text import read_lines


def run_sensor_ingest(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the readings table and the quarantine from one parse of the topic."""
    records = stage(topic.first_deliveries(gauge.messages(spark, base_dir)))
    topic.readings_from_records(records).select(*topic.READING_COLUMNS).write.mode(
        "overwrite").parquet(f"{out_dir}/readings")
    topic.quarantine_from_records(records).write.mode("overwrite").parquet(
        f"{out_dir}/quarantine")


def run_sensor_file_ingest(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write log-file readings and rejected lines from one parse of the lines."""
    parsed = stage(landing.distinct_parsed(read_table(spark, base_dir, "sensor_log_lines")))
    landing.readings_from_parsed(parsed).select(*landing.READING_COLUMNS).write.mode(
        "overwrite").parquet(f"{out_dir}/readings")
    (parsed.where(F.col("reason").isNotNull()).select(*landing.LINE_KEY, "line", "reason")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))


def run_threshold_router(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the main and height channels in one pass, one folder per channel."""
    routed = routing.threshold_router(
        landing.readings(read_table(spark, base_dir, "sensor_log_lines")))
    write_channels(routed.select("path", "line_no", "channel", "main_text", "side_height"),
                   f"{out_dir}/channels")


def run_allowed_lateness(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write window firings and the lateData side output from one classification."""
    classified = stage(gauge.classified_readings(spark, base_dir))
    lateness.window_firings(classified).write.mode("overwrite").parquet(f"{out_dir}/firings")
    lateness.side_output(classified).write.mode("overwrite").parquet(
        f"{out_dir}/{lateness.SIDE_OUTPUT}")


def run_rising_alarm(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the alarms, their daily counts per gauge, and the alarms by announced time."""
    alarms = stage(gauge.rising_alarm(spark, base_dir))
    alarms.write.mode("overwrite").parquet(f"{out_dir}/alarms")
    alarms_per_day(alarms).write.mode("overwrite").parquet(f"{out_dir}/alarms_per_day")
    gauge.rising_alarm_punctuated(spark, base_dir).write.mode("overwrite").parquet(f"{out_dir}/alarms_punctuated")


def run_warnings(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write an alarm for each gauge that stayed high, a warning for each silence and its all-clear."""
    high = warnings.high_level_alarm(spark, base_dir)
    high.where("outcome = 'fired'").write.mode("overwrite").parquet(f"{out_dir}/high_level_alarms")
    silent = stage(warnings.silent_gauge_alarm(spark, base_dir))
    silent.drop("back_seq").write.mode("overwrite").parquet(f"{out_dir}/silent_gauges")
    silent.where("back_seq is not null").select("id", "silent_seq", "back_seq").write.mode(
        "overwrite").parquet(f"{out_dir}/returned_gauges")


def run_published_windows(spark: SparkSession, base_dir: str, path: str) -> None:
    """Write the 5 s windows as the stream publishes them, one folder per day."""
    windows = late_windows.with_day(late_windows.published_windows(gauge.classified_readings(spark, base_dir)))
    windows.repartition("day").write.mode("overwrite").partitionBy("day").parquet(path)


def run_window_corrections(spark: SparkSession, base_dir: str, path: str) -> int:
    """Write complete values over published windows that late data left incomplete."""
    return late_windows.write_corrections(late_windows.window_corrections(spark, base_dir), path)


def run_gauge_day_report(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write all tables of the nightly run, which readers see together through ``releases.latest``."""
    return releases.publish(day_report.outputs(spark, base_dir), out_dir)


def run_word_count(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the word counts."""
    text.word_count(spark, base_dir).write.mode("overwrite").parquet(f"{out_dir}/word_count")


def run_search_index(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the weighted word index, ordered by word within files so that a search reads few of them."""
    index = text.search_term_weights(spark, base_dir)
    index.repartitionByRange("word").sortWithinPartitions("word").write.mode("overwrite").parquet(f"{out_dir}/search_index")


def run_word_count_files(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Count the words of plain text files (read line by line) and write the counts."""
    word_count(read_lines(spark, folder)).write.mode("overwrite").parquet(
        f"{out_dir}/word_count")
