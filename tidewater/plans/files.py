"""End-to-end jobs over gauge log files from the landing folder (``sensor_log_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import routing, tables
from tidewater.sources import landing
from tidewater.sources.tables import read_table

LINES_TABLE = "sensor_log_lines"


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.readings(read_table(spark, base_dir, LINES_TABLE))


def sensor_file_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of the log files: each line once, bad lines quarantined."""
    return _readings(spark, base_dir).select(*landing.READING_COLUMNS)


def sensor_file_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log lines that do not parse (headers, comments, empty and broken lines) with their reason."""
    return landing.quarantine(read_table(spark, base_dir, LINES_TABLE))


def threshold_router(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text channel for levels up to 5 cm, height side channel above."""
    routed = routing.threshold_router(_readings(spark, base_dir))
    return routed.select("path", "line_no", "channel", "main_text", "side_height")


def sql_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """``select *`` over the readings exposed as a relational view (id, ts, height)."""
    view = _readings(spark, base_dir).select("id", "ts", "height")
    return tables.select_all(view)


def table_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gauge id of each log-file reading, projected through a table expression."""
    return tables.table_select(_readings(spark, base_dir), "id")


def table_pick_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event time (epoch seconds) of each log-file reading, picked by name."""
    return tables.pick_fields(_readings(spark, base_dir), "ts")
