"""The nightly run over the gauge topic: every table it writes comes from one read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import alarms, lateness
from tidewater.plans.gauge import messages
from tidewater.plans.levels import DAY_S, period_start
from tidewater.session import stage
from tidewater.sources import topic


def outputs(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Readings, rejected records, late data, rising-level alarms and the report per gauge and day."""
    records = stage(topic.first_deliveries(messages(spark, base_dir)))
    readings = topic.readings_from_records(records)
    classified = stage(lateness.classify(readings.select("seq", "id", "ts", "height")))
    raised = stage(alarms.rising_alarms(readings))
    return {"readings": readings.select(*topic.READING_COLUMNS), "quarantine": topic.quarantine_from_records(records),
            lateness.SIDE_OUTPUT: lateness.side_output(classified), "alarms": raised,
            "day_report": summed_up(classified, raised)}


def summed_up(classified: DataFrame, raised: DataFrame, high: int = 5) -> DataFrame:
    """Per gauge and UTC day: readings, highest level, high readings, dropped readings and alarms.

    A reading belongs to the day of its own time, an alarm to that of its deadline.
    """
    flag = lambda condition: condition.cast("bigint")
    none = F.lit(0).cast("bigint")
    read = classified.select(
        "id", period_start(F.col("ts"), DAY_S).alias("day_start"), F.lit(1).cast("bigint").alias("readings"), "height",
        flag(F.col("height") > high).alias("high"), flag(F.col("late_class") == lateness.DROPPED).alias("dropped"), none.alias("alarms"))
    alarmed = raised.select(
        "id", period_start(F.floor(F.col("deadline_ms").cast("decimal(20,0)") / 1000).cast("bigint"), DAY_S).alias("day_start"),
        none.alias("readings"), F.lit(None).cast("int").alias("height"), none.alias("high"), none.alias("dropped"),
        F.lit(1).cast("bigint").alias("alarms"))
    return read.union(alarmed).groupBy("id", "day_start").agg(
        F.sum("readings").alias("readings"), F.max("height").alias("max_height"), F.sum("high").alias("high_readings"),
        F.sum("dropped").alias("dropped"), F.sum("alarms").alias("alarms"))


def gauge_day_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every gauge reported on every day, and what went wrong with it."""
    return outputs(spark, base_dir)["day_report"]
