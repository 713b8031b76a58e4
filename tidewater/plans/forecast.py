"""Forecast of gauge levels one hour ahead, learned from each gauge's own past changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.ordered import BUCKET, Running, keyed_running
from tidewater.plans.gauge import sensor_ingest
from tidewater.session import stage

#: Forecasts are made every ten minutes, an hour ahead.
STEP_S, AHEAD_S = 600, 3600
STEPS = AHEAD_S // STEP_S
#: A larger change within an hour (in cm) is taken for a false reading: it is neither continued nor learned from.
LARGEST_CHANGE = 100
#: Share of the last hour's change that a gauge without a past is expected to repeat, and how many
#: observed hours this expectation weighs.
FIRST_SHARE, FIRST_HOURS = 0.5, 20


def hourly_levels(readings: DataFrame) -> DataFrame:
    """Latest level within the hour before every full ten minutes, and within each of the two hours before that.

    Returns id, made_at, last_height, hour_ago and two_hours_ago.  The latest reading of every ten
    minutes counts until the next one, for an hour at most, so no time comes up twice; the levels
    of earlier hours are those of earlier rows.
    """
    past = F.pmod("ts", F.lit(STEP_S).cast("bigint"))
    slot = F.when(past == 0, F.col("ts")).otherwise(F.try_add("ts", STEP_S - past))
    latest = readings.groupBy("id", slot.alias("slot")).agg(
        F.max(F.struct("ts", "seq", "height"))["height"].alias("last_height")).where("slot is not null")
    number = F.expr(f"slot div {STEP_S}")
    by_slot = Window.partitionBy("id").orderBy("number")
    last_age = F.least(F.lit(STEPS), F.lead("number").over(by_slot) - F.col("number")).cast("int") - 1
    held = latest.withColumn("number", number).withColumn("last_age", last_age).select(
        "id", "slot", "number", "last_height", F.explode(F.sequence(F.lit(0), F.col("last_age"))).alias("age"))
    made = held.select("id", F.try_add("slot", F.col("age").cast("bigint") * STEP_S).alias("made_at"),
                       (F.col("number") + F.col("age")).alias("number"), "last_height").where("made_at is not null")

    def before(hours: int) -> Column:
        steps = -hours * STEPS
        return F.max("last_height").over(by_slot.rangeBetween(steps, steps))

    return made.select("id", "made_at", "last_height", before(1).alias("hour_ago"), before(2).alias("two_hours_ago"))


def forecast_levels(readings: DataFrame) -> DataFrame:
    """Expected level an hour after every full ten minutes: id, made_at, last_height and forecast.

    A gauge is expected to repeat a share of its last hour's change.  The share is the one that
    would have fitted the gauge's changes so far best (least squares), so no later reading plays a
    part.  The sums behind it are whole numbers and do not depend on the order of adding.
    Without a level an hour ago the last one is the forecast.
    """
    rows = stage(hourly_levels(readings))
    change = F.col("last_height").cast("bigint") - F.col("hour_ago")
    before = F.col("hour_ago").cast("bigint") - F.col("two_hours_ago")
    usable = F.abs(change) <= LARGEST_CHANGE
    both = usable & (F.abs(before) <= LARGEST_CHANGE)
    known = keyed_running(rows, ["id"], ["made_at"], [
        Running("repeated", "sum", F.when(both, before * change)), Running("squares", "sum", F.when(both, before * before)),
        Running("hours", "count", F.when(both, 1))]).drop(BUCKET)
    prior = F.lit(float(FIRST_HOURS)) * F.col("squares") / F.col("hours")
    share = F.when(F.col("squares") > 0, (F.col("repeated") + FIRST_SHARE * prior) / (F.col("squares") + prior)).otherwise(FIRST_SHARE)
    step = F.when(usable, F.greatest(F.lit(-1.0), F.least(F.lit(1.5), share)) * change)
    return known.select("id", "made_at", "last_height", (F.col("last_height") + F.coalesce(step, F.lit(0.0))).alias("forecast"))


def level_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level of every gauge an hour ahead, so that crews can be sent before the water is high."""
    return forecast_levels(sensor_ingest(spark, base_dir).select("id", "ts", "seq", "height"))
