"""Forecasts beat the last level, and no later reading changes them."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidewater.plans import forecast, levels
from tidewater.plans.gauge import sensor_ingest


def test_errors_are_lower_than_those_of_the_last_level(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    truth = levels.gauge_time_grid(spark, base).select("id", (F.col("grid_ts") - 3600).alias("made_at"), "level")
    last, own, rows = forecast.level_forecast(spark, base).join(truth, ["id", "made_at"]).agg(
        F.sum(F.abs(F.col("level") - F.col("last_height"))), F.sum(F.abs(F.col("level") - F.col("forecast"))), F.count("*")).first()
    assert rows > 10_000 and own < 0.85 * last


def test_later_readings_change_nothing(spark, data_dir):
    readings = sensor_ingest(spark, os.path.join(data_dir, "sf0.01")).select("id", "ts", "seq", "height")
    cut = int(readings.approxQuantile("ts", [0.6], 0.01)[0])
    made = {tuple(r) for r in forecast.forecast_levels(readings).where(F.col("made_at") <= cut).collect()}
    early = {tuple(r) for r in forecast.forecast_levels(readings.where(F.col("ts") <= cut)).where(F.col("made_at") <= cut).collect()}
    assert made and made == early


def test_rising_falling_and_false_levels(spark):
    # Made-up gauges: one rises steadily, one jumps by a false reading, one has a single reading.
    rows = [("up", t, t, t // 360) for t in range(600, 90_000, 600)]
    rows += [("jump", t, t, 5000 if t == 36_000 else 10) for t in range(600, 36_001, 600)] + [("one", 601, 1, 7)]
    found = {(r.id, r.made_at): r.forecast for r in forecast.forecast_levels(
        spark.createDataFrame(rows, "id string, ts long, seq long, height int")).collect()}
    assert abs(found["up", 86_400] - 250) < 3
    assert found["jump", 35_400] == 10 and found["jump", 36_000] == 5000
    assert {made_at: level for (name, made_at), level in found.items() if name == "one"} == {1200 + 600 * k: 7 for k in range(6)}
    assert forecast.forecast_levels(spark.createDataFrame([], "id string, ts long, seq long, height int")).count() == 0


def test_forecast_levels_are_not_aggregated_after_they_are_spread(spark):
    readings = spark.createDataFrame([("a", 60, 1, 5)], "id string, ts long, seq long, height int")
    plan = forecast.hourly_levels(readings)._jdf.queryExecution().executedPlan().toString()
    above = plan.split("Generate explode")[0]
    assert "Window" in above and "Aggregate" not in above
