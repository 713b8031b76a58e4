"""Level reports that need user-written functions: flash floods, daily means, even spacing.

A combiner finds the largest rise of an hour, a mergeable aggregate weighs a day's
levels by time, and a row-emitting function fills a ten-minute grid.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import udfs
from tidewater.operators.ordered import OrderBuckets, Running, default_bucket_count, keyed_running
from tidewater.plans.gauge import sensor_ingest
from tidewater.session import stage

HOUR_S, DAY_S = 3600, 86_400
GRID_S = 600
#: Levels are drawn between readings that are at most this many seconds apart.
MAX_GRID_GAP_S = 3600


def period_start(ts: Column, seconds: int) -> Column:
    """Start of the period of ``seconds`` that holds ``ts``, both in epoch seconds."""
    return F.try_subtract(ts, F.pmod(ts, F.lit(seconds).cast("bigint")))


def first_level(height: int) -> tuple[int, int, int]:
    """Lowest level so far, largest rise so far and readings, after one reading."""
    return height, 0, 1


def add_level(seen: tuple[int, int, int], height: int) -> tuple[int, int, int]:
    """The same after one more reading."""
    lowest, rise, count = seen
    return min(lowest, height), max(rise, height - lowest), count + 1


def hourly_max_rise(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest rise per gauge and hour over any earlier level of that hour, a sign of flash floods.

    An hour of one gauge is a small group however long the topic is.
    """
    readings = sensor_ingest(spark, base_dir).withColumn("hour_start", period_start(F.col("ts"), HOUR_S))
    folded = udfs.reduce_groups(readings, ["id", "hour_start"], ["ts", "seq"], "height", add_level,
                                "struct<lowest:int,max_rise:bigint,reading_count:bigint>", create=first_level)
    return folded.select("id", "hour_start", "result.max_rise", "result.reading_count")


def _with_previous(readings: DataFrame, keys: list[str]) -> DataFrame:
    """Staged readings with ``prev``, the time and height of the one before in event time."""
    buckets = OrderBuckets.from_data(readings, "ts", default_bucket_count(readings))
    return keyed_running(readings, keys, ["ts", "seq"], [Running("prev", "prev", F.struct("ts", "height"))], buckets)


class TimeWeightedMean:
    """Mean of a level that runs in straight lines between readings; merges in any order.

    State: twice the area under the line, first and last time, sum of heights, readings.
    """

    @staticmethod
    def create() -> None:
        return None

    @staticmethod
    def add(state: tuple | None, reading: tuple[int, int, int, int]) -> tuple:
        prev_ts, prev_height, ts, height = reading
        own = ((height + prev_height) * (ts - prev_ts), ts, ts, height, 1)
        return own if state is None else TimeWeightedMean.merge(state, own)

    @staticmethod
    def merge(a: tuple, b: tuple) -> tuple:
        return a[0] + b[0], min(a[1], b[1]), max(a[2], b[2]), a[3] + b[3], a[4] + b[4]

    @staticmethod
    def result(state: tuple) -> tuple[float, int, int]:
        area, first, last, heights, count = state
        covered = last - first
        return area / (2 * covered) if covered else heights / count, covered, count


def daily_mean_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean level per gauge and UTC day, weighted by time so that bursts of readings do not skew it."""
    day = period_start(F.col("ts"), DAY_S).alias("day_start")
    readings = stage(sensor_ingest(spark, base_dir).select("id", day, "ts", "seq", "height"))
    steps = _with_previous(readings, ["id", "day_start"]).select(
        "id", "day_start", F.coalesce("prev.ts", "ts").alias("prev_ts"),
        F.coalesce("prev.height", "height").alias("prev_height"), "ts", "height")
    mean = TimeWeightedMean
    found = udfs.aggregate_groups(
        steps, ["id", "day_start"], ["prev_ts", "prev_height", "ts", "height"], mean.create, mean.add, mean.merge,
        mean.result, "struct<mean_level:double,covered_s:bigint,reading_count:bigint>")
    return found.select("id", "day_start", "result.*")


def grid_levels(step: dict) -> Iterator[tuple[str, int, float]]:
    """Levels at the grid times after one reading and up to the next."""
    ts, height, prev_ts, prev_height = step["ts"], step["height"], step["prev_ts"], step["prev_height"]
    if 0 < ts - prev_ts <= MAX_GRID_GAP_S:
        for at in range(prev_ts - prev_ts % GRID_S + GRID_S, ts, GRID_S):
            yield step["id"], at, prev_height + (height - prev_height) * (at - prev_ts) / (ts - prev_ts)
    if ts % GRID_S == 0:
        yield step["id"], ts, float(height)


def gauge_time_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level of every gauge at each full ten minutes, for charts and models that need even spacing.

    Of readings with equal times the last to arrive counts.  Only the steps that
    reach a grid time go to the row-emitting function.
    """
    latest = sensor_ingest(spark, base_dir).groupBy("id", "ts").agg(
        F.max("seq").alias("seq"), F.max_by("height", "seq").alias("height"))
    steps = _with_previous(stage(latest), ["id"]).select(
        "id", "ts", "height", F.coalesce("prev.ts", "ts").alias("prev_ts"), F.coalesce("prev.height", "height").alias("prev_height"))
    reaching = (F.col("ts") % GRID_S == 0) | ~period_start(F.col("ts"), GRID_S).eqNullSafe(period_start(F.col("prev_ts"), GRID_S))
    return udfs.flat_map_rows(steps.where(reaching), grid_levels, "id string, grid_ts bigint, level double")
