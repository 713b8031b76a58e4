"""Reports over all readings go through them a few times only, and find what a plain loop finds."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators import episodes
from tidewater.operators.reaching import falling_buckets, first_reaching
from tidewater.plans.gauge_reports import high_water
from tidewater.session import stage_blocks

SCHEMA = "seq long, id string, ts long, height int"


def made_up_readings(count: int = 400) -> list[tuple]:
    # Made-up readings: a few gauges that pause, come late and stay high for long.
    dice = random.Random(5)
    return [(i, f"g{min(dice.randrange(9), 5)}", 1000 + 7 * i - dice.choice([0, 0, 3, 90, 400]), dice.choice([2, 6, 7, 8, 9])) for i in range(count)]


@pytest.mark.parametrize("report,most", [(high_water, 4), (episodes.silences, 9)])
def test_readings_are_read_a_few_times(spark, report, most):
    rows = made_up_readings()
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    report(spark.createDataFrame(rows, SCHEMA).mapInArrow(counted, SCHEMA)).collect()
    assert len(rows) <= read.value <= most * len(rows)


def test_asked_rows_are_looked_up_in_one_go(spark):
    rows = spark.createDataFrame([(i, 10 * i) for i in range(100)], "seq long, v long")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    asked = spark.createDataFrame([(10 * i - 5,) for i in range(100)], "level long").mapInArrow(counted, "level long")
    found = first_reaching(asked, "level", rows, "v", "seq", "first", falling_buckets(rows, "v")).collect()
    assert sorted(map(tuple, found)) == [(10 * i - 5, i) for i in range(100)]
    # Once for the answers and once for rows without a level.
    assert read.value <= 2 * 100


def test_silences_equal_a_loop_over_the_readings(spark):
    rows, last, open_since, newest, expected = made_up_readings(), {}, {}, None, []
    for seq, gauge, ts, _ in rows:
        newest = ts if newest is None else max(newest, ts)
        last[gauge] = max(last.get(gauge, ts), ts)
        for g, t in last.items():
            if newest - t > 60 and g not in open_since:
                open_since[g] = (seq, t)
            elif newest - t <= 60 and g in open_since:
                expected.append((g, *open_since.pop(g), seq))
    expected += [(g, *since, None) for g, since in open_since.items()]
    found = episodes.silences(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(expected) > 20 and sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_high_water_equals_a_loop_over_the_readings(spark):
    rows, runs = made_up_readings(), []
    for gauge in {r[1] for r in rows}:
        run = []
        for r in [*sorted((r for r in rows if r[1] == gauge), key=lambda r: (r[2], r[0])), (None, gauge, None, 0)]:
            if r[3] > 5:
                run.append(r)
            elif run:
                peak = max(run, key=lambda x: x[3])
                runs.append((gauge, run[0][0], run[0][2], run[-1][0], run[-1][2], peak[3], peak[2], len(run)))
                run = []
    assert sorted(map(tuple, high_water(spark.createDataFrame(rows, SCHEMA)).collect())) == sorted(runs)


def test_rows_staged_in_blocks_stay_the_same(spark):
    df = spark.range(2500).select("id", F.when(F.col("id") % 3 > 0, F.col("id").cast("string")).alias("name"), F.struct(F.col("id").alias("x")).alias("s"))
    staged = stage_blocks(df)
    assert staged.schema.names == df.schema.names and sorted(staged.collect()) == sorted(df.collect())
    assert stage_blocks(df.where("id < 0")).count() == 0
