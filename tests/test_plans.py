"""Plan shape: what scales must stay in the plan.

No Python in built-in paths, order-dependent work partitioned by range
buckets (never one partition for the whole input), pruned and pushed-down
scans, and partial aggregation before shuffles.
"""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tidewater.functions import parsing
from tidewater.operators import udfs
from tidewater.plans import events, gauge, text
from tidewater.session import partitions_by_cores
from tidewater.sources import topic

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ordered_scan_shuffles_by_range_not_single_partition(spark, small_dir):
    plan = plan_text(events.rolling_sum(spark, small_dir))
    assert "hashpartitioning(_bucket" in plan
    # Only the bounded per-range maxima/summaries may sit on one partition;
    # rolling sums need none at all.
    assert "SinglePartition" not in plan
    assert not any(n in plan for n in PYTHON_NODES)


def test_watermark_single_partition_only_over_range_table(spark, small_dir):
    plan = plan_text(gauge.late_classify(spark, small_dir))
    singles = [m.start() for m in re.finditer("SinglePartition", plan)]
    assert len(singles) <= 1
    if singles:
        tail = plan[singles[0]:]
        assert "keys=[_bucket" in tail or "[_bucket" in tail


def test_audit_reads_no_payloads(spark, small_dir):
    df = gauge.redelivery_counts(spark, small_dir)
    scan = [line for line in plan_text(df).splitlines() if "FileScan" in line]
    assert scan and all("value" not in re.search(r"ReadSchema: (struct<[^>]*>)", s).group(1)
                        for s in scan)


def test_payloads_are_parsed_before_the_shuffle(spark, small_dir):
    plan = plan_text(gauge.sensor_ingest(spark, small_dir))
    above, below = plan.split("Exchange hashpartitioning(topic", 1)
    assert "split(" in below and "split(" not in above and "value#" not in above


def test_feed_filter_reaches_the_scan(spark, small_dir):
    plan = plan_text(text.window_tumbling_proctime(spark, small_dir))
    assert "StringStartsWith(source,feed://)" in plan


def test_word_count_aggregates_before_the_shuffle(spark, small_dir):
    plan = plan_text(text.word_count(spark, small_dir))
    assert "partial_count" in plan


def test_a_task_folds_many_groups_in_one_pass(spark):
    readings = spark.range(30_000).select((F.col("id") % 10_000).alias("gauge"), "id", (F.col("id") * 2).alias("level"))
    folded = udfs.reduce_groups(readings, ["gauge"], "id", "level", lambda last, level: level - last, "bigint")
    plan = folded._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "FlatMapGroups" not in plan
    assert folded.count() == 10_000
    assert folded.where("gauge = 7").first()["result"] == 2 * 20_007 - (2 * 10_007 - 2 * 7)


def test_conditions_do_not_parse_payloads_again(spark, small_dir):
    valid = topic.valid_deliveries(gauge.messages(spark, small_dir))
    plan = plan_text(valid.where(parsing.event_time(F.col("ts")).isNotNull()).select("id", "ts"))
    assert plan.count("split(") == 1


def test_streams_start_with_one_partition_per_core(spark):
    before, cores = spark.conf.get("spark.sql.shuffle.partitions"), spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", str(10 * cores))
    try:
        with partitions_by_cores(spark):
            assert int(spark.conf.get("spark.sql.shuffle.partitions")) == cores
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) == 10 * cores
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
