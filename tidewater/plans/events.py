"""End-to-end jobs over keyed integer events (``pair_events``) and their merges.

Keys are grouped exactly: case, trailing spaces and Unicode form all matter,
and the empty key and the null key are keys of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import routing, state, udfs
from tidewater.operators.ordered import OrderBuckets, default_bucket_count
from tidewater.sources.tables import read_table

EVENTS_TABLE = "pair_events"
TEXT_TABLE = "text_lines"
LOG_TABLE = "sensor_log_lines"


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, EVENTS_TABLE)


def _feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_table(spark, base_dir, TEXT_TABLE)
    return lines.where(F.col("source").startswith("feed://"))


def _rolling(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    ev = _events(spark, base_dir).select("seq", "key", "value")
    buckets = OrderBuckets.from_data(ev, "seq", default_bucket_count(ev))
    return state.rolling(ev, kind, buckets=buckets)


def rolling_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event with its key's sum of values so far (64-bit, no wrap)."""
    return _rolling(spark, base_dir, "sum").select("seq", "key", "value", "rolling_sum")


def rolling_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event with its key's largest value so far (null until the key has a value)."""
    return _rolling(spark, base_dir, "max").select("seq", "key", "rolling_max")


def rolling_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event with its key's smallest value so far (null until the key has a value)."""
    return _rolling(spark, base_dir, "min").select("seq", "key", "rolling_min")


def rolling_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Left fold per key: key repeated (reported as a count) and values added."""
    ev = _events(spark, base_dir).select("seq", "key", "value")
    buckets = OrderBuckets.from_data(ev, "seq", default_bucket_count(ev))
    return state.rolling_reduce(ev, buckets=buckets).select("seq", "key", "fold_count",
                                                            "fold_sum")


def split_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event with its route names from the second character of its key."""
    ev = _events(spark, base_dir).select("seq", "key", "value")
    return routing.split_tags(ev)


def select_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events routed to 'b' or 'c', each once."""
    tagged = routing.split_tags(_events(spark, base_dir).select("seq", "key", "value"))
    return routing.select_tags(tagged, ["b", "c"]).select("seq", "key", "value")


def filter_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events whose value is even; null values are dropped."""
    return routing.filter_even(_events(spark, base_dir).select("seq", "key", "value"))


def udf_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user scalar function on each value: doubled, and paired with itself."""
    return udfs.map_values(_events(spark, base_dir))


def udf_rich_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user function with per-task setup that tags values with the task's name."""
    return udfs.tag_with_task(_events(spark, base_dir))


def connect_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event values (int) and feed lines (string) in one stream, each keeping its type."""
    out = routing.connect(_events(spark, base_dir), _feed_lines(spark, base_dir),
                          left_value="value", right_value="line",
                          left_seq="seq", right_seq="line_id")
    return out.select("side", "seq", F.col("left_value").alias("int_value"),
                      F.col("right_value").alias("str_value"))


def co_process(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route 'a' and 'b' events into two streams and label each by its side."""
    tagged = routing.split_tags(_events(spark, base_dir).select("seq", "key"))
    side_a = routing.select_tags(tagged, ["a"])
    side_b = routing.select_tags(tagged, ["b"])

    def label(prefix: str):
        def handle(df: DataFrame) -> DataFrame:
            return df.select("seq", F.concat(F.lit(prefix), F.col("key")).alias("text"))
        return handle

    return routing.co_process(side_a, side_b, label("key1 = "), label("key2 = "))


def union_two(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event values as text merged with text lines, duplicates kept."""
    values = routing.as_text(_events(spark, base_dir), "value")
    lines = read_table(spark, base_dir, TEXT_TABLE).select(F.col("line").alias("value"))
    return routing.union_all([values, lines])


def union_many(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event keys, text lines and log lines merged into one string stream."""
    return routing.union_all([
        _events(spark, base_dir).select(F.col("key").alias("value")),
        read_table(spark, base_dir, TEXT_TABLE).select(F.col("line").alias("value")),
        read_table(spark, base_dir, LOG_TABLE).select(F.col("line").alias("value")),
    ])
