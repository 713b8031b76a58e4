"""End-to-end jobs over text lines (``text_lines``): word counts and feed windows.

Feed lines (sources starting with ``feed://``) are keyed by the whole line:
not split, not trimmed, case-sensitive; the empty line is a key.  Their
arrival time stands for processing time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import windows, words
from tidewater.operators.ordered import OrderBuckets, default_bucket_count
from tidewater.session import stage
from tidewater.sources.tables import read_table

TEXT_TABLE = "text_lines"


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TEXT_TABLE)


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lines(spark, base_dir).where(F.col("source").startswith("feed://"))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count of every distinct space-separated token over all lines."""
    return words.word_count(_lines(spark, base_dir))


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token in arrival order with its word's count so far."""
    lines = _lines(spark, base_dir).select("line_id", "line")
    buckets = OrderBuckets.from_data(lines, "line_id", default_bucket_count(lines))
    return words.running_word_count(lines, buckets=buckets)


def word_count_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per one-minute window of arrival time."""
    return words.word_count_per_window(_lines(spark, base_dir), "arrived_at", "1 minute")


def _proctime_counts(feed: DataFrame, duration: str, slide: str | None = None) -> DataFrame:
    w = F.window("arrived_at", duration, slide) if slide else F.window("arrived_at", duration)
    return (feed.groupBy("line", w.alias("w"))
            .agg(F.count(F.lit(1)).alias("line_count"))
            .select("line", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "line_count"))


def window_tumbling_proctime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated feed lines per 3 s arrival window (partial counts before the shuffle)."""
    return _proctime_counts(_feed(spark, base_dir), "3 seconds")


def window_sliding_proctime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated feed lines per 3 s arrival window advancing every 2 s."""
    return _proctime_counts(_feed(spark, base_dir), "3 seconds", "2 seconds")


def window_process(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-window report per 10 s arrival window and feed line: bounds as text, line ids."""
    feed = _feed(spark, base_dir)
    fmt = "yyyy-MM-dd HH:mm:ss"
    return (feed.groupBy("line", F.window("arrived_at", "10 seconds").alias("w"))
            .agg(F.sort_array(F.collect_list("line_id")).alias("line_ids"))
            .select("line", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"),
                    F.date_format("w.start", fmt).alias("start_text"),
                    F.date_format("w.end", fmt).alias("end_text"),
                    "line_ids"))


def _feed_buckets(feed: DataFrame) -> OrderBuckets:
    return OrderBuckets.from_data(feed, "line_id", default_bucket_count(feed))


def window_count_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fire on every third feed line of a key; an incomplete last group never fires."""
    feed = _feed(spark, base_dir).select("line", "line_id")
    return windows.count_tumbling(feed, "line", "line_id", 3, _feed_buckets(feed))


def window_count_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fire on every second feed line of a key over its last three lines."""
    feed = _feed(spark, base_dir).select("line", "line_id")
    return windows.count_sliding(feed, "line", "line_id", 3, 2, _feed_buckets(feed))


def trending_words(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The words that gained most in each hour over the hour before."""
    counts = words.word_count_per_window(_lines(spark, base_dir).select("line", "arrived_at"),
                                         duration="1 hour").where("word <> ''")
    hours = Window.partitionBy("word").orderBy("window_start")
    before = F.when(F.lag("window_start").over(hours) == F.col("window_start") - F.expr("interval 1 hour"),
                    F.lag("count").over(hours))
    gained = counts.withColumn("increase", F.col("count") - F.coalesce(before, F.lit(0))).where("increase > 0")
    best = Window.partitionBy("window_start").orderBy(F.desc("increase"), F.desc("count"), "word")
    return (gained.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select(F.col("window_start").alias("hour_start"), "rank", "word", "count", "increase"))


def search_term_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each word tells about each note or chat, so that a search can list the best source first.

    A word weighs its occurrences in the source times the logarithm of how rare it is among
    sources; one that every source has weighs nothing.
    """
    found = stage(words.tokens(_lines(spark, base_dir), keep=["source"]).where("word <> ''")
                  .groupBy("source", "word").agg(F.count("*").alias("occurrences")))
    sources = found.select("source").distinct().count()
    holders = found.groupBy("word").agg(F.count("*").alias("holders"))
    return found.join(holders, "word").select(
        "source", "word", "occurrences", (F.col("occurrences") * F.log(F.lit(float(sources)) / F.col("holders"))).alias("weight"))
