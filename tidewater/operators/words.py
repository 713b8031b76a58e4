"""Word counting over text lines: final counts, running counts, per-minute counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import jvm_space_split
from tidewater.operators.ordered import OrderBuckets, Running, keyed_running


def tokens(lines: DataFrame, line: str = "line", keep=()) -> DataFrame:
    """One row per token with its 0-based position in the line."""
    return lines.select(*keep, F.posexplode(jvm_space_split(F.col(line))).alias("pos", "word"))


def word_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of every distinct token (partial counts before the shuffle)."""
    return (tokens(lines, line).groupBy("word")
            .agg(F.count(F.lit(1)).alias("count")))


def running_word_count(lines: DataFrame, order: str = "line_id", line: str = "line",
                       buckets: OrderBuckets | None = None) -> DataFrame:
    """For every token in arrival order, the word's count so far.

    Output: <order>, pos, word, count_so_far.  Frequent words are split over
    ranges of ``order``, so no word's history lands in one task.
    """
    t = tokens(lines, line, keep=[order]).withColumn("pos", F.col("pos").cast("int"))
    if buckets is not None:
        t = buckets.assign(t, order)
    return (keyed_running(t, ["word"], [order, "pos"], [Running("count_so_far", "count")])
            .select(order, "pos", "word", "count_so_far"))


def word_count_per_window(lines: DataFrame, time_col: str = "arrived_at",
                          duration: str = "1 minute", line: str = "line") -> DataFrame:
    """Word counts per epoch-aligned tumbling window of ``time_col``."""
    t = tokens(lines, line, keep=[time_col])
    return (t.groupBy(F.window(time_col, duration).start.alias("window_start"), "word")
            .agg(F.count(F.lit(1)).alias("count")))
