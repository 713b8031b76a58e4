"""What late data does to streamed windows: incomplete values, and windows that stay open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.event_time import event_ms
from tidewater.operators.lateness import DROPPED
from tidewater.operators.ordered import BUCKET, Running, keyed_running
from tidewater.operators.reaching import first_reaching
from tidewater.plans.gauge import classified_readings
from tidewater.plans.warnings import BATCH_SEQS
from tidewater.session import stage


def corrections(classified: DataFrame) -> DataFrame:
    """Windows with dropped readings: what was published without them, and the full values."""
    kept = F.col("late_class") != DROPPED
    height = F.col("height").cast("bigint")
    return (classified.groupBy("id", "window_start_ms")
            .agg(F.count(F.when(kept, 1)).alias("published_count"),
                 F.coalesce(F.sum(F.when(kept, height)), F.lit(0).cast("bigint")).alias("published_sum"),
                 F.count("*").alias("full_count"), F.sum(height).alias("full_sum"))
            .where("full_count > published_count"))


def window_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """5 s windows that late data left incomplete in the stream, with their complete values."""
    return corrections(classified_readings(spark, base_dir))


def published_windows(classified: DataFrame) -> DataFrame:
    """The windows as the stream publishes them, without dropped readings."""
    return (classified.where(F.col("late_class") != DROPPED).groupBy("id", "window_start_ms")
            .agg(F.count("*").alias("reading_count"), F.sum(F.col("height").cast("bigint")).alias("height_sum")))


def with_day(windows: DataFrame) -> DataFrame:
    """``windows`` with ``day``, the number of the UTC day, by which they are stored."""
    return windows.withColumn("day", F.floor(F.col("window_start_ms") / 86_400_000).cast("bigint"))


def write_corrections(fixes: DataFrame, path: str) -> int:
    """Write complete values over the published windows at ``path``; returns how many changed.

    Only days with a window that is missing there or has other values are written again,
    with all other windows of those days as they were.  A second run finds nothing to do.
    """
    spark = fixes.sparkSession
    key = ["day", "id", "window_start_ms"]
    full = with_day(fixes.select("id", "window_start_ms", F.col("full_count").alias("reading_count"), F.col("full_sum").alias("height_sum")))
    published = spark.read.parquet(path).withColumn("day", F.col("day").cast("bigint"))
    changed = stage(full.join(published, full.columns, "left_anti"))
    count = changed.count()
    if count:
        days = published.join(changed.select("day").distinct(), "day", "left_semi")
        rows = stage(days.join(changed, key, "left_anti").unionByName(changed))
        rows.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    return count


def held_windows(classified: DataFrame, size_ms: int = 5000, delay_ms: int = 3000, lateness_ms: int = 2000,
                 batch_seqs: int = BATCH_SEQS) -> DataFrame:
    """Windows that are held open after each batch of input, and the readings in them.

    A window opens with its first counted reading and closes with the first batch after
    which the watermark has passed its end and the allowed lateness.  Both are changes to
    a running total over batches, so no window is compared with every batch.
    """
    rows = stage(classified.select("id", "window_start_ms", "late_class", event_ms(F.col("ts")).alias("t_ms"),
                                   F.floor(F.col("seq") / batch_seqs).cast("bigint").alias("batch")))
    newest = rows.groupBy("batch").agg(F.max("t_ms").alias("t_ms"))
    clock = stage(keyed_running(newest, [], ["batch"], [Running("newest_ms", "max", "t_ms")])
                  .select("batch", (F.col("newest_ms") - delay_ms).alias("watermark_ms")))

    counted = rows.where(F.col("late_class") != DROPPED).groupBy("id", "window_start_ms", "batch").agg(F.count("*").alias("n"))
    by_window = Window.partitionBy("id", "window_start_ms").orderBy("batch")
    parts = counted.withColumn("opens", (F.row_number().over(by_window) == 1).cast("bigint")).withColumn(
        "closed_ms", F.try_add("window_start_ms", F.lit(size_ms - 1 + lateness_ms).cast("bigint")))
    closing = first_reaching(parts, "closed_ms", clock, "watermark_ms", "batch", "closed")
    changes = closing.groupBy("batch", "closed").agg(F.sum("opens").alias("opens"), F.sum("n").alias("n")).select(F.explode(F.array(
        F.struct("batch", "opens", "n"),
        F.struct(F.col("closed").alias("batch"), (-F.col("opens")).alias("opens"), (-F.col("n")).alias("n")))).alias("c")) \
        .select("c.*").where("batch is not null")
    per_batch = clock.join(changes.groupBy("batch").agg(F.sum("opens").alias("opens"), F.sum("n").alias("n")), "batch", "left") \
        .fillna(0, ["opens", "n"])
    return keyed_running(per_batch, [], ["batch"], [Running("open_windows", "sum", "opens"), Running("held_readings", "sum", "n")]) \
        .select("batch", "watermark_ms", "open_windows", "held_readings")


def late_window_state_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch of input, the windows still held open under allowed lateness, to watch state growth."""
    return held_windows(classified_readings(spark, base_dir))
