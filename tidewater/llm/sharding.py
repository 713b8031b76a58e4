"""Deal documents into shards of nearly equal size by sampled splitters.

Rows are ordered by a hash of their text, so equal texts lie next to each other.
A sample in which a row's chance grows with its size gives splitters at equal
quantiles, and the splitters cut the rows into ranges.  A range with too many rows,
such as one with a text that a third of all rows repeat, is subdivided: by row for such
a text, and by text for all others, so that small groups of equal texts stay whole.  Sizes are
then summed exactly per range, and each row's place in the whole order gives its
shard and its slot there.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import stage
from tidewater.sources.tables import read_table

#: Ranges to cut the rows into, at least; more rows take more ranges.
RANGES = 1024
RANGE_ROWS = 1_000_000
SAMPLES_PER_RANGE = 20
#: Equal texts stay in one shard while together they are at most this share of one, and no more rows than a usual range has.
GROUP_SHARE = 0.005


def splitters(rows: DataFrame, total: int, ranges: int) -> list[float]:
    """Quantile boundaries of a size-weighted sample of the keys."""
    chance = F.col("size") * F.lit(ranges * SAMPLES_PER_RANGE / total)
    sample = rows.where(F.rand(7) < chance).select(F.col("key").cast("double"))
    cuts = sample.approxQuantile("key", [i / ranges for i in range(1, ranges)], 0.1 / ranges)
    return [float("-inf"), *sorted(set(cuts)), float("inf")]


def deal(docs: DataFrame, shards: int) -> DataFrame:
    """Give every row of ``docs`` (``doc_id``, ``text``) a shard and a slot.

    Returns ``doc_id``, ``size`` (bytes of the text plus 1), ``text_crc32``,
    ``shard`` (from 0) and ``slot`` (from 0 without gaps).  Shards differ in total
    size by little more than a document or a small group of equal texts.  A null
    text counts as empty; repeated rows each get their own slot; other columns are
    ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stage(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"),
        F.monotonically_increasing_id().alias("row")))
    count, total = rows.agg(F.count("*"), F.sum("size")).first()
    if not count:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    ranges = max(RANGES, count // RANGE_ROWS)
    cuts = Bucketizer(splits=splitters(rows, total, ranges), inputCol="at", outputCol="range")
    ranged = cuts.transform(rows.withColumn("at", F.col("key").cast("double"))).drop("at")

    usual = max(1, count // ranges)
    parts = ranged.groupBy("range").agg(F.ceil(F.count("*") / (2 * usual)).cast("int").alias("parts"))
    # Texts with more rows than a usual range; there are fewer of them than ranges.
    hot = ranged.join(F.broadcast(parts.where("parts > 1").select("range")), "range", "left_semi") \
        .groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > usual).select("key", F.lit(True).alias("hot"))
    # One row per range. Sent to all tasks, it leaves the rows to be dealt by range and part below.
    ranged = ranged.join(F.broadcast(parts), "range").join(F.broadcast(hot), "key", "left").withColumn(
        "part", F.pmod(F.xxhash64(F.when(F.col("hot"), F.col("row")).otherwise(F.col("key"))), "parts").cast("int"))
    # One row per range part: what comes before it in the whole order.
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("range", "part").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).select(
        "range", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"))

    inside = Window.partitionBy("range", "part").orderBy("key", "row")
    group = Window.partitionBy("range", "part").orderBy("key")
    placed = (ranged
              .withColumn("nth", F.row_number().over(inside))
              .withColumn("upto", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("group_end", F.sum("size").over(group))
              .withColumn("group_size", F.sum("size").over(group.rangeBetween(0, 0)))
              .join(starts, ["range", "part"]))
    middle = F.when(F.col("group_size") <= GROUP_SHARE * total / shards, F.col("group_end") - F.col("group_size") / 2) \
        .otherwise(F.col("upto") - F.col("size") / 2)
    placed = stage(placed.select(
        "doc_id", "size", "text_crc32", (F.col("rows_before") + F.col("nth") - 1).alias("place"),
        F.least(F.lit(shards - 1), F.floor((F.col("bytes_before") + middle) * shards / total)).cast("int").alias("shard")))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ``documents`` table in 16 shards of nearly equal bytes."""
    return deal(read_table(spark, base_dir, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
