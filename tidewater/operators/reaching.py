"""When did a running maximum first reach a level?

A deadline fires at the first reading that brings the shared clock to it, and a gauge
counts as silent from the first reading that leaves it too far behind.  Both ask for the
first row, in order, whose value is at least some level.  Read in falling order of value,
that is a running minimum over the rows' order column, so one ordered scan answers all
levels at once; no level is compared with every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordered import BUCKET, OrderBuckets, default_bucket_count, shared_running_max


def falling_buckets(rows: DataFrame, value: str) -> OrderBuckets:
    """Ranges for :func:`first_reaching` where the levels are spread like ``value`` in ``rows``."""
    return OrderBuckets.from_data(rows.select(F.bitwise_not(value).alias("_at")), "_at", default_bucket_count(rows))


def first_reaching(asked: DataFrame, level: str, rows: DataFrame, value: str, order: str, out: str,
                   buckets: OrderBuckets | None = None) -> DataFrame:
    """Add ``out`` to ``asked``: the smallest ``order`` among ``rows`` with ``value >= level``.

    It is null where no row reaches the level, and where the level is null.  All three
    columns are bigint.  ``buckets`` (see :func:`falling_buckets`) saves reading ``asked``
    once more to find ranges of equal size.
    """
    firsts = rows.where(F.col(value).isNotNull()).groupBy(value).agg(F.min(order).alias("_first"))
    # The complement turns the order around and cannot overflow.
    falling = firsts.select(F.bitwise_not(value).alias("_at"), F.lit(0).alias("_side"), F.bitwise_not("_first").alias("_early"))
    questions = asked.where(F.col(level).isNotNull()).select(
        F.bitwise_not(level).alias("_at"), F.lit(1).alias("_side"), F.struct("*").alias("_row"))
    both = falling.unionByName(questions, allowMissingColumns=True)
    if buckets is None:
        buckets = OrderBuckets.from_data(both, "_at", default_bucket_count(both))
    # Ranges that hold only levels take over what earlier ones found.
    ranges = rows.sparkSession.range(buckets.count).select(F.col("id").cast("int").alias(BUCKET), F.lit(None).cast("bigint").alias("_early"))
    scanned = shared_running_max(buckets.assign(both, "_at"), ["_at", "_side"], "_early", "_found",
                                 prior_source=buckets.assign(falling, "_at").select(BUCKET, "_early").unionByName(ranges))
    answered = scanned.where("_side = 1").select("_row.*", F.bitwise_not("_found").alias(out))
    return answered.unionByName(asked.where(F.col(level).isNull()).withColumn(out, F.lit(None).cast("bigint")))
