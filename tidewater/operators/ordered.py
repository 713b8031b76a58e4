"""Order-dependent scans that stay parallel when one key holds much of the data.

Many results depend on arrival order: a key's running total, the previous
reading of a gauge, the n-th line of a key, the highest event time seen so far
across all keys.  The direct form, ``Window.partitionBy(key).orderBy(seq)``,
sends every row of a key to one task, so a key with a third of all rows makes
one task do a third of the job (and ``Window.orderBy(seq)`` alone sends all
rows to one task).

These helpers cut the order column into ranges of about equal row count
("buckets", from approximate quantiles) and scan each ``(bucket, key)`` slice
in its own window.  What a key carries from earlier buckets is computed on a
per-``(bucket, key)`` summary, which has at most ``buckets`` rows per key, and
is unioned in as one leading "carry" row per slice before the single shuffle
by bucket.  The big side is shuffled once; no join touches it.

Correctness needs only that the bucket is a non-decreasing function of the
order column, which holds for any split points; the quantiles only balance
the work.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Upper bound on the number of buckets.  Anything derived per bucket (split
# points, per-bucket maxima) is at most this many rows, which is what makes
# broadcasting it safe.
MAX_BUCKETS = 1 << 16

BUCKET = "_bucket"

# Floor on the quantile sketches' relative error (sketch size grows as its inverse).
MIN_RELATIVE_ERROR = 1e-4


@dataclass(frozen=True)
class OrderBuckets:
    """Split points that cut an order column into ranges of similar size."""

    splits: tuple[float, ...] = ()

    @property
    def count(self) -> int:
        return len(self.splits) + 1

    @classmethod
    def single(cls) -> "OrderBuckets":
        return cls(())

    @classmethod
    def from_data(cls, df: DataFrame, column: str, buckets: int,
                  relative_error: float | None = None) -> "OrderBuckets":
        """Draw split points from approximate quantiles of ``column``.

        Reads one column in a single aggregation pass; only the split points
        (fewer than ``MAX_BUCKETS``) come back to the driver.  The relative
        error is at least ``MIN_RELATIVE_ERROR`` so the per-task sketches stay
        small however many ranges are asked for; a split point off by a few
        ranges only unbalances them slightly.
        """
        buckets = max(1, min(int(buckets), MAX_BUCKETS))
        if buckets == 1:
            return cls.single()
        probs = [i / buckets for i in range(1, buckets)]
        err = relative_error if relative_error is not None else max(
            1.0 / (4 * buckets), MIN_RELATIVE_ERROR)
        values = (df.select(F.col(column).cast("double").alias("_q"))
                  .stat.approxQuantile("_q", probs, err))
        splits = sorted({v for v in values if v is not None and not math.isnan(v)})
        return cls(tuple(splits))

    def assign(self, df: DataFrame, column: str, out: str = BUCKET) -> DataFrame:
        """Add ``out``: the index of the range holding ``column`` (JVM-side search)."""
        if not self.splits:
            return df.withColumn(out, F.lit(0))
        from pyspark.ml.feature import Bucketizer

        tmp_in, tmp_out = f"{out}_in", f"{out}_out"
        bucketizer = Bucketizer(splits=[-math.inf, *self.splits, math.inf],
                                inputCol=tmp_in, outputCol=tmp_out, handleInvalid="keep")
        staged = df.withColumn(tmp_in, F.col(column).cast("double"))
        return (bucketizer.transform(staged)
                .withColumn(out, F.col(tmp_out).cast("int"))
                .drop(tmp_in, tmp_out))


def default_bucket_count(df: DataFrame) -> int:
    """Twice the shuffle partition count, so buckets spread evenly over tasks."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, min(2 * parts, MAX_BUCKETS))


def ensure_buckets(df: DataFrame, order_col: str, buckets: OrderBuckets | None,
                   out: str = BUCKET) -> DataFrame:
    """Add the range bucket of ``order_col`` unless present (split points from the data when not given)."""
    if out in df.columns:
        return df
    if buckets is None:
        buckets = OrderBuckets.from_data(df, order_col, default_bucket_count(df))
    return buckets.assign(df, order_col, out)


@dataclass(frozen=True)
class Running:
    """One running measure of a key, in order.

    kind is ``sum``, ``max``, ``min``, ``count`` (non-null values, or rows when
    ``source`` is None) -- all including the current row -- or ``prev``, the
    previous row's value of the key, or ``max_before``, the largest value of its
    earlier rows (both null for the key's first row).
    """

    name: str
    kind: str
    source: Column | str | None = None


def _source_expr(m: Running) -> Column:
    if m.kind == "count":
        if m.source is None:
            return F.lit(1).cast("bigint")
        src = F.col(m.source) if isinstance(m.source, str) else m.source
        return F.when(src.isNotNull(), F.lit(1).cast("bigint"))
    src = F.col(m.source) if isinstance(m.source, str) else m.source
    if m.kind == "sum":
        return src.cast("bigint")
    return src


def keyed_running(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  measures: Sequence[Running], buckets: OrderBuckets | None = None,
                  bucket_col: str = BUCKET, initial: DataFrame | None = None) -> DataFrame:
    """Add running measures per key over rows ordered by ``order``.

    Keys are compared exactly; a null key is a key of its own.  The order
    columns must be non-null and unique together.  The result keeps
    ``bucket_col`` and is hash-partitioned by it, so later windows over
    ``bucket_col`` (and any key within it) need no further shuffle.

    ``initial`` optionally holds state carried in from earlier input (one row
    per key: the keys and one column per measure name, holding that measure's
    value over the earlier input); it acts as a range before all of ``df``.
    """
    keys, order = list(keys), list(order)
    data = ensure_buckets(df, order[0], buckets, bucket_col)
    src_names = [f"_src_{i}" for i in range(len(measures))]
    data = data.withColumns({n: _source_expr(m) for n, m in zip(src_names, measures)})

    # Hash aggregates can compare a number, but not a struct, which would sort all rows first.
    place = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    summary_aggs = []
    for n, m in zip(src_names, measures):
        if m.kind in ("sum", "count"):
            summary_aggs.append(F.sum(n).alias(n))
        elif m.kind in ("max", "max_before"):
            summary_aggs.append(F.max(n).alias(n))
        elif m.kind == "min":
            summary_aggs.append(F.min(n).alias(n))
        elif m.kind == "prev":
            summary_aggs.append(F.max_by(n, place).alias(n))
        else:
            raise ValueError(f"unknown running kind {m.kind!r}")
    summary = data.groupBy(bucket_col, *keys).agg(*summary_aggs)
    if initial is not None:
        seed = initial.select(F.lit(-1).alias(bucket_col), *keys,
                              *[F.col(m.name).alias(n) for n, m in zip(src_names, measures)])
        summary = summary.unionByName(seed)

    by_key = Window.partitionBy(*keys).orderBy(bucket_col)
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    carried = []
    for n, m in zip(src_names, measures):
        if m.kind in ("sum", "count"):
            carried.append(F.sum(n).over(before).alias(n))
        elif m.kind in ("max", "max_before"):
            carried.append(F.max(n).over(before).alias(n))
        elif m.kind == "min":
            carried.append(F.min(n).over(before).alias(n))
        else:
            carried.append(F.lag(n).over(by_key).alias(n))
    carry = (summary
             .select(bucket_col, *keys, *carried,
                     F.lag(bucket_col).over(by_key).isNotNull().alias("_has_prior"))
             .where(F.col("_has_prior") & (F.col(bucket_col) >= 0))
             .drop("_has_prior")
             .withColumn("_carry", F.lit(True)))

    combined = (data.withColumn("_carry", F.lit(False))
                .unionByName(carry, allowMissingColumns=True)
                .repartition(bucket_col))
    in_slice = Window.partitionBy(bucket_col, *keys).orderBy(
        *[F.col(o).asc_nulls_first() for o in order])
    upto = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outs = {}
    for n, m in zip(src_names, measures):
        if m.kind in ("sum", "count"):
            outs[m.name] = F.sum(n).over(upto)
        elif m.kind == "max":
            outs[m.name] = F.max(n).over(upto)
        elif m.kind == "min":
            outs[m.name] = F.min(n).over(upto)
        elif m.kind == "max_before":
            outs[m.name] = F.max(n).over(in_slice.rowsBetween(Window.unboundedPreceding, -1))
        else:
            outs[m.name] = F.lag(n).over(in_slice)
    for m in measures:
        if m.kind == "count":
            outs[m.name] = F.coalesce(outs[m.name], F.lit(0).cast("bigint"))
    return (combined.withColumns(outs)
            .where(~F.col("_carry"))
            .drop("_carry", *src_names))


def shared_running_max(df: DataFrame, order: Sequence[str], value: str,
                       out: str, prior_source: DataFrame | None = None,
                       bucket_col: str = BUCKET) -> DataFrame:
    """Add ``out``: the highest ``value`` among rows of *any* key that come
    strictly earlier in ``order`` (null for the first row).

    ``df`` must carry ``bucket_col``.  The in-bucket part is a window over the
    bucket; the part from earlier buckets is a prefix maximum over per-bucket
    maxima, at most ``MAX_BUCKETS`` rows, broadcast to every task.
    ``prior_source`` (default ``df``) supplies those maxima; pass the input of
    an earlier stage so the maxima come from a cheap partial aggregate.
    """
    src = prior_source if prior_source is not None else df
    per_bucket = src.groupBy(bucket_col).agg(F.max(value).alias("_bucket_max"))
    prior = per_bucket.select(
        bucket_col,
        F.max("_bucket_max").over(
            Window.orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_prior_max"))
    earlier = (Window.partitionBy(bucket_col).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    return (df.withColumn("_in_bucket_max", F.max(value).over(earlier))
            .join(F.broadcast(prior), bucket_col, "left")
            .withColumn(out, F.greatest("_in_bucket_max", "_prior_max"))
            .drop("_in_bucket_max", "_prior_max"))
