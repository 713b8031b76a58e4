"""Per-key state exposed as columns: running aggregates in arrival order.

Each function emits one row per input row, as a keyed streaming operator
does, and groups by key exactly (case, spaces and Unicode form matter; a null
key is a key of its own).  Sums are 64-bit and never wrap.  The work is split
by ranges of the order column, so a key holding much of the input does not
end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordered import BUCKET, OrderBuckets, Running, keyed_running


def running_total(readings: DataFrame, buckets: OrderBuckets | None = None) -> DataFrame:
    """Readings unchanged, plus ``height_total``: the gauge's height sum so far."""
    out = keyed_running(readings, ["id"], ["seq"],
                        [Running("height_total", "sum", "height")], buckets)
    return out.select("seq", "id", "ts", "height", "height_total")


def rolling(events: DataFrame, kind: str, key: str = "key", value: str = "value",
            order: str = "seq", out: str | None = None,
            buckets: OrderBuckets | None = None) -> DataFrame:
    """Add the key's running ``sum``/``max``/``min`` of ``value`` (nulls skipped).

    The result is null while the key has no non-null value yet.
    """
    name = out or f"rolling_{kind}"
    return keyed_running(events, [key], [order], [Running(name, kind, value)],
                         buckets).drop(BUCKET)


def rolling_reduce(events: DataFrame, key: str = "key", value: str = "value",
                   order: str = "seq", buckets: OrderBuckets | None = None) -> DataFrame:
    """Left fold per key that concatenates the key and adds the values.

    The folded key is the key repeated ``fold_count`` times, so it is reported
    by that count (its text grows with the key's history).  ``fold_sum`` is
    the sum of non-null values so far, null while there is none.
    """
    return (keyed_running(events, [key], [order],
                          [Running("fold_count", "count"),
                           Running("fold_sum", "sum", value)], buckets)
            .drop(BUCKET))


def fold_key_text(key_col: str = "key", count_col: str = "fold_count"):
    """The folded key text itself, for when it is small enough to show."""
    return F.repeat(F.col(key_col), F.col(count_col).cast("int"))


def group_sum(events: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """One final 64-bit sum per key (partial sums before the shuffle)."""
    return events.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias("sum"))
