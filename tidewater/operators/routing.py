"""Projections, filters, routing, side outputs and merging of streams.

Routes and channels are columns: a row carries its route names (``tags``) or
its ``channel``, and each output is a filter of the one DataFrame, so every
branch comes from a single read.  Two-sided operators tag each row with its
``side`` and keep each side's own type in its own column.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.parsing import canonical_int

# Route names by the second character of the key, and the default route.
ROUTE_A = ("a", "aa")
ROUTE_B = ("b", "bb")
ROUTE_DEFAULT = ("c", "cc")

# Text of a main-channel reading of the threshold router: "water level = <h>".
MAIN_TEXT_PREFIX = "水位高度 = "


def key_by(df: DataFrame, *keys: str, partitions: int | None = None) -> DataFrame:
    """Bring rows with equal keys together (rows unchanged).

    Grouped operators do this themselves; use it only before per-partition
    user code that needs a whole key in one partition.
    """
    if partitions:
        return df.repartition(partitions, *keys)
    return df.repartition(*keys)


def flat_map(df: DataFrame, array_col: Column, name: str = "value",
             keep: Sequence[str] = (), position: str | None = None) -> DataFrame:
    """One row per element of ``array_col`` (zero rows for an empty array)."""
    if position:
        return df.select(*keep, F.posexplode(array_col).alias(position, name))
    return df.select(*keep, F.explode(array_col).alias(name))


def typed_records(df: DataFrame, schema) -> DataFrame:
    """Rename positional fields and cast them to a record schema."""
    return df.toDF(*schema.fieldNames()).to(schema)


def route_tags(key: Column) -> Column:
    """Route names from the key's second code point (case-sensitive, untrimmed).

    Keys shorter than two code points, and null keys, take the default route.
    """
    second = F.substring(key, 2, 1)

    def names(pair):
        return F.array(*[F.lit(n) for n in pair])

    return (F.when(second == F.lit("a"), names(ROUTE_A))
            .when(second == F.lit("b"), names(ROUTE_B))
            .otherwise(names(ROUTE_DEFAULT)))


def split_tags(events: DataFrame, key: str = "key") -> DataFrame:
    """Add ``tags``: the route names of each row."""
    return events.withColumn("tags", route_tags(F.col(key)))


def select_tags(tagged: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows routed to any of ``names``, each once."""
    wanted = F.array(*[F.lit(n) for n in names])
    return tagged.where(F.arrays_overlap(F.col("tags"), wanted))


def filter_even(events: DataFrame, value: str = "value") -> DataFrame:
    """Rows whose value is even (``%`` keeps the sign, so -4 % 2 == 0); nulls drop."""
    return events.where((F.col(value) % F.lit(2)) == F.lit(0))


def threshold_router(readings: DataFrame, threshold: int = 5) -> DataFrame:
    """Send each reading to exactly one channel.

    ``height > threshold`` goes to channel ``height`` carrying only the height;
    any other reading goes to ``main`` as text.
    """
    high = F.col("height") > F.lit(int(threshold))
    return readings.select(
        "*",
        F.when(high, F.lit("height")).otherwise(F.lit("main")).alias("channel"),
        F.when(~high, F.concat(F.lit(MAIN_TEXT_PREFIX), canonical_int(F.col("height"))))
        .alias("main_text"),
        F.when(high, F.col("height")).alias("side_height"))


def channel(routed: DataFrame, name: str) -> DataFrame:
    """One channel of a routed DataFrame."""
    return routed.where(F.col("channel") == F.lit(name))


def connect(left: DataFrame, right: DataFrame, left_value: str, right_value: str,
            left_seq: str, right_seq: str) -> DataFrame:
    """Pair two streams of different types into one; nothing is matched.

    Output: side (1 or 2), seq, and one value column per side, null on the
    other side's rows.
    """
    lt = left.schema[left_value].dataType
    rt = right.schema[right_value].dataType
    a = left.select(F.lit(1).alias("side"), F.col(left_seq).cast("bigint").alias("seq"),
                    F.col(left_value).alias("left_value"),
                    F.lit(None).cast(rt).alias("right_value"))
    b = right.select(F.lit(2).alias("side"), F.col(right_seq).cast("bigint").alias("seq"),
                     F.lit(None).cast(lt).alias("left_value"),
                     F.col(right_value).alias("right_value"))
    return a.unionByName(b)


def co_process(first: DataFrame, second: DataFrame, on_first, on_second) -> DataFrame:
    """Apply one handler per side and merge the outputs.

    Each handler maps its side's DataFrame to output rows (it may emit zero or
    more rows per input by exploding), and both outputs must share a schema.
    """
    return on_first(first).unionByName(on_second(second))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Merge same-typed streams, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def as_text(df: DataFrame, column: str, out: str = "value") -> DataFrame:
    """One text column; integers use canonical decimal, null stays null."""
    dtype = df.schema[column].dataType.simpleString()
    if dtype in ("tinyint", "smallint", "int", "bigint"):
        return df.select(canonical_int(F.col(column)).alias(out))
    return df.select(F.col(column).cast("string").alias(out))
