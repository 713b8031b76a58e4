"""Bounded inputs built from rows in the program: scalars, tuples and records.

A record type's fields become named, typed columns; fields may be null, as a
record constructed with no values has them.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READING_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("height", T.IntegerType()),
])

PERSON_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])


def from_rows(spark: SparkSession, rows: Iterable, schema: T.StructType | str) -> DataFrame:
    """A DataFrame of the given rows with a declared schema (never inferred)."""
    return spark.createDataFrame(list(rows), schema)


def from_values(spark: SparkSession, values: Iterable, data_type: T.DataType,
                name: str = "value") -> DataFrame:
    """One column of scalars."""
    schema = T.StructType([T.StructField(name, data_type)])
    return spark.createDataFrame([(v,) for v in values], schema)
