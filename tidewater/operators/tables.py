"""Relational views over streams: SQL and table expressions.

A stream's rows are exposed as a table with one column per field; queries
then run through Spark's own parser and optimizer.  An insert-only query
stays an append-only stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def sql_over(df: DataFrame, query: str, name: str = "t") -> DataFrame:
    """Run ``query`` with ``{name}`` bound to ``df`` (no global view is left behind)."""
    return df.sparkSession.sql(query, **{name: df})


def select_all(df: DataFrame) -> DataFrame:
    """``select *`` over the table view of ``df``."""
    return sql_over(df, "SELECT * FROM {t}")


def table_select(df: DataFrame, *expressions: str) -> DataFrame:
    """Project by expression strings, as a table expression does."""
    return df.selectExpr(*expressions)


def pick_fields(df: DataFrame, *names: str) -> DataFrame:
    """Keep only the named fields while turning rows into a table."""
    return df.select(*names)


def to_append_rows(df: DataFrame, schema) -> DataFrame:
    """Cast a table to a typed row shape (for writing it as an append stream)."""
    return df.to(schema)
