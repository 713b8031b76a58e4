"""Compare a Spark DataFrame with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb

TABLES = ("sensor_messages", "sensor_log_lines", "text_lines", "pair_events")


def connect(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return int(v)
    return v


def _sorted(rows):
    return sorted((norm(tuple(r)) for r in rows), key=repr)


def duck_result(base_dir: str, sql: str):
    con = connect(base_dir)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, _sorted(res.fetchall())


def assert_matches_sql(df, base_dir: str, sql: str) -> None:
    cols, expected = duck_result(base_dir, sql)
    assert df.columns == cols
    actual = _sorted(df.collect())
    assert len(actual) == len(expected)
    if actual != expected:
        missing = set(map(repr, expected)) - set(map(repr, actual))
        extra = set(map(repr, actual)) - set(map(repr, expected))
        raise AssertionError(f"rows differ; missing {sorted(missing)[:3]} extra {sorted(extra)[:3]}")
