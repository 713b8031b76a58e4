"""Reference SQL (DuckDB dialect) for the keyed-event jobs, used by the tests.

Written the plain way, with windows over each whole key; tables are referred
to by name (``pair_events``, ``text_lines``, ``sensor_log_lines``).
"""


def _rolling(agg: str, cast: str = "") -> str:
    expr = (f"{agg}(value) OVER (PARTITION BY key ORDER BY seq "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
    return f"CAST({expr} AS {cast})" if cast else expr


ROLLING_SUM_SQL = f"""SELECT seq, key, value, {_rolling('sum', 'BIGINT')} AS rolling_sum
FROM pair_events"""

ROLLING_MAX_SQL = f"""SELECT seq, key, {_rolling('max')} AS rolling_max FROM pair_events"""

ROLLING_MIN_SQL = f"""SELECT seq, key, {_rolling('min')} AS rolling_min FROM pair_events"""

ROLLING_REDUCE_SQL = """SELECT seq, key,
  count(*) OVER (PARTITION BY key ORDER BY seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fold_count,
  CAST(sum(value) OVER (PARTITION BY key ORDER BY seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS fold_sum
FROM pair_events"""

_SECOND = "substring(key, 2, 1)"

SPLIT_TAGS_SQL = f"""SELECT seq, key, value,
  CASE WHEN {_SECOND} = 'a' THEN ['a', 'aa']
       WHEN {_SECOND} = 'b' THEN ['b', 'bb']
       ELSE ['c', 'cc'] END AS tags
FROM pair_events"""

SELECT_TAGS_SQL = f"""SELECT seq, key, value FROM pair_events
WHERE {_SECOND} IS NULL OR {_SECOND} <> 'a'"""

FILTER_ROWS_SQL = """SELECT seq, key, value FROM pair_events WHERE value % 2 = 0"""

UDF_MAP_SQL = """SELECT seq, CAST(value AS BIGINT) * 2 AS doubled,
  struct_pack(first := value, second := value) AS pair
FROM pair_events"""

CONNECT_STREAMS_SQL = """
SELECT 1 AS side, seq, value AS int_value, CAST(NULL AS VARCHAR) AS str_value FROM pair_events
UNION ALL
SELECT 2 AS side, line_id AS seq, CAST(NULL AS INTEGER) AS int_value, line AS str_value
FROM text_lines WHERE starts_with(source, 'feed://')"""

CO_PROCESS_SQL = f"""
SELECT seq, 'key1 = ' || key AS text FROM pair_events WHERE {_SECOND} = 'a'
UNION ALL
SELECT seq, 'key2 = ' || key AS text FROM pair_events WHERE {_SECOND} = 'b'"""

UNION_TWO_SQL = """
SELECT CAST(value AS VARCHAR) AS value FROM pair_events
UNION ALL SELECT line AS value FROM text_lines"""

UNION_MANY_SQL = """
SELECT key AS value FROM pair_events
UNION ALL SELECT line AS value FROM text_lines
UNION ALL SELECT line AS value FROM sensor_log_lines"""
