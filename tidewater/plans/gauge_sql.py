"""Reference SQL (DuckDB dialect) for the gauge jobs, used by the tests.

Each constant states what one job returns, written the plain way: windows
over the whole input in ``seq`` order.  The Spark jobs compute the same rows
in a way that scales; the tests run both on small tables and compare.
Tables are referred to by name (``sensor_messages``, ``sensor_log_lines``).
"""

# Readings of the topic: first delivery of each record, valid payloads only.
TOPIC_READINGS_CTE = """
topic_records AS (
  SELECT msg_seq AS seq, topic, kafka_partition, kafka_offset, kafka_timestamp, value
  FROM sensor_messages
  QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset
                             ORDER BY msg_seq) = 1
),
topic_decoded AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) END AS txt
  FROM topic_records
),
topic_fields AS (
  SELECT *, string_split(txt, ',') AS f FROM topic_decoded
),
topic_checked AS (
  SELECT *,
    CASE
      WHEN txt IS NULL THEN 'not_utf8'
      WHEN len(f) < 3 THEN 'too_few_fields'
      WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR try_cast(f[2] AS BIGINT) IS NULL
        THEN 'bad_ts'
      WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+') OR try_cast(f[3] AS INTEGER) IS NULL
        THEN 'bad_height'
    END AS reason
  FROM topic_fields
),
readings AS (
  SELECT seq, topic, kafka_partition, kafka_offset, kafka_timestamp, f[1] AS id,
         try_cast(f[2] AS BIGINT) AS ts, try_cast(f[3] AS INTEGER) AS height
  FROM topic_checked WHERE reason IS NULL
)"""

# Readings of the landing-folder log files: each (path, line_no) once, one
# trailing carriage return removed, valid lines only.
FILE_READINGS_CTE = """
file_lines AS (
  SELECT DISTINCT path, line_no,
         CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS txt
  FROM sensor_log_lines
),
file_fields AS (SELECT *, string_split(txt, ',') AS f FROM file_lines),
file_readings AS (
  SELECT path, line_no, f[1] AS id, try_cast(f[2] AS BIGINT) AS ts,
         try_cast(f[3] AS INTEGER) AS height
  FROM file_fields
  WHERE len(f) >= 3
    AND regexp_full_match(f[2], '[+-]?[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[3], '[+-]?[0-9]+') AND try_cast(f[3] AS INTEGER) IS NOT NULL
)"""

SENSOR_INGEST_SQL = f"""WITH {TOPIC_READINGS_CTE}
SELECT seq, topic, kafka_partition, kafka_offset, id, ts, height,
       make_timestamp(ts * 1000000) AS event_time
FROM readings"""

SENSOR_QUARANTINE_SQL = f"""WITH {TOPIC_READINGS_CTE}
SELECT seq, topic, kafka_partition, kafka_offset, reason, value
FROM topic_checked WHERE reason IS NOT NULL"""

SENSOR_REJECT_SUMMARY_SQL = f"""WITH {TOPIC_READINGS_CTE}
SELECT kafka_partition, reason, count(*) AS rejected
FROM topic_checked WHERE reason IS NOT NULL
GROUP BY kafka_partition, reason"""

REDELIVERY_COUNTS_SQL = """
SELECT topic, kafka_partition, kafka_offset, count(*) AS deliveries,
       min(msg_seq) AS first_seq, max(msg_seq) AS last_seq
FROM sensor_messages
GROUP BY topic, kafka_partition, kafka_offset
HAVING count(*) > 1"""


def _alarm_sql(delay_ms: int) -> str:
    return f"""WITH {TOPIC_READINGS_CTE},
stamped AS (
  SELECT id, seq, ts, height,
         max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - {delay_ms} AS wm_before,
         lag(height) OVER (PARTITION BY id ORDER BY seq) AS prev_height
  FROM readings
),
anchors AS (
  SELECT id, seq, wm_before, ts * 1000 + 5000 AS deadline_ms
  FROM stamped WHERE prev_height IS NULL OR height <= prev_height
),
nx AS (
  SELECT *, lead(seq) OVER (PARTITION BY id ORDER BY seq) AS next_seq,
            lead(wm_before) OVER (PARTITION BY id ORDER BY seq) AS next_wm
  FROM anchors
)
SELECT id, seq AS anchor_seq, deadline_ms FROM nx
WHERE next_seq IS NULL
   OR (next_wm >= deadline_ms AND (wm_before IS NULL OR next_wm > wm_before))"""


RISING_ALARM_SQL = _alarm_sql(1)
RISING_ALARM_PUNCTUATED_SQL = _alarm_sql(0)

ALARM_COUNT_PER_SENSOR_DAY_SQL = f"""WITH alarms AS ({RISING_ALARM_SQL})
SELECT id, CAST(make_timestamp(deadline_ms * 1000) AS DATE) AS day, count(*) AS alarms
FROM alarms GROUP BY 1, 2"""

MAP_WITH_STATE_SQL = f"""WITH {TOPIC_READINGS_CTE}
SELECT seq, id, ts, height,
       CAST(sum(height) OVER (PARTITION BY id ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS height_total
FROM readings"""

# The median of a reading and the gauge's two before it; the first two keep their height.
DESPIKE_LEVELS_SQL = f"""WITH {TOPIC_READINGS_CTE},
b AS (
  SELECT *, lag(height) OVER w AS h1, lag(height, 2) OVER w AS h2
  FROM readings WINDOW w AS (PARTITION BY id ORDER BY seq)
)
SELECT seq, id, ts, height,
       CASE WHEN h2 IS NULL THEN height
            ELSE greatest(least(height, h1), least(greatest(height, h1), h2)) END AS level
FROM b"""

# Size 5 s, delay 3 s, lateness 2 s.
LATE_CLASSIFY_SQL = f"""WITH {TOPIC_READINGS_CTE},
c AS (
  SELECT seq, id, ts, height,
         max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - 3000 AS wm_before_ms,
         CAST(floor(ts * 1000 / 5000) * 5000 AS BIGINT) AS window_start_ms
  FROM readings
)
SELECT seq, id, ts, height, wm_before_ms, window_start_ms,
  CASE WHEN wm_before_ms IS NULL OR wm_before_ms < window_start_ms + 4999 THEN 'on_time'
       WHEN wm_before_ms < window_start_ms + 4999 + 2000 THEN 'late'
       ELSE 'dropped' END AS late_class
FROM c"""

LATE_CLASSIFY_OUT_SQL = f"""SELECT seq, id, ts, wm_before_ms, window_start_ms, late_class
FROM ({LATE_CLASSIFY_SQL})"""

LATE_DROP_SQL = f"""SELECT id, window_start_ms, window_start_ms + 5000 AS window_end_ms,
  count(*) AS reading_count, CAST(sum(height) AS BIGINT) AS height_sum
FROM ({LATE_CLASSIFY_SQL}) WHERE late_class = 'on_time'
GROUP BY id, window_start_ms"""

LATE_SIDE_OUTPUT_SQL = f"""SELECT seq, id, ts, height
FROM ({LATE_CLASSIFY_SQL}) WHERE late_class = 'dropped'"""

LATE_DATA_SUMMARY_SQL = f"""SELECT id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day,
  count(*) FILTER (WHERE late_class = 'on_time') AS on_time,
  count(*) FILTER (WHERE late_class = 'late') AS late,
  count(*) FILTER (WHERE late_class = 'dropped') AS dropped
FROM ({LATE_CLASSIFY_SQL}) GROUP BY 1, 2"""

ALLOWED_LATENESS_SQL = f"""WITH lc AS ({LATE_CLASSIFY_SQL}),
kept AS (SELECT * FROM lc WHERE late_class <> 'dropped'),
regular AS (
  SELECT id, window_start_ms, window_start_ms + 5000 AS window_end_ms,
         CAST(NULL AS BIGINT) AS trigger_seq, count(*) AS reading_count,
         list_sort(list(seq)) AS seqs
  FROM kept WHERE late_class = 'on_time' GROUP BY id, window_start_ms
),
refire AS (
  SELECT l.id, l.window_start_ms, l.window_start_ms + 5000 AS window_end_ms,
         l.seq AS trigger_seq, count(*) AS reading_count, list_sort(list(k.seq)) AS seqs
  FROM kept l JOIN kept k
    ON k.id = l.id AND k.window_start_ms = l.window_start_ms AND k.seq <= l.seq
  WHERE l.late_class = 'late'
  GROUP BY l.id, l.window_start_ms, l.seq
)
SELECT * FROM regular UNION ALL SELECT * FROM refire"""

WINDOW_APPLY_SQL = f"""WITH {TOPIC_READINGS_CTE},
c AS (
  SELECT seq, id, ts, height,
         max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - 1 AS wm,
         CAST(floor(ts * 1000 / 5000) * 5000 AS BIGINT) AS ws
  FROM readings
)
SELECT id, ws AS window_start_ms, ws + 5000 AS window_end_ms,
       list(seq ORDER BY seq) AS seqs, list(height ORDER BY seq) AS heights
FROM c WHERE wm IS NULL OR wm < ws + 4999
GROUP BY id, ws"""

WATERMARK_PERIODIC_SQL = f"""WITH {TOPIC_READINGS_CTE},
p AS (
  SELECT seq, ts, CAST(floor(epoch_us(kafka_timestamp) / 200000) AS BIGINT) AS period
  FROM readings
),
pm AS (SELECT period, max(ts * 1000) AS m FROM p GROUP BY period),
pp AS (
  SELECT period, max(m) OVER (ORDER BY period
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM pm
)
SELECT p.seq, make_timestamp(p.period * 200000) AS period_start,
       greatest(coalesce(pp.before, 0), 0) - 3000 AS wm_ms
FROM p JOIN pp USING (period)"""

WINDOW_TUMBLING_EVENT_SQL = f"""WITH {TOPIC_READINGS_CTE}
SELECT id, CAST(floor(ts * 1000 / 5000) * 5000 AS BIGINT) AS window_start_ms,
       CAST(floor(ts * 1000 / 5000) * 5000 AS BIGINT) + 5000 AS window_end_ms,
       count(*) AS reading_count, CAST(sum(height) AS BIGINT) AS height_sum
FROM readings GROUP BY 1, 2, 3"""

WINDOW_SLIDING_EVENT_SQL = f"""WITH {TOPIC_READINGS_CTE},
w AS (
  SELECT r.id, r.height, s.s AS window_start_ms
  FROM readings r,
       (SELECT unnest([CAST(floor(r.ts * 1000 / 2000) * 2000 AS BIGINT),
                       CAST(floor(r.ts * 1000 / 2000) * 2000 AS BIGINT) - 2000]) AS s) s
  WHERE r.ts * 1000 >= s.s AND r.ts * 1000 < s.s + 3000
)
SELECT id, window_start_ms, window_start_ms + 3000 AS window_end_ms,
       count(*) AS reading_count, CAST(sum(height) AS BIGINT) AS height_sum
FROM w GROUP BY id, window_start_ms"""

WINDOW_SESSION_SQL = f"""WITH {TOPIC_READINGS_CTE},
o AS (
  SELECT id, seq, ts,
         CASE WHEN lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) IS NULL
                OR ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) > 5
              THEN 1 ELSE 0 END AS is_start
  FROM readings
),
g AS (
  SELECT *, sum(is_start) OVER (PARTITION BY id ORDER BY ts, seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o
)
SELECT id, min(ts) * 1000 AS session_start_ms, max(ts) * 1000 + 5000 AS session_end_ms,
       count(*) AS reading_count, list_sort(list(seq)) AS seqs
FROM g GROUP BY id, sid"""

WINDOW_REDUCE_SQL = f"""WITH {TOPIC_READINGS_CTE}
SELECT id, make_timestamp(CAST(floor(ts / 3600) * 3600 AS BIGINT) * 1000000) AS window_start,
       max(height) AS max_height, count(*) AS reading_count
FROM readings GROUP BY 1, 2"""


def _sink_line(expr: str) -> str:
    return f"""WITH {TOPIC_READINGS_CTE}
SELECT {expr} FROM readings"""


SINK_KAFKA_SQL = _sink_line(
    "seq, id || ',' || CAST(ts AS VARCHAR) || ',' || CAST(height AS VARCHAR) AS value")

SINK_LABELLED_SQL = _sink_line(
    "seq, 'sensor>>>> WaterSensor(' || id || ',' || CAST(ts AS VARCHAR) || ','"
    " || CAST(height AS VARCHAR) || ')' AS line")

SINK_JDBC_SQL = _sink_line("seq, id, ts, height")

SINK_SEARCH_INDEX_SQL = _sink_line(
    "'ws' AS index_name, 'readingData' AS doc_type, "
    "topic || '-' || CAST(kafka_partition AS VARCHAR) || '-' || CAST(kafka_offset AS VARCHAR)"
    " AS doc_id, "
    "CAST(json_object('data', 'WaterSensor(' || id || ',' || CAST(ts AS VARCHAR) || ','"
    " || CAST(height AS VARCHAR) || ')') AS VARCHAR) AS source")

SINK_REDIS_HASH_SQL = f"""WITH {TOPIC_READINGS_CTE}
SELECT 'sensor' AS hash_name, id AS field,
       arg_max(id || ',' || CAST(ts AS VARCHAR) || ',' || CAST(height AS VARCHAR), seq) AS value
FROM readings GROUP BY id"""

THRESHOLD_ROUTER_SQL = f"""WITH {FILE_READINGS_CTE}
SELECT path, line_no,
       CASE WHEN height > 5 THEN 'height' ELSE 'main' END AS channel,
       CASE WHEN height > 5 THEN NULL ELSE '水位高度 = ' || CAST(height AS VARCHAR) END
         AS main_text,
       CASE WHEN height > 5 THEN height END AS side_height
FROM file_readings"""

SENSOR_FILE_QUARANTINE_SQL = f"""WITH {FILE_READINGS_CTE},
file_checked AS (
  SELECT l.path, l.line_no, s.line,
    CASE
      WHEN len(f) < 3 THEN 'too_few_fields'
      WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR try_cast(f[2] AS BIGINT) IS NULL
        THEN 'bad_ts'
      WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+') OR try_cast(f[3] AS INTEGER) IS NULL
        THEN 'bad_height'
    END AS reason
  FROM file_fields l
  JOIN (SELECT DISTINCT path, line_no, line FROM sensor_log_lines) s USING (path, line_no)
)
SELECT path, line_no, line, reason FROM file_checked WHERE reason IS NOT NULL"""

SENSOR_FILE_INGEST_SQL = f"""WITH {FILE_READINGS_CTE}
SELECT path, line_no, id, ts, height, make_timestamp(ts * 1000000) AS event_time FROM file_readings"""

SQL_QUERY_SQL = f"""WITH {FILE_READINGS_CTE}
SELECT id, ts, height FROM file_readings"""

TABLE_SELECT_SQL = f"""WITH {FILE_READINGS_CTE}
SELECT id FROM file_readings"""

TABLE_PICK_FIELDS_SQL = f"""WITH {FILE_READINGS_CTE}
SELECT ts FROM file_readings"""
