"""Reference SQL (DuckDB dialect) for gauge warnings and late windows, used by the tests.

Written the plain way, comparing every warning with every reading where that is simplest.
"""

from tidewater.plans.gauge_sql import LATE_CLASSIFY_SQL, RISING_ALARM_SQL, TOPIC_READINGS_CTE

HIGH_LEVEL_ALARM_SQL = f"""WITH {TOPIC_READINGS_CTE},
p AS (SELECT *, coalesce(lag(height) OVER (PARTITION BY id ORDER BY seq) > 5, false) AS was FROM readings),
e AS (SELECT *, lead(seq) OVER w AS end_seq, lead(kafka_timestamp) OVER w AS end_at
      FROM p WHERE (height > 5) <> was WINDOW w AS (PARTITION BY id ORDER BY seq))
SELECT id, seq AS start_seq, kafka_timestamp + INTERVAL 5 SECONDS AS due_at, end_seq,
       CASE WHEN end_at < kafka_timestamp + INTERVAL 5 SECONDS THEN 'deleted' ELSE 'fired' END AS outcome
FROM e WHERE height > 5"""

# Every gauge after every reading, from the gauge's first one on.
SILENT_GAUGE_ALARM_SQL = f"""WITH {TOPIC_READINGS_CTE},
n AS (SELECT seq, id, ts, max(ts) OVER (ORDER BY seq) AS newest FROM readings),
g AS (SELECT i.id, n.seq, n.newest,
             max(CASE WHEN n.id = i.id THEN n.ts END) OVER (PARTITION BY i.id ORDER BY n.seq) AS last
      FROM n, (SELECT DISTINCT id FROM readings) i),
f AS (SELECT *, CAST(newest AS HUGEINT) - last > 60 AS silent FROM g WHERE last IS NOT NULL),
c AS (SELECT *, lag(silent, 1, false) OVER (PARTITION BY id ORDER BY seq) AS was FROM f),
e AS (SELECT *, lead(seq) OVER (PARTITION BY id ORDER BY seq) AS back_seq FROM c WHERE silent <> was)
SELECT id, seq AS silent_seq, last AS last_ts, back_seq FROM e WHERE silent"""

ALARM_REVIEW_SQL = f"""WITH {TOPIC_READINGS_CTE},
alarms AS (SELECT a.*, r.ts AS from_ts, r.height AS from_height
           FROM ({RISING_ALARM_SQL}) a JOIN readings r ON r.seq = a.anchor_seq),
s AS (SELECT a.anchor_seq, r.height > lag(r.height, 1, a.from_height) OVER (
               PARTITION BY a.anchor_seq ORDER BY r.ts, r.seq) AS rises
      FROM alarms a JOIN readings r ON r.id = a.id AND r.ts > a.from_ts AND r.ts <= a.from_ts + 5),
v AS (SELECT anchor_seq, count(*) AS n, bool_and(rises) AS rising FROM s GROUP BY 1)
SELECT id, anchor_seq, deadline_ms, coalesce(n, 0) AS span_readings,
       CASE WHEN n IS NULL THEN 'silent' WHEN rising THEN 'rising' ELSE 'not_rising' END AS verdict
FROM alarms LEFT JOIN v USING (anchor_seq)"""

RISING_ALARM_STREAM_LATENCY_SQL = f"""WITH {TOPIC_READINGS_CTE},
w AS (SELECT seq, max(ts * 1000) OVER (ORDER BY seq) - 1 AS wm FROM readings),
b AS (SELECT seq, lag(wm) OVER (ORDER BY seq) AS wm_before FROM w),
f AS (SELECT a.id, a.anchor_seq, a.deadline_ms, min(w.seq) AS fired_seq
      FROM ({RISING_ALARM_SQL}) a JOIN b ON b.seq = a.anchor_seq
      LEFT JOIN w ON w.seq >= a.anchor_seq AND w.wm >= a.deadline_ms AND (b.wm_before IS NULL OR w.wm > b.wm_before)
      GROUP BY ALL)
SELECT id, anchor_seq, deadline_ms, anchor_seq // 1000000 AS anchor_batch, fired_seq,
       fired_seq // 1000000 AS emit_batch
FROM f"""

WINDOW_CORRECTIONS_SQL = f"""SELECT id, window_start_ms,
  count(*) FILTER (WHERE late_class <> 'dropped') AS published_count,
  CAST(coalesce(sum(height) FILTER (WHERE late_class <> 'dropped'), 0) AS BIGINT) AS published_sum,
  count(*) AS full_count, CAST(sum(height) AS BIGINT) AS full_sum
FROM ({LATE_CLASSIFY_SQL}) GROUP BY 1, 2 HAVING bool_or(late_class = 'dropped')"""

GAUGE_DAY_REPORT_SQL = f"""WITH c AS ({LATE_CLASSIFY_SQL}), a AS ({RISING_ALARM_SQL}),
u AS (SELECT id, CAST(floor(ts / 86400) AS BIGINT) * 86400 AS day_start, 1 AS r, height,
             CAST(height > 5 AS INT) AS h, CAST(late_class = 'dropped' AS INT) AS d, 0 AS a FROM c
      UNION ALL SELECT id, CAST(floor(deadline_ms / 86400000) AS BIGINT) * 86400, 0, NULL, 0, 0, 1 FROM a)
SELECT id, day_start, CAST(sum(r) AS BIGINT) AS readings, max(height) AS max_height, CAST(sum(h) AS BIGINT) AS high_readings,
       CAST(sum(d) AS BIGINT) AS dropped, CAST(sum(a) AS BIGINT) AS alarms
FROM u GROUP BY 1, 2"""

_HIGH_WATER_CTE = f"""{TOPIC_READINGS_CTE},
p AS (SELECT *, coalesce(lag(height) OVER (PARTITION BY id ORDER BY ts, seq) > 5, false) AS was FROM readings),
n AS (SELECT *, sum(CAST(height > 5 AND NOT was AS INT)) OVER (PARTITION BY id ORDER BY ts, seq) AS event FROM p),
high_water AS (
  SELECT id, arg_min(seq, (ts, seq)) AS start_seq, min(ts) AS start_ts, max(ts) AS end_ts, max(height) AS peak_height,
         arg_min(ts, (-height, ts, seq)) AS peak_ts, count(*) AS reading_count
  FROM n WHERE height > 5 GROUP BY id, event)"""

HIGH_WATER_EVENTS_SQL = f"WITH {_HIGH_WATER_CTE} SELECT * FROM high_water"

GAUGE_STATUS_BOARD_SQL = f"""WITH {_HIGH_WATER_CTE},
latest AS (SELECT id, max(ts) AS last_ts, arg_max(height, (ts, seq)) AS height FROM readings GROUP BY id),
h AS (SELECT id, arg_max(start_ts, (start_ts, start_seq)) AS high_since FROM high_water GROUP BY id),
s AS (SELECT DISTINCT id FROM ({SILENT_GAUGE_ALARM_SQL}) WHERE back_seq IS NULL),
a AS (SELECT id, max(deadline_ms) AS last_alarm_ms FROM ({RISING_ALARM_STREAM_LATENCY_SQL}) WHERE fired_seq IS NOT NULL GROUP BY id)
SELECT l.id, last_ts, height, CASE WHEN height > 5 THEN high_since END AS high_since, s.id IS NOT NULL AS silent, last_alarm_ms
FROM latest l LEFT JOIN h USING (id) LEFT JOIN s USING (id) LEFT JOIN a USING (id)"""

TOPIC_LOSS_REPORT_SQL = """WITH o AS (SELECT DISTINCT topic, kafka_partition, kafka_offset AS o FROM sensor_messages),
g AS (SELECT *, o - lag(o) OVER (PARTITION BY topic, kafka_partition ORDER BY o) - 1 AS gap FROM o)
SELECT topic, kafka_partition, min(o) AS first_offset, max(o) AS last_offset, count(*) AS records,
       CAST(coalesce(sum(gap), 0) AS DECIMAL(20, 0)) AS missing, count(*) FILTER (WHERE gap > 0) AS gaps
FROM g GROUP BY 1, 2"""


def late_window_state_size_sql(batch_seqs: int) -> str:
    """Every window compared with every batch."""
    return f"""WITH c AS (SELECT *, seq // {batch_seqs} AS batch FROM ({LATE_CLASSIFY_SQL})),
w AS (SELECT batch, CAST(max(max(ts * 1000)) OVER (ORDER BY batch) - 3000 AS BIGINT) AS watermark_ms FROM c GROUP BY batch)
SELECT w.batch, w.watermark_ms, count(DISTINCT (c.id, c.window_start_ms)) FILTER (WHERE c.id IS NOT NULL) AS open_windows,
       count(c.seq) AS held_readings
FROM w LEFT JOIN c ON c.batch <= w.batch AND c.late_class <> 'dropped' AND w.watermark_ms < c.window_start_ms + 6999
GROUP BY 1, 2"""


LATE_WINDOW_STATE_SIZE_SQL = late_window_state_size_sql(1_000_000)
