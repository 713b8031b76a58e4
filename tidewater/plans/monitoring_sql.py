"""Reference SQL (DuckDB dialect) for the monitoring jobs, used by the tests."""

from tidewater.plans.gauge_sql import SENSOR_FILE_INGEST_SQL, SENSOR_INGEST_SQL, TOPIC_READINGS_CTE

GAUGE_GAPS_SQL = f"""WITH {TOPIC_READINGS_CTE},
p AS (
  SELECT id, ts * 1000 AS t_ms,
         lag(ts * 1000) OVER (PARTITION BY id ORDER BY ts, seq) AS prev_ms
  FROM readings
)
SELECT id, prev_ms AS gap_start_ms, t_ms AS gap_end_ms, t_ms - prev_ms AS gap_ms
FROM p WHERE t_ms - prev_ms > 60000"""

DELIVERY_DELAY_SUMMARY_SQL = f"""WITH {TOPIC_READINGS_CTE},
d AS (SELECT kafka_partition, epoch_us(kafka_timestamp) - ts * 1000000 AS delay FROM readings)
SELECT kafka_partition,
  CASE WHEN delay < 0 THEN 'negative'
       WHEN delay < 1000000 THEN 'under_1s'
       WHEN delay < 10000000 THEN '1s_to_10s'
       WHEN delay < 600000000 THEN '10s_to_10min'
       WHEN delay < 3600000000 THEN '10min_to_1h'
       ELSE '1h_or_more' END AS delay_class,
  count(*) AS records
FROM d GROUP BY 1, 2"""

GAUGE_DAILY_LEVELS_SQL = f"""WITH {TOPIC_READINGS_CTE}
SELECT id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day, min(height) AS min_height,
       max(height) AS max_height, CAST(sum(height) AS BIGINT) AS height_sum, count(*) AS readings
FROM readings GROUP BY 1, 2"""

GAUGE_HISTORY_SQL = f"""WITH live AS ({SENSOR_INGEST_SQL}), logged AS ({SENSOR_FILE_INGEST_SQL})
SELECT id, ts, height, CAST(sum(t) AS BIGINT) AS topic_count, CAST(sum(f) AS BIGINT) AS file_count
FROM (SELECT id, ts, height, 1 AS t, 0 AS f FROM live
      UNION ALL SELECT id, ts, height, 0, 1 FROM logged)
GROUP BY id, ts, height"""

WATERMARK_DELAY_PROFILE_SQL = f"""WITH live AS ({SENSOR_INGEST_SQL}),
b AS (SELECT topic, kafka_partition, greatest(0, coalesce(max(ts) OVER (
        PARTITION BY topic, kafka_partition ORDER BY kafka_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts, 0)) AS behind_s
      FROM live)
SELECT topic, kafka_partition, count(*) AS readings, count(*) FILTER (behind_s > 0) AS behind,
       quantile_disc(behind_s, 0.9) AS p90_s, quantile_disc(behind_s, 0.99) AS p99_s,
       quantile_disc(behind_s, 0.999) AS p999_s, max(behind_s) AS max_s
FROM b GROUP BY topic, kafka_partition"""
