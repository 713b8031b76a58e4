"""Reference SQL (DuckDB dialect) for the level reports and the forecast, used by the tests."""

from tidewater.plans.gauge_sql import SENSOR_INGEST_SQL

HOURLY_MAX_RISE_SQL = f"""WITH readings AS ({SENSOR_INGEST_SQL}),
r AS (SELECT id, ts - ((ts % 3600) + 3600) % 3600 AS hour_start, ts, seq, height FROM readings),
m AS (SELECT id, hour_start, height - min(height) OVER (
        PARTITION BY id, hour_start ORDER BY ts, seq) AS rise FROM r)
SELECT id, hour_start, CAST(max(rise) AS BIGINT) AS max_rise, count(*) AS reading_count
FROM m GROUP BY 1, 2"""

DAILY_MEAN_LEVEL_SQL = f"""WITH readings AS ({SENSOR_INGEST_SQL}),
r AS (SELECT id, ts - ((ts % 86400) + 86400) % 86400 AS day_start, ts, seq, height FROM readings),
s AS (SELECT *, (height + lag(height) OVER w) * (ts - lag(ts) OVER w) AS area
      FROM r WINDOW w AS (PARTITION BY id, day_start ORDER BY ts, seq))
SELECT id, day_start,
       CASE WHEN max(ts) > min(ts) THEN CAST(sum(area) AS DOUBLE) / (2 * (max(ts) - min(ts)))
            ELSE CAST(sum(height) AS DOUBLE) / count(*) END AS mean_level,
       max(ts) - min(ts) AS covered_s, count(*) AS reading_count
FROM s GROUP BY 1, 2"""

GAUGE_TIME_GRID_SQL = f"""WITH readings AS ({SENSOR_INGEST_SQL}),
r AS (SELECT id, ts, arg_max(height, seq) AS height FROM readings GROUP BY id, ts),
s AS (SELECT id, ts, height, lead(ts) OVER w AS ts2, lead(height) OVER w AS height2
      FROM r WINDOW w AS (PARTITION BY id ORDER BY ts)),
g AS (SELECT *, unnest(range(ts - ((ts % 600) + 600) % 600 + 600, ts2, 600)) AS grid_ts
      FROM s WHERE ts2 - ts <= 3600)
SELECT id, grid_ts, height + CAST((height2 - height) * (grid_ts - ts) AS DOUBLE) / (ts2 - ts) AS level FROM g
UNION ALL SELECT id, ts, CAST(height AS DOUBLE) FROM r WHERE ts % 600 = 0"""

LEVEL_FORECAST_SQL = f"""WITH readings AS ({SENSOR_INGEST_SQL}),
r AS (SELECT id, ts, seq, height, ts + (600 - ((ts % 600) + 600) % 600) % 600 AS slot FROM readings),
s AS (SELECT id, ts, seq, height, unnest(range(slot, slot + 3600, 600)) AS made_at FROM r),
h AS (SELECT id, made_at, arg_max(height, (ts, seq)) AS last_height FROM s GROUP BY id, made_at),
c AS (SELECT a.id, a.made_at, a.last_height, a.last_height - b.last_height AS change, b.last_height - c.last_height AS before
      FROM h a LEFT JOIN h b ON a.id = b.id AND b.made_at = a.made_at - 3600
      LEFT JOIN h c ON a.id = c.id AND c.made_at = a.made_at - 7200),
w AS (SELECT *, sum(before * change) FILTER (abs(before) <= 100 AND abs(change) <= 100) OVER so_far AS repeated,
        sum(before * before) FILTER (abs(before) <= 100 AND abs(change) <= 100) OVER so_far AS squares,
        count(*) FILTER (abs(before) <= 100 AND abs(change) <= 100) OVER so_far AS hours
      FROM c WINDOW so_far AS (PARTITION BY id ORDER BY made_at)),
f AS (SELECT *, CASE WHEN squares > 0 THEN (repeated + 0.5 * (20.0::DOUBLE * squares / hours)) / (squares + 20.0::DOUBLE * squares / hours)
                ELSE 0.5 END AS share FROM w)
SELECT id, made_at, last_height,
       last_height + CASE WHEN abs(change) <= 100 THEN greatest(-1.0::DOUBLE, least(1.5::DOUBLE, share)) * change ELSE 0 END AS forecast
FROM f"""
