"""Reference SQL (DuckDB dialect) for the text jobs, used by the tests.

Tokens follow a JVM ``split(" ")``: right-trim spaces, split on single
spaces, and a non-empty line of only spaces has no tokens.  Times are UTC.
"""

TOKENS_CTE = """
toks AS (
  SELECT line_id, arrived_at,
    CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
         ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM text_lines
),
tokens AS (
  SELECT line_id, arrived_at, unnest(t) AS word, generate_subscripts(t, 1) - 1 AS pos
  FROM toks
)"""

FEED_CTE = """
feed AS (
  SELECT line_id, line, epoch_us(arrived_at) AS t_us
  FROM text_lines WHERE starts_with(source, 'feed://')
)"""

WORD_COUNT_SQL = f"""WITH {TOKENS_CTE}
SELECT word, count(*) AS count FROM tokens GROUP BY word"""

RUNNING_WORD_COUNT_SQL = f"""WITH {TOKENS_CTE}
SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
  count(*) OVER (PARTITION BY word ORDER BY line_id, pos
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count_so_far
FROM tokens"""

WORD_COUNT_PER_MINUTE_SQL = f"""WITH {TOKENS_CTE}
SELECT make_timestamp(CAST(floor(epoch_us(arrived_at) / 60000000) AS BIGINT) * 60000000)
         AS window_start, word, count(*) AS count
FROM tokens GROUP BY 1, 2"""

WINDOW_TUMBLING_PROCTIME_SQL = f"""WITH {FEED_CTE},
w AS (SELECT line, CAST(floor(t_us / 3000000) AS BIGINT) * 3000000 AS s FROM feed)
SELECT line, make_timestamp(s) AS window_start, make_timestamp(s + 3000000) AS window_end,
       count(*) AS line_count
FROM w GROUP BY line, s"""

WINDOW_SLIDING_PROCTIME_SQL = f"""WITH {FEED_CTE},
c AS (
  SELECT line, t_us, CAST(floor(t_us / 2000000) AS BIGINT) * 2000000 AS s0 FROM feed
),
w AS (
  SELECT line, s0 AS s FROM c
  UNION ALL
  SELECT line, s0 - 2000000 AS s FROM c WHERE t_us < s0 - 2000000 + 3000000
)
SELECT line, make_timestamp(s) AS window_start, make_timestamp(s + 3000000) AS window_end,
       count(*) AS line_count
FROM w GROUP BY line, s"""

WINDOW_PROCESS_SQL = f"""WITH {FEED_CTE},
w AS (SELECT line, line_id, CAST(floor(t_us / 10000000) AS BIGINT) * 10000000 AS s FROM feed)
SELECT line, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end,
       strftime(make_timestamp(s), '%Y-%m-%d %H:%M:%S') AS start_text,
       strftime(make_timestamp(s + 10000000), '%Y-%m-%d %H:%M:%S') AS end_text,
       list_sort(list(line_id)) AS line_ids
FROM w GROUP BY line, s"""

_FEED_POSITIONS = f"""WITH {FEED_CTE},
f AS (SELECT line, line_id, row_number() OVER (PARTITION BY line ORDER BY line_id) AS n
      FROM feed)"""

WINDOW_COUNT_TUMBLING_SQL = f"""{_FEED_POSITIONS}
SELECT line, (n - 1) // 3 + 1 AS group_no, min(line_id) AS first_line_id,
       max(line_id) AS last_line_id, count(*) AS line_count
FROM f GROUP BY line, (n - 1) // 3 HAVING count(*) = 3"""

WINDOW_COUNT_SLIDING_SQL = f"""{_FEED_POSITIONS}
SELECT line, n // 2 AS fire_no, line_id AS last_line_id, least(n, 3) AS line_count
FROM f WHERE n % 2 = 0"""

SEARCH_TERM_WEIGHTS_SQL = f"""WITH {TOKENS_CTE},
w AS (SELECT l.source, t.word, count(*) AS occurrences FROM tokens t JOIN text_lines l USING (line_id) WHERE t.word <> '' GROUP BY 1, 2)
SELECT source, word, occurrences,
       occurrences * ln((SELECT count(DISTINCT source) FROM w) / count(*) OVER (PARTITION BY word)) AS weight
FROM w"""

TRENDING_WORDS_SQL = f"""WITH {TOKENS_CTE},
c AS (SELECT CAST(floor(epoch_us(arrived_at) / 3600000000) AS BIGINT) AS h, word, count(*) AS n
      FROM tokens WHERE word <> '' GROUP BY 1, 2),
g AS (SELECT a.h, a.word, a.n, a.n - coalesce(b.n, 0) AS increase
      FROM c a LEFT JOIN c b ON b.word = a.word AND b.h = a.h - 1),
r AS (SELECT *, row_number() OVER (PARTITION BY h ORDER BY increase DESC, n DESC, word) AS rank
      FROM g WHERE increase > 0)
SELECT make_timestamp(h * 3600000000) AS hour_start, CAST(rank AS INTEGER) AS rank, word,
       n AS count, increase
FROM r WHERE rank <= 10"""
