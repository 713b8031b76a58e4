"""Every job with reference SQL returns exactly the SQL's rows.

Runs on the smallest tables and on the odd tables (nulls, repeated rows,
repeated keys, broken payloads).
"""

from __future__ import annotations

import pytest

from duck import assert_matches_sql
from tidewater.plans import (events, events_sql, files, forecast, gauge, gauge_sql, levels, levels_sql, monitoring,
                             monitoring_sql, outputs, text, text_sql)

CASES = [
    (gauge.sensor_ingest, gauge_sql.SENSOR_INGEST_SQL),
    (gauge.sensor_reject_summary, gauge_sql.SENSOR_REJECT_SUMMARY_SQL),
    (gauge.redelivery_counts, gauge_sql.REDELIVERY_COUNTS_SQL),
    (gauge.sensor_quarantine, gauge_sql.SENSOR_QUARANTINE_SQL),
    (gauge.rising_alarm, gauge_sql.RISING_ALARM_SQL),
    (gauge.rising_alarm_punctuated, gauge_sql.RISING_ALARM_PUNCTUATED_SQL),
    (gauge.alarm_count_per_sensor_day, gauge_sql.ALARM_COUNT_PER_SENSOR_DAY_SQL),
    (gauge.map_with_state, gauge_sql.MAP_WITH_STATE_SQL),
    (gauge.late_classify, gauge_sql.LATE_CLASSIFY_OUT_SQL),
    (gauge.late_drop, gauge_sql.LATE_DROP_SQL),
    (gauge.allowed_lateness, gauge_sql.ALLOWED_LATENESS_SQL),
    (gauge.late_side_output, gauge_sql.LATE_SIDE_OUTPUT_SQL),
    (gauge.late_data_summary, gauge_sql.LATE_DATA_SUMMARY_SQL),
    (gauge.watermark_periodic, gauge_sql.WATERMARK_PERIODIC_SQL),
    (gauge.window_tumbling_event, gauge_sql.WINDOW_TUMBLING_EVENT_SQL),
    (gauge.window_sliding_event, gauge_sql.WINDOW_SLIDING_EVENT_SQL),
    (gauge.window_session, gauge_sql.WINDOW_SESSION_SQL),
    (gauge.window_apply, gauge_sql.WINDOW_APPLY_SQL),
    (gauge.window_reduce, gauge_sql.WINDOW_REDUCE_SQL),
    (files.sensor_file_ingest, gauge_sql.SENSOR_FILE_INGEST_SQL),
    (files.sensor_file_quarantine, gauge_sql.SENSOR_FILE_QUARANTINE_SQL),
    (files.threshold_router, gauge_sql.THRESHOLD_ROUTER_SQL),
    (files.sql_query, gauge_sql.SQL_QUERY_SQL),
    (files.table_select, gauge_sql.TABLE_SELECT_SQL),
    (files.table_pick_fields, gauge_sql.TABLE_PICK_FIELDS_SQL),
    (outputs.sink_kafka, gauge_sql.SINK_KAFKA_SQL),
    (outputs.sink_redis_hash, gauge_sql.SINK_REDIS_HASH_SQL),
    (outputs.sink_jdbc, gauge_sql.SINK_JDBC_SQL),
    (outputs.sink_search_index, gauge_sql.SINK_SEARCH_INDEX_SQL),
    (outputs.sink_labelled, gauge_sql.SINK_LABELLED_SQL),
    (monitoring.gauge_gaps, monitoring_sql.GAUGE_GAPS_SQL),
    (monitoring.delivery_delay_summary, monitoring_sql.DELIVERY_DELAY_SUMMARY_SQL),
    (monitoring.gauge_daily_levels, monitoring_sql.GAUGE_DAILY_LEVELS_SQL),
    (monitoring.gauge_history, monitoring_sql.GAUGE_HISTORY_SQL),
    (monitoring.watermark_delay_profile, monitoring_sql.WATERMARK_DELAY_PROFILE_SQL),
    (levels.hourly_max_rise, levels_sql.HOURLY_MAX_RISE_SQL),
    (levels.daily_mean_level, levels_sql.DAILY_MEAN_LEVEL_SQL),
    (levels.gauge_time_grid, levels_sql.GAUGE_TIME_GRID_SQL),
    (forecast.level_forecast, levels_sql.LEVEL_FORECAST_SQL),
    (events.rolling_sum, events_sql.ROLLING_SUM_SQL),
    (events.rolling_max, events_sql.ROLLING_MAX_SQL),
    (events.rolling_min, events_sql.ROLLING_MIN_SQL),
    (events.rolling_reduce, events_sql.ROLLING_REDUCE_SQL),
    (events.split_tags, events_sql.SPLIT_TAGS_SQL),
    (events.select_tags, events_sql.SELECT_TAGS_SQL),
    (events.filter_rows, events_sql.FILTER_ROWS_SQL),
    (events.udf_map, events_sql.UDF_MAP_SQL),
    (events.connect_streams, events_sql.CONNECT_STREAMS_SQL),
    (events.co_process, events_sql.CO_PROCESS_SQL),
    (events.union_two, events_sql.UNION_TWO_SQL),
    (events.union_many, events_sql.UNION_MANY_SQL),
    (text.word_count, text_sql.WORD_COUNT_SQL),
    (text.running_word_count, text_sql.RUNNING_WORD_COUNT_SQL),
    (text.word_count_per_minute, text_sql.WORD_COUNT_PER_MINUTE_SQL),
    (text.trending_words, text_sql.TRENDING_WORDS_SQL),
    (text.window_tumbling_proctime, text_sql.WINDOW_TUMBLING_PROCTIME_SQL),
    (text.window_sliding_proctime, text_sql.WINDOW_SLIDING_PROCTIME_SQL),
    (text.window_process, text_sql.WINDOW_PROCESS_SQL),
    (text.window_count_tumbling, text_sql.WINDOW_COUNT_TUMBLING_SQL),
    (text.window_count_sliding, text_sql.WINDOW_COUNT_SLIDING_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, folder, job, sql):
    base = f"{data_dir}/{folder}"
    assert_matches_sql(job(spark, base), base, sql)
