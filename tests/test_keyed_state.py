"""State kept per key in the engine, across batches and restarts."""

from __future__ import annotations

import numpy as np
import pandas as pd

from duck import assert_matches_sql
from tidewater.plans import events_sql, gauge_sql, text_sql
from tidewater.streaming import jobs


def test_running_streams_equal_batch(spark, odd_dir):
    assert_matches_sql(jobs.running_word_count_stream(spark, odd_dir, stops=(0.1,), rows_per_batch=2000), odd_dir,
                       text_sql.RUNNING_WORD_COUNT_SQL)
    assert_matches_sql(jobs.rolling_sum_stream(spark, odd_dir, stops=(0.2, 0.9), rows_per_batch=2000), odd_dir,
                       events_sql.ROLLING_SUM_SQL)


def test_count_windows_and_levels_equal_batch(spark, odd_dir):
    assert_matches_sql(jobs.window_count_sliding_stream(spark, odd_dir, stops=(0.4,), rows_per_batch=1500), odd_dir,
                       text_sql.WINDOW_COUNT_SLIDING_SQL)
    assert_matches_sql(jobs.despike_levels(spark, odd_dir, stops=(0.3,), rows_per_batch=20_000), odd_dir,
                       gauge_sql.DESPIKE_LEVELS_SQL)
