"""Registered jobs without reference SQL: exact round trips over whole tables."""

from __future__ import annotations

from tidewater.plans import events, outputs
from tidewater.sources.tables import read_table


def test_task_tagging_covers_every_event(spark, odd_dir):
    tagged = events.udf_rich_map(spark, odd_dir)
    source = read_table(spark, odd_dir, "pair_events")
    assert sorted((r.seq, r.value) for r in tagged.collect()) == sorted(
        (r.seq, r.value) for r in source.select("seq", "value").collect())
    assert tagged.where("text <> concat(task_name, '=', coalesce(cast(value as string), "
                        "'null'))").count() == 0


def test_custom_sink_round_trip(spark, odd_dir):
    written = sorted(r.line for r in outputs.sink_custom(spark, odd_dir).collect())
    expected = sorted(r.line for r in outputs.sink_labelled(spark, odd_dir).collect())
    assert written == expected
