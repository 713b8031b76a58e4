"""Small operators on worked inputs: sources, routing, rolling state, unions, UDFs, fan-out."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import routing, state, tables, udfs
from tidewater.sinks.fanout import write_channels
from tidewater.sources import collection


def _pairs(spark, pairs):
    return spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(pairs)],
                                 "seq long, key string, value int")


def test_collection_and_records(spark):
    df = collection.from_rows(spark, [("0001", 110230232, h) for h in (2, 3, 4)],
                              collection.READING_SCHEMA)
    assert [tuple(r) for r in df.collect()] == [("0001", 110230232, h) for h in (2, 3, 4)]
    persons = collection.from_rows(spark, [(None, None), (None, None)], collection.PERSON_SCHEMA)
    assert [tuple(r) for r in persons.collect()] == [(None, None), (None, None)]
    tuples = spark.createDataFrame([("a", 1, 2)], "_1 string, _2 long, _3 int")
    assert routing.typed_records(tuples, collection.READING_SCHEMA).columns == ["id", "ts",
                                                                                 "height"]


def test_flat_map_and_filter(spark):
    ints = collection.from_values(spark, [1, 2, 3, 4], T.IntegerType())
    wrapped = ints.select(F.array("value").alias("xs"))
    flat = routing.flat_map(wrapped, F.col("xs"))
    assert sorted(r.value for r in flat.collect()) == [1, 2, 3, 4]
    assert sorted(r.value for r in routing.filter_even(ints).collect()) == [2, 4]


def test_user_scalar_functions(spark):
    ev = spark.createDataFrame([(i, v) for i, v in enumerate([1, 2, 3, 4, None])],
                               "seq long, value int")
    got = [(r.doubled, tuple(r.pair)) for r in udfs.map_values(ev).orderBy("seq").collect()]
    assert got == [(2, (1, 1)), (4, (2, 2)), (6, (3, 3)), (8, (4, 4)), (None, (None, None))]


def test_rolling_aggregates(spark):
    ev = _pairs(spark, [("a", 1), ("b", 1), ("a", 2), ("b", 2)])
    def rolled(kind):
        out = state.rolling(ev, kind).orderBy("seq").collect()
        return [(r.key, r[f"rolling_{kind}"]) for r in out]
    assert rolled("max") == [("a", 1), ("b", 1), ("a", 2), ("b", 2)]
    assert rolled("sum") == [("a", 1), ("b", 1), ("a", 3), ("b", 3)]
    assert rolled("min") == [("a", 1), ("b", 1), ("a", 1), ("b", 1)]


def test_rolling_reduce_concatenates_keys_and_adds(spark):
    ev = _pairs(spark, [("a", 1), ("b", 1), ("a", 2), ("b", 2), ("a", 3), ("b", 3)])
    out = state.rolling_reduce(ev).orderBy("seq").select(
        state.fold_key_text().alias("k"), "fold_sum").collect()
    assert [tuple(r) for r in out] == [("a", 1), ("b", 1), ("aa", 3), ("bb", 3),
                                       ("aaa", 6), ("bbb", 6)]


def test_group_sum(spark):
    ev = _pairs(spark, [("a", 2147483647), ("a", 1), ("b", None)])
    assert sorted(tuple(r) for r in state.group_sum(ev).collect()) == [("a", 2147483648),
                                                                      ("b", None)]


def test_routes_and_two_sided_handler(spark):
    ev = _pairs(spark, [("abc", 1), ("bbc", 2), ("acb", 3), ("bcb", 4), ("aba", 5), ("aab", 6)])
    tagged = routing.split_tags(ev)

    def keys(names):
        return sorted(r.key for r in routing.select_tags(tagged, names).collect())

    assert keys(["a"]) == ["aab"]
    assert keys(["b"]) == ["aba", "abc", "bbc"]
    assert keys(["c"]) == ["acb", "bcb"]
    assert keys(["c", "b"]) == ["aba", "abc", "acb", "bbc", "bcb"]

    def label(prefix):
        return lambda df: df.select(F.concat(F.lit(prefix), "key").alias("text"))

    out = routing.co_process(routing.select_tags(tagged, ["a"]),
                             routing.select_tags(tagged, ["b"]), label("key1 = "),
                             label("key2 = "))
    assert sorted(r.text for r in out.collect()) == ["key1 = aab", "key2 = aba", "key2 = abc",
                                                     "key2 = bbc"]


def test_connect_and_unions(spark):
    ints = spark.createDataFrame([(0, 1), (1, 2)], "seq long, value int")
    strs = spark.createDataFrame([(0, "a"), (1, "b")], "seq long, line string")
    both = routing.connect(ints, strs, "value", "line", "seq", "seq")
    assert both.schema["left_value"].dataType == T.IntegerType()
    assert sorted((r.side, r.left_value, r.right_value) for r in both.collect()) == [
        (1, 1, None), (1, 2, None), (2, None, "a"), (2, None, "b")]
    two = routing.union_all([routing.as_text(ints, "value"), routing.as_text(strs, "line")])
    assert sorted(r.value for r in two.collect()) == ["1", "2", "a", "b"]
    more = spark.createDataFrame([("c",), ("d",)], "value string")
    many = routing.union_all([two, more])
    assert sorted(r.value for r in many.collect()) == ["1", "2", "a", "b", "c", "d"]


def test_user_combiner_and_mergeable_aggregate(spark):
    ev = _pairs(spark, [("a", 1), ("b", 5), ("a", 2), ("a", 3), ("b", None)])
    reduced = udfs.reduce_groups(ev.where("value is not null"), ["key"], "seq", "value",
                                 lambda x, y: x * 10 + y, "long")
    assert sorted(tuple(r) for r in reduced.collect()) == [("a", 123), ("b", 5)]
    avg = udfs.aggregate_groups(
        ev.repartition(3), "key", "value", create=lambda: (0, 0),
        add=lambda acc, v: acc if v is None else (acc[0] + v, acc[1] + 1),
        merge=lambda x, y: (x[0] + y[0], x[1] + y[1]),
        result=lambda acc: acc[0] / acc[1] if acc[1] else None, out_type="double")
    assert sorted(tuple(r) for r in avg.collect()) == [("a", 2.0), ("b", 5.0)]


def test_table_function_emits_rows(spark):
    lines = spark.createDataFrame([(1, "a b"), (2, "")], "line_id long, line string")
    out = udfs.flat_map_rows(lines, lambda r: ((r["line_id"], w) for w in r["line"].split()),
                             "line_id long, word string")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (1, "b")]


def test_task_tags_name_the_task(spark):
    ev = _pairs(spark, [("a", 1), ("b", 2)])
    out = udfs.tag_with_task(ev).collect()
    assert all(r.text == f"{r.task_name}={r.value}" for r in out)
    assert all(r.task_name.startswith("task-") for r in out)


def test_side_output_channels_written_in_one_pass(spark):
    readings = spark.createDataFrame([(4,), (5,), (6,)], "height int")
    routed = routing.threshold_router(readings)
    got = sorted((r.channel, r.main_text, r.side_height) for r in routed.collect())
    assert got == [("height", None, 6), ("main", "水位高度 = 4", None),
                   ("main", "水位高度 = 5", None)]
    out = os.path.join(tempfile.mkdtemp(prefix="channels-"), "out")
    write_channels(routed.select("channel", "main_text", "side_height"), out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("channel="))
    assert folders == ["channel=height", "channel=main"]


def test_key_by_and_append_rows(spark):
    ev = _pairs(spark, [("a", 1), ("b", 2), ("a", 3)])
    keyed = routing.key_by(ev, "key", partitions=4)
    assert keyed.rdd.getNumPartitions() == 4
    per_part = keyed.rdd.glom().map(lambda rows: sorted({r.key for r in rows})).collect()
    assert sorted(k for part in per_part for k in part) == ["a", "b"]
    typed = tables.to_append_rows(ev.select("key", "value"),
                                  T.StructType([T.StructField("key", T.StringType()),
                                                T.StructField("value", T.LongType())]))
    assert typed.schema["value"].dataType == T.LongType()
