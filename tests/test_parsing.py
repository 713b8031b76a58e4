"""Parsing of ``id,ts,height`` payloads and JVM-style space tokenizing."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import parsing
from tidewater.functions.text import jvm_space_split
from tidewater.sources import topic


def _split(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    return [r[0] for r in df.select(jvm_space_split(F.col("line"))).collect()]


def test_space_split_drops_only_trailing_empty_tokens(spark):
    got = _split(spark, ["a  b  ", " a", "", "  ", "a\tb", "Word WORD", "x "])
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a\tb"], ["Word", "WORD"], ["x"]]


def _parse(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    return [tuple(r[0]) for r in df.select(parsing.reading_struct(F.col("line"))).collect()]


def test_valid_lines_ignore_extra_fields_and_keep_id_as_is(spark):
    got = _parse(spark, ["a,1,2", "a,1,2,extra", ",1,2", " 007,+5,0003", "\"7\",-1,-2"])
    assert got == [("a", 1, 2, None), ("a", 1, 2, None), ("", 1, 2, None),
                   (" 007", 5, 3, None), ("\"7\"", -1, -2, None)]


def test_broken_lines_are_rejected_with_first_reason(spark):
    got = _parse(spark, ["a,1", "a,x,2", "a,1, 2", "a,1,2.0", "a,1,2147483648", "a,1,2\r",
                         "a;1;2", "", "id,ts,height", "a,,2", "a,1,NaN",
                         "a,99999999999999999999,1"])
    assert [g[3] for g in got] == ["too_few_fields", "bad_ts", "bad_height", "bad_height",
                                  "bad_height", "bad_height", "too_few_fields",
                                  "too_few_fields", "bad_ts", "bad_ts", "bad_height", "bad_ts"]
    assert all(g[:3] == (None, None, None) for g in got)


def test_payload_bytes_must_be_utf8(spark):
    schema = T.StructType([T.StructField("value", T.BinaryType())])
    # Made-up payloads: one valid, one with bytes that are not UTF-8, one missing.
    rows = [(bytearray(b"a,1,2"),), (bytearray(b"\xff\xfe,1,2"),), (None,)]
    df = spark.createDataFrame(rows, schema)
    reasons = [r[0] for r in df.select(
        parsing.reject_reason(parsing.utf8_text(F.col("value")))).collect()]
    assert reasons == [None, "not_utf8", "not_utf8"]


def test_repeated_delivery_counts_once_at_first_seq(spark):
    schema = topic.MESSAGE_SCHEMA
    import datetime

    t = datetime.datetime(2026, 4, 1)
    rows = [(5, "g", 0, 10, t, bytearray(b"x,1,2")),
            (9, "g", 0, 10, t, bytearray(b"x,1,2")),
            (7, "g", 1, 10, t, bytearray(b"y,1,3"))]
    readings = topic.readings(spark.createDataFrame(rows, schema))
    got = sorted((r.seq, r.id, r.height) for r in readings.collect())
    assert got == [(5, "x", 2), (7, "y", 3)]


def test_canonical_numbers(spark):
    df = spark.createDataFrame([(5,), (-2,), (0,)], "h int")
    got = [r[0] for r in df.select(parsing.water_sensor_text(F.lit("a"), F.lit(1),
                                                             F.col("h"))).collect()]
    assert got == ["WaterSensor(a,1,5)", "WaterSensor(a,1,-2)", "WaterSensor(a,1,0)"]
