"""Column expressions that parse ``id,ts,height`` text into readings.

The format has no header, quoting or trimming.  A payload splits on ``,`` with
empty fields kept; it needs at least three fields, and the second and third
must be plain signed integers that fit ``bigint`` and ``int``.  Extra fields
are ignored.  Everything is a built-in expression so parsing stays inside
whole-stage code generation.

Spark's ``$`` also matches before a final line terminator, and its casts trim
spaces, so numbers are matched against ``\\A...\\z`` before ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole field that is an optionally signed run of ASCII digits.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Reasons a payload is rejected, in the order they are checked.
REJECT_REASONS = ("not_utf8", "too_few_fields", "bad_ts", "bad_height")


def fields(text: Column) -> Column:
    """Split on commas, keeping empty fields, including trailing ones."""
    return F.split(text, ",", -1)


def _field(parts: Column, index: int) -> Column:
    return F.get(parts, index)


def parsed_ts(parts: Column) -> Column:
    """Second field as epoch seconds, or null when it is not a plain integer fitting bigint."""
    raw = _field(parts, 1)
    return F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast("bigint"))


def parsed_height(parts: Column) -> Column:
    """Third field as a height in cm, or null when it is not a plain integer fitting int."""
    raw = _field(parts, 2)
    return F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast("int"))


def utf8_text(payload: Column) -> Column:
    """Binary payload as text, or null when it is null or not valid UTF-8."""
    text = payload.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def reject_reason(text: Column) -> Column:
    """First failing check of a decoded payload; null when it parses.

    ``text`` is null for payloads that are missing or not valid UTF-8.
    """
    parts = fields(text)
    return (F.when(text.isNull(), F.lit("not_utf8"))
            .when(F.size(parts) < 3, F.lit("too_few_fields"))
            .when(parsed_ts(parts).isNull(), F.lit("bad_ts"))
            .when(parsed_height(parts).isNull(), F.lit("bad_height")))


def reading_struct(text: Column) -> Column:
    """``struct<id, ts, height, reason>`` for one line of text.

    ``reason`` is null exactly when the line is a valid reading; the other
    fields are then set.  For large inputs prefer :func:`with_reading`, which
    splits each line once.
    """
    parts = fields(text)
    reason = reject_reason(text)
    ok = reason.isNull()
    return F.struct(
        F.when(ok, _field(parts, 0)).alias("id"),
        F.when(ok, parsed_ts(parts)).alias("ts"),
        F.when(ok, parsed_height(parts)).alias("height"),
        reason.alias("reason"),
    )


def with_reading(df, text: Column, keep: list[str]):
    """Parse ``text`` into id, ts, height and reason columns, next to ``keep``.

    The work is staged over several projections -- decode, split, pick fields,
    convert, check -- so each row is split and each number matched once; the
    optimizer keeps a stage separate when its result is used more than once.
    """
    staged = (df.select(*keep, text.alias("_text"))
              .select(*keep, "_text", fields(F.col("_text")).alias("_parts"))
              .select(*keep, F.col("_text").isNull().alias("_no_text"),
                      F.size("_parts").alias("_n"),
                      _field(F.col("_parts"), 0).alias("_f0"),
                      _field(F.col("_parts"), 1).alias("_f1"),
                      _field(F.col("_parts"), 2).alias("_f2"))
              .select(*keep, "_no_text", "_n", "_f0",
                      F.when(F.col("_f1").rlike(INTEGER_PATTERN),
                             F.col("_f1").try_cast("bigint")).alias("_ts"),
                      F.when(F.col("_f2").rlike(INTEGER_PATTERN),
                             F.col("_f2").try_cast("int")).alias("_h")))
    reason = (F.when(F.col("_no_text"), F.lit("not_utf8"))
              .when(F.col("_n") < 3, F.lit("too_few_fields"))
              .when(F.col("_ts").isNull(), F.lit("bad_ts"))
              .when(F.col("_h").isNull(), F.lit("bad_height")))
    checked = staged.select(*keep, "_f0", "_ts", "_h", reason.alias("reason"))
    ok = F.col("reason").isNull()
    return checked.select(*keep, F.when(ok, F.col("_f0")).alias("id"),
                         F.when(ok, F.col("_ts")).alias("ts"),
                         F.when(ok, F.col("_h")).alias("height"), "reason")


def event_time(ts_seconds: Column) -> Column:
    """Epoch seconds as a timestamp; null outside the timestamp range."""
    limit = 253402300799  # 9999-12-31 23:59:59 UTC
    return F.when(ts_seconds.between(-62135596800, limit),
                  F.timestamp_seconds(ts_seconds))


def event_day(ts_seconds: Column) -> Column:
    """UTC day of epoch seconds; null outside the years 1 to 9999."""
    return F.to_date(event_time(ts_seconds))


def without_trailing_cr(line: Column) -> Column:
    """Remove one trailing carriage return (Windows line end)."""
    return F.regexp_replace(line, "\r\\z", "")


def canonical_int(value: Column) -> Column:
    """Decimal text with no sign for positives and no leading zeros."""
    return value.cast("bigint").cast("string")


def water_sensor_text(id_col: Column, ts: Column, height: Column) -> Column:
    """Render a reading the way the record type prints: ``WaterSensor(id,ts,h)``."""
    return F.concat(F.lit("WaterSensor("), id_col, F.lit(","), canonical_int(ts),
                    F.lit(","), canonical_int(height), F.lit(")"))


def reading_csv(id_col: Column, ts: Column, height: Column) -> Column:
    """``id,ts,height`` with canonical numbers, as written to queues and stores."""
    return F.concat(id_col, F.lit(","), canonical_int(ts), F.lit(","), canonical_int(height))
