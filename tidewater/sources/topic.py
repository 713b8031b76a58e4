"""Gauge records consumed from a message-queue topic.

A record is named by ``(topic, kafka_partition, kafka_offset)``; at-least-once
delivery can hand the same record over more than once, each time with a later
``msg_seq``.  A record counts once, at its first delivery.

Payloads are decoded and parsed on the map side, before the shuffle that
removes repeated deliveries, so the shuffle moves a few parsed fields rather
than raw payloads (which can carry kilobytes of extra fields).  The raw value
travels only for rejected records, which the quarantine keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import parsing

RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]

# Schema of the consumed records, declared rather than inferred.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_seq", T.LongType(), False),
    T.StructField("topic", T.StringType(), False),
    T.StructField("kafka_partition", T.IntegerType(), False),
    T.StructField("kafka_offset", T.LongType(), False),
    T.StructField("kafka_timestamp", T.TimestampType(), False),
    T.StructField("value", T.BinaryType(), True),
])

READING_COLUMNS = ["seq", "topic", "kafka_partition", "kafka_offset", "id", "ts",
                   "height", "event_time"]


def parse_deliveries(messages: DataFrame) -> DataFrame:
    """Each delivery with its payload parsed (narrow; no shuffle)."""
    keep = ["msg_seq", *RECORD_KEY, "kafka_timestamp", "value"]
    parsed = parsing.with_reading(messages, parsing.utf8_text(F.col("value")), keep)
    return parsed.select("msg_seq", *RECORD_KEY, "kafka_timestamp", "id", "ts", "height",
                         "reason",
                         F.when(F.col("reason").isNotNull(), F.col("value")).alias("bad_value"))


def valid_deliveries(messages: DataFrame) -> DataFrame:
    """Deliveries whose payload parses (narrow; no shuffle).

    Conditions on generated columns are checked after parsing.  On computed columns, Spark
    would parse the payload again for every place where a condition uses them.
    """
    parsed = parse_deliveries(messages)
    return parsed.select(F.inline(F.array(F.struct(*parsed.columns)))).where(F.col("reason").isNull())


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row per record, parsed, taken from its smallest ``msg_seq``.

    Columns: seq, topic, kafka_partition, kafka_offset, kafka_timestamp, id, ts,
    height, reason (null when valid), bad_value (raw payload of rejects).

    Parsed fields are shuffled by record.  A first delivery is one without another
    before it; unlike a rank, that needs no sort ahead of the shuffle, which would
    remove few rows as long as repeated deliveries are rare.
    """
    in_order = Window.partitionBy(*RECORD_KEY).orderBy("msg_seq")
    return (parse_deliveries(messages)
            .withColumn("_earlier", F.lag(F.lit(True)).over(in_order))
            .where(F.col("_earlier").isNull())
            .select(F.col("msg_seq").alias("seq"), *RECORD_KEY, "kafka_timestamp", "id", "ts",
                    "height", "reason", "bad_value"))


def readings_from_records(records: DataFrame) -> DataFrame:
    """Valid records as typed readings."""
    return (records.where(F.col("reason").isNull())
            .select("seq", *RECORD_KEY, "id", "ts", "height",
                    parsing.event_time(F.col("ts")).alias("event_time"), "kafka_timestamp"))


def readings(messages: DataFrame) -> DataFrame:
    """Typed readings of the topic: seq, topic, partition, offset, id, ts, height, event_time."""
    return readings_from_records(first_deliveries(messages))


def quarantine_from_records(records: DataFrame) -> DataFrame:
    """Rejected records with their position, first failing reason and raw value."""
    return (records.where(F.col("reason").isNotNull())
            .select("seq", *RECORD_KEY, "reason", F.col("bad_value").alias("value")))


def quarantine(messages: DataFrame) -> DataFrame:
    """Topic records that do not parse, at their first delivery."""
    return quarantine_from_records(first_deliveries(messages))


def reject_summary(messages: DataFrame) -> DataFrame:
    """Rejected records per partition and first failing reason."""
    return (quarantine(messages)
            .groupBy("kafka_partition", "reason")
            .agg(F.count(F.lit(1)).alias("rejected")))


def redeliveries(messages: DataFrame) -> DataFrame:
    """Records delivered more than once, with how often and where.

    Only fixed-width columns take part, so this is a hash aggregate with a
    map-side partial step; payloads are never read.
    """
    return (messages.groupBy(*RECORD_KEY)
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("msg_seq").alias("first_seq"),
                 F.max("msg_seq").alias("last_seq"))
            .where(F.col("deliveries") > 1))


def kafka_records(spark, bootstrap_servers: str, topic_name: str,
                  starting_offsets: str = "latest", options: dict[str, str] | None = None,
                  seq_header: str = "seq") -> DataFrame:
    """Records of a Kafka topic as a stream shaped like ``MESSAGE_SCHEMA``.

    Spark resumes from its own checkpoint rather than from consumer-group
    offsets.  The consumption order ``msg_seq`` comes from a producer header
    (``seq_header``), since partitions alone give no order across them.
    Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic_name)
              .option("startingOffsets", starting_offsets)
              .option("includeHeaders", "true"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    seq = F.filter("headers", lambda h: h["key"] == F.lit(seq_header))
    return raw.select(
        F.get(seq, 0)["value"].cast("string").cast("bigint").alias("msg_seq"),
        F.col("topic"), F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("kafka_timestamp"),
        F.col("value"))
