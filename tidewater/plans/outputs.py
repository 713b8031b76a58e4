"""The rows each output receives from the gauge readings.

Every function returns exactly what its sink writes, one row per item, with
the identity that makes a retried write idempotent.  The writers themselves
are in :mod:`tidewater.sinks.writers`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import parsing
from tidewater.session import scratch_path, stage
from tidewater.sinks.json_lines import JsonLinesClient, read_written
from tidewater.sinks.writers import write_hash, write_index, write_lines, write_with
from tidewater.sources import topic
from tidewater.sources.tables import read_table

DEFAULT_LABEL = "sensor>>>"


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic.readings(read_table(spark, base_dir, "sensor_messages"))


def _csv():
    return parsing.reading_csv(F.col("id"), F.col("ts"), F.col("height"))


def topic_messages(readings: DataFrame) -> DataFrame:
    """seq, value = ``id,ts,height`` text for a keyless message."""
    return readings.select("seq", _csv().alias("value"))


def latest_hash_entries(readings: DataFrame, hash_name: str = "sensor") -> DataFrame:
    """One hash field per gauge holding its reading with the largest seq.

    A partial aggregate keeps only each gauge's latest row per task before
    the shuffle, so a busy gauge costs one row per task.
    """
    return (readings.groupBy("id")
            .agg(F.max_by(_csv(), F.col("seq")).alias("value"))
            .select(F.lit(hash_name).alias("hash_name"), F.col("id").alias("field"), "value"))


def index_documents(readings: DataFrame, index: str = "ws",
                    doc_type: str = "readingData") -> DataFrame:
    """One search document per reading, with a deterministic id.

    ``doc_id`` is topic, partition and offset joined by ``-``; ``source`` is
    ``{"data": "WaterSensor(id,ts,height)"}`` with the id JSON-escaped.
    """
    data = parsing.water_sensor_text(F.col("id"), F.col("ts"), F.col("height"))
    return readings.select(
        F.lit(index).alias("index_name"), F.lit(doc_type).alias("doc_type"),
        F.concat_ws("-", F.col("topic"), F.col("kafka_partition").cast("string"),
                    F.col("kafka_offset").cast("string")).alias("doc_id"),
        F.to_json(F.struct(data.alias("data"))).alias("source"))


def table_rows(readings: DataFrame) -> DataFrame:
    """seq, id, ts, height: the relational table's rows, keyed by seq."""
    return readings.select("seq", "id", "ts", "height")


def labelled_lines(readings: DataFrame, label: str = DEFAULT_LABEL) -> DataFrame:
    """seq, line = ``<label>> WaterSensor(id,ts,height)``."""
    text = parsing.water_sensor_text(F.col("id"), F.col("ts"), F.col("height"))
    return readings.select("seq", F.concat(F.lit(label + "> "), text).alias("line"))


def sink_kafka(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading as a keyless ``id,ts,height`` message for the output topic."""
    return topic_messages(_readings(spark, base_dir))


def sink_redis_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write each gauge's latest reading as a field of hash ``sensor``; return the hash's content."""
    folder = scratch_path(spark, "hash")
    write_hash(latest_hash_entries(_readings(spark, base_dir)), lambda: JsonLinesClient(folder))
    return read_written(spark, folder, ["hash_name", "field", "value"])


def sink_search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write each reading as a search document with a deterministic id; return the index's content."""
    folder = scratch_path(spark, "index")
    write_index(index_documents(_readings(spark, base_dir)), lambda: JsonLinesClient(folder))
    return read_written(spark, folder, ["index_name", "doc_type", "doc_id", "source"])


def sink_jdbc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading as a relational table row keyed by seq."""
    return table_rows(_readings(spark, base_dir))


def sink_labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write each reading as a labelled text line; return the lines with their position."""
    lines = stage(labelled_lines(_readings(spark, base_dir)))
    write_lines(lines, scratch_path(spark, "labelled-lines"))
    return lines


class LineFileSink:
    """A user-written sink: one text file per task, one line per row.

    ``open`` creates the task's file (replacing an earlier attempt's file, so
    a retried task leaves no duplicate lines), ``process`` writes a row,
    ``close`` closes the file.  Files go through pyarrow's file systems, so
    the folder may be local or on shared storage.
    """

    def __init__(self, folder: str, column: str):
        self.folder = folder.rstrip("/")
        self.column = column
        self.stream = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(self.folder)
        filesystem.create_dir(base, recursive=True)
        self.stream = filesystem.open_output_stream(
            f"{base}/part-{epoch_id:05d}-{partition_id:05d}.txt")
        return True

    def process(self, row) -> None:
        self.stream.write((str(row[self.column]) + "\n").encode("utf-8"))

    def close(self, error) -> None:
        if self.stream is not None:
            self.stream.close()
            self.stream = None


def sink_custom(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every labelled reading line through a user sink; read back what it wrote."""
    folder = scratch_path(spark, "custom-sink")
    lines = labelled_lines(_readings(spark, base_dir))
    write_with(lines, lambda: LineFileSink(folder, "line"))
    return spark.read.text(folder).select(F.col("value").alias("line"))
