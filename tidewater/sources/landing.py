"""Gauge log files dropped into a landing folder, read line by line.

A file holds one hour of one site; a file shipped twice shows up as repeated
``(path, line_no)`` rows, which count once.  Lines may end in a carriage
return (Windows line ends), and some are headers, comments, empty or broken;
those go to a quarantine with their position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import parsing

LINE_KEY = ["path", "line_no"]
READING_COLUMNS = ["path", "line_no", "id", "ts", "height", "event_time"]

LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("modified_at", T.TimestampType(), False),
    T.StructField("line", T.StringType(), False),
])


def parse_lines(lines: DataFrame) -> DataFrame:
    """Each line parsed (narrow): path, line_no, line, id, ts, height, reason."""
    text = parsing.without_trailing_cr(F.col("line"))
    return parsing.with_reading(lines, text, [*LINE_KEY, "line"])


def distinct_parsed(lines: DataFrame) -> DataFrame:
    """One parsed row per (path, line_no); repeated copies of a file count once."""
    return parse_lines(lines).dropDuplicates(LINE_KEY)


def readings_from_parsed(parsed: DataFrame) -> DataFrame:
    """Valid parsed lines as readings with their event time."""
    return (parsed.where(F.col("reason").isNull())
            .select(*LINE_KEY, "id", "ts", "height",
                    parsing.event_time(F.col("ts")).alias("event_time")))


def readings(lines: DataFrame) -> DataFrame:
    """Valid lines as readings: path, line_no, id, ts, height, event_time."""
    return readings_from_parsed(distinct_parsed(lines))


def quarantine(lines: DataFrame) -> DataFrame:
    """Header, comment, empty and broken lines with position and reason."""
    return (distinct_parsed(lines).where(F.col("reason").isNotNull())
            .select(*LINE_KEY, "line", "reason"))


def read_landing_text(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Read every file of a landing folder as lines with path and line number.

    Line numbers need the file's order, so each file is read whole by one task
    (``wholetext``) and split there; files are one hour of one site, so each
    stays small however many files there are.
    """
    files = (spark.read.format("text").option("wholetext", "true")
             .option("pathGlobFilter", glob).load(folder)
             .select("value", F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_modification_time").alias("modified_at")))
    return lines_of_files(files, modified_at=F.col("modified_at"))


def lines_of_files(files: DataFrame, modified_at=None) -> DataFrame:
    """Split whole-file text (``value``, ``path``) into numbered lines.

    A final line end does not start another line, as a line reader sees it.
    """
    body = F.regexp_replace(F.col("value"), "\n\\z", "")
    exploded = files.select(
        "path",
        (modified_at if modified_at is not None else F.current_timestamp()).alias("modified_at"),
        F.posexplode(F.when(F.col("value") == "", F.array().cast("array<string>"))
                     .otherwise(F.split(body, "\n", -1))).alias("pos", "line"))
    return exploded.select("path", (F.col("pos") + 1).cast("int").alias("line_no"),
                           "modified_at", "line")
