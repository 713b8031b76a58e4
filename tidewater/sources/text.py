"""Text lines from files: bounded reads and streams of new files.

A bounded read takes the files as they are; a stream picks up files as they
land in a folder (``maxFilesPerTrigger`` paces it), records the files it has
read in its checkpoint, and ends its run when started with
``trigger(availableNow=True)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the file(s) at ``path`` as ``line``, with its file."""
    return spark.read.text(path).select(F.col("value").alias("line"),
                                        F.col("_metadata.file_path").alias("path"))


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                glob: str | None = None) -> DataFrame:
    """Lines of files arriving in ``folder``, as an unbounded stream."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder).select(F.col("value").alias("line"),
                                      F.col("_metadata.file_path").alias("path"))
