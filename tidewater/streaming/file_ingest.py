"""Gauge log files picked up from a landing folder as a stream.

Spark's file source lists the folder on every trigger and records in its
checkpoint which files it has handed out, so each new file is read once and
a restarted job neither skips nor repeats files.  Each file is read whole
(one row per file, ``wholetext``) so its lines can be numbered; a file holds
one hour of one site, so files stay small however many arrive.  Each batch's
readings and rejected lines are written under the batch id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import files_listed_by_cores
from tidewater.sources import landing
from tidewater.streaming import state_tables as st


def landing_stream(spark: SparkSession, folder: str, glob: str = "*.log",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of ``folder`` (any depth) as numbered lines."""
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("recursiveFileLookup", "true").option("pathGlobFilter", glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    with files_listed_by_cores(spark):
        files = reader.load(folder).select(
            "value", F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("modified_at"))
    return landing.lines_of_files(files, modified_at=F.col("modified_at"))


@dataclass
class LandingIngest:
    """Readings and quarantine of landing-folder files, written per batch."""

    root: str

    def process_batch(self, lines: DataFrame, batch_id: int) -> None:
        parsed = landing.distinct_parsed(lines).checkpoint(eager=True)
        st.write_version(landing.readings_from_parsed(parsed).select(*landing.READING_COLUMNS),
                         self.root, "readings", batch_id)
        st.write_version(parsed.where(F.col("reason").isNotNull())
                         .select(*landing.LINE_KEY, "line", "reason"),
                         self.root, "quarantine", batch_id)

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        with files_listed_by_cores(stream.sparkSession):
            query = (stream.writeStream.foreachBatch(self.process_batch)
                     .option("checkpointLocation", checkpoint)
                     .trigger(availableNow=True).start())
            query.awaitTermination()

    def readings(self, spark: SparkSession) -> DataFrame:
        path = f"{self.root}/readings"
        return spark.read.option("basePath", path).parquet(f"{path}/batch=*").drop("batch")
