"""Several outputs from one read of the input.

A batch job writes all channels in one pass by partitioning the output by
channel.  A stream's ``foreachBatch`` step persists the batch once and hands
it to each writer, so the source is read once per batch however many outputs
there are.
"""

from __future__ import annotations

from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def write_channels(routed: DataFrame, path: str, channel: str = "channel",
                   fmt: str = "parquet") -> None:
    """Write every channel of ``routed`` in one job, one folder per channel value."""
    routed.write.mode("overwrite").partitionBy(channel).format(fmt).save(path)


def fan_out(batch: DataFrame, writers: dict[str, Callable[[DataFrame], None]]) -> None:
    """Feed one batch to several writers, computing it once."""
    batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for write in writers.values():
            write(batch)
    finally:
        batch.unpersist()
