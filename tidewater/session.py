"""Spark session settings the jobs rely on.

All jobs compute in UTC; ANSI mode stays on, so untrusted text is parsed with
``try_cast`` and checked against patterns first.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Rows can hold long texts, so that fewer of them go to Python at a time.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tidewater",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the runtime settings jobs depend on, on an existing session."""
    for name in ("spark.sql.session.timeZone", "spark.sql.execution.arrow.maxRecordsPerBatch",
                 "spark.sql.streaming.stateStore.providerClass"):
        spark.conf.set(name, DEFAULT_CONF[name])


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


@contextmanager
def with_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Change a setting of the session for the length of this block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


@contextmanager
def partitions_by_cores(spark: SparkSession) -> Iterator[None]:
    """Start streams in this block with no more shuffle partitions than the session has cores.

    Every micro-batch opens the state of every partition, however few rows it has, so with
    partitions as well as batches in proportion to the input the time would grow with its
    square.  A stream keeps the number that it started with.
    """
    count = min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    with with_setting(spark, "spark.sql.shuffle.partitions", count):
        yield


@contextmanager
def files_listed_by_cores(spark: SparkSession) -> Iterator[None]:
    """List many files in this block with one task per core.

    Spark otherwise starts a task for every folder and file that it is given, which takes
    far longer than looking at a small file.
    """
    with with_setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", spark.sparkContext.defaultParallelism):
        yield


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stream state.

    This is the folder in ``spark.checkpoint.dir``; where that is unset, a
    folder under ``/tmp`` of the session's default file system, which all
    machines of a cluster share.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        fs = spark._jvm.org.apache.hadoop.fs
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        folder = fs.Path("/tmp/tidewater")
        root = folder.getFileSystem(conf).makeQualified(folder).toString()
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return os.fspath(path)


def stage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep its rows in the shared checkpoint folder.

    Used where a costly input feeds several branches of one plan.  It cuts the
    lineage, so a lost executor costs a re-read rather than a recomputation.
    Spark's cleaner deletes the files once nothing refers to the result
    (``spark.cleaner.referenceTracking.cleanCheckpoints``).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = pa.array([0, batch.num_rows], pa.int32())
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, batch.to_struct_array())], ["rows"])


def stage_blocks(df: DataFrame) -> DataFrame:
    """Like :func:`stage`, for many small rows that are read several times.

    Staged rows are restored one object at a time, which takes longer than most steps on
    a short row.  Here an object is a block of rows, as many as an Arrow batch holds.
    """
    blocks = df.mapInArrow(_in_blocks, T.StructType([T.StructField("rows", T.ArrayType(df.schema))]))
    return stage(blocks).select(F.inline("rows"))
