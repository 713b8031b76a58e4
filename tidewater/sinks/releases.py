"""Several outputs of one run that become visible together.

Each run writes its outputs to a folder of its own, and last of all a marker that names
it.  Readers take the newest marked run, so a run that stops halfway leaves the outputs
of the one before in place.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish(outputs: dict[str, DataFrame], out_dir: str) -> str:
    """Write every output and then mark the run; returns the run's name."""
    run = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    for name, rows in outputs.items():
        rows.write.parquet(f"{out_dir}/runs/{run}/{name}")
    spark = next(iter(outputs.values())).sparkSession
    spark.range(1).select(F.lit(run).alias("run")).write.parquet(f"{out_dir}/published/{run}")
    return run


def latest(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Output ``name`` of the newest run that was published whole."""
    run = spark.read.schema("run string").parquet(f"{out_dir}/published/*").agg(F.max("run")).first()[0]
    if run is None:
        raise FileNotFoundError(f"no published run under {out_dir}")
    return spark.read.parquet(f"{out_dir}/runs/{run}/{name}")
