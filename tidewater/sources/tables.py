"""Reading the raw input tables.

Each input is a Parquet table under one base folder.  Timestamps may be
stored as ``timestamp_ntz`` or with a zone; the jobs work on zoned
``timestamp`` in UTC, which ``withWatermark`` and ``window`` require.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import apply_runtime_conf


def table_path(base_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table; ``timestamp_ntz`` columns become UTC timestamps.

    Jobs report days, minutes and formatted times in UTC, so the session's
    time zone is set to UTC here (with the state store the stateful streams
    need) whichever session the job is given.
    """
    apply_runtime_conf(spark)
    df = spark.read.parquet(table_path(base_dir, name))
    casts = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampNTZType):
            casts.append(F.col(field.name).cast("timestamp").alias(field.name))
        else:
            casts.append(F.col(field.name))
    return df.select(*casts)
