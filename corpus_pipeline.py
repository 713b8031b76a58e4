"""Turn a table of documents into packed training sequences.

Each stage takes the session, the rows that the stage before it kept, and the folder
of tables.  ``run`` writes every stage's rows as Parquet and reads them back for the
next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import decontamination, jaccard_join, packing, quality, secrets
from tidewater.llm.columns import with_only
from tidewater.session import scratch_path, stage
from tidewater.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    labels = read_table(spark, sf_dir, "labels")
    return with_only(docs, ["doc_id", "text", "source", "lang"],
                     lambda rows: quality.with_quality(rows, labels, "source", "lang").where("keep"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-identical ones."""
    return with_only(docs, ["doc_id", "text"], jaccard_join.keep_one_each)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced."""
    return secrets.redact(docs, "source")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's pieces, placed in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs, written = read_table(spark, sf_dir, "documents"), None
    for name, step in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        step(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if written:
            delete(spark, written)
        written = path
    result = stage(STAGES[-1][1](spark, docs, sf_dir))
    delete(spark, written)
    return result


def delete(spark: SparkSession, path: str) -> None:
    """Remove a stage's rows, written by this run, once the next stage is done."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
