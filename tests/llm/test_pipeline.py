"""Every stage of the corpus pipeline on odd rows, and the whole pipeline on a small table."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.sources.tables import read_table


def test_stages_keep_columns_and_take_effect(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    kept = [docs.count()]
    for _, step in corpus_pipeline.STAGES[:-1]:
        columns = docs.dtypes
        docs = step(spark, docs, odd_dir).cache()
        assert docs.dtypes == columns
        kept.append(docs.count())
    assert kept[0] > kept[1] > kept[2] > kept[3] == kept[4] > 0.5 * kept[0]
    assert docs.where("text like '%[REDACTED]%'").count() > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.where("piece = 0").count() == kept[4]


def test_columns_of_any_name_come_out_unchanged(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    names = ["site_host", "site_path", "keep", "row_hash", "quality_score", "log_odds", "set_id", "value", "near", "label", "host"]
    for name in names:
        docs = docs.withColumn(name, F.concat(F.lit(name), F.col("doc_id")))
    out = docs
    for _, step in corpus_pipeline.STAGES[:-1]:
        out = step(spark, out, small_dir).cache()
    assert out.dtypes == docs.dtypes and out.count() > 50
    for name in names:
        assert out.where(F.col(name) != F.concat(F.lit(name), F.col("doc_id"))).count() == 0


def test_empty_documents(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents").where("false")
    for _, step in corpus_pipeline.STAGES:
        assert step(spark, docs, odd_dir).count() == 0
