"""The corpus pipeline over stored tables."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_only_shrink_the_corpus(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, before = docs.columns, docs.count()
    mixed = corpus_pipeline.run(spark, base)
    assert mixed.columns == [*columns, "epoch"]
    assert 0 < mixed.select("doc_id").distinct().count() < before
    assert mixed.groupBy("doc_id", "epoch").count().where("count > 1").isEmpty()
