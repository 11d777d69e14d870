"""The stages one after another on the smallest tables, and on no documents."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_keeps_columns_and_only_given_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.checkpointed(stage(spark, docs, small))
        assert kept.columns == docs.columns, name
        assert kept.exceptAll(docs).isEmpty() and not kept.isEmpty(), name
        docs = kept
    assert corpus_pipeline.run(spark, small).count() == docs.count()


def test_no_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small).isEmpty(), name
