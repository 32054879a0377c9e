"""The stages of the corpus pipeline on small tables."""

import os

import corpus_pipeline


def test_each_stage_keeps_columns_and_takes_effect(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf0001)
        assert after.columns == docs.columns
        docs = after
    assert 0 < docs.count() < before


def test_run_returns_token_ids(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001).collect()
    assert rows and all(len(r["token_ids"]) == 4 * r["n_tokens"] for r in rows)


def test_odd_documents(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0
