"""The whole way from raw documents to batches."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
from tallyhouse.llm.packs import stored


def test_stages_pass_documents_on(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    before, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, small))
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before, name
        before = docs.count()
    batches = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert batches.select("doc_id").distinct().count() == docs.where("length(trim(text)) > 0").count()
    texts = defaultdict(str)
    for r in batches.orderBy("first_token").collect():
        texts[r["doc_id"]] += r["text"]
    assert texts == {r["doc_id"]: r["text"] for r in docs.where("length(trim(text)) > 0").collect()}


def test_own_columns_are_kept(spark, odd_folder):
    """Columns that are named like those the stages add stay as they are."""
    own = {"n_words": "-7L", "kept": "'mine'", "items": "concat('own ', doc_id)", "set_id": "doc_id", "weight": "1.5D"}
    docs = spark.read.parquet(f"{odd_folder}/documents.parquet").selectExpr("*", *(f"{v} AS {k}" for k, v in own.items()))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, odd_folder))
        assert docs.count() > 0, name
        wrong = docs.where("n_words <> -7 OR kept <> 'mine' OR items <> concat('own ', doc_id) OR set_id <> doc_id OR weight <> 1.5")
        assert wrong.isEmpty(), name


def test_odd_and_empty_tables(spark, odd_folder, empty_folder):
    assert corpus_pipeline.run(spark, odd_folder).count() > 0
    assert corpus_pipeline.run(spark, empty_folder).count() == 0
