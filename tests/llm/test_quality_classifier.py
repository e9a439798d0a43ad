"""Quality scores on documents that the models never saw."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyhouse.llm.quality_classifier import document_quality_scores
from tallyhouse.llm.quality_rules import document_quality_verdicts


def test_scores_rank_held_out_documents(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet").where("quality IS NOT NULL")
    scores = document_quality_scores(spark, medium)
    assert scores.count() == spark.read.parquet(f"{medium}/documents.parquet").count()
    rows = scores.where("held_out").join(labels, "doc_id").select("score", "quality").collect()
    good = [r["score"] for r in rows if r["quality"] == 1]
    bad = [r["score"] for r in rows if r["quality"] == 0]
    wins = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert wins / len(good) / len(bad) > 0.85


def test_clean_documents_are_kept(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    rows = document_quality_verdicts(spark, medium).where("NOT base_failed").join(labels, "doc_id")
    share = rows.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    kept = dict(map(tuple, share))
    assert kept[1] > 0.97 and kept.get(0, 0) < 0.5


def test_odd_and_empty_tables(spark, odd_folder, empty_folder, odd_corpus):
    rows = document_quality_scores(spark, odd_folder).collect()
    assert len(rows) == len(odd_corpus) and all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["predicted"] == int(r["score"] >= 0.5) for r in rows)
    assert document_quality_scores(spark, empty_folder).count() == 0
