"""Bounded samples of labelled documents, for fitting text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 24


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, usable: Column | None = None) -> DataFrame:
    """About ``rows`` documents with a 0/1 ``label``, half of them of each value where there are enough.

    Returns ``doc_id``, ``text``, ``label`` and ``weight``, the number of
    labelled documents that a sampled one stands for.  Documents are picked
    by a hash of ``doc_id``, so equal inputs give equal samples.  Documents
    without a text, with contradictory labels, or for which ``usable`` (a
    condition on ``doc_id``) does not hold are left out; of several texts
    with one id the first in order counts.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    if usable is not None:
        known = known.where(usable)
    known = (
        known.groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .where("label = other")
        .select("doc_id", "label")
    )
    share = {r["label"]: min(1.0, rows / 2 / r["count"]) for r in known.groupBy("label").count().collect()}
    wanted = F.when(F.col("label") == 1, share.get(1, 1.0)).otherwise(share.get(0, 1.0))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(_STEPS)) < wanted * _STEPS)
    return (
        docs.select("doc_id", "text")
        .where("text IS NOT NULL")
        .join(F.broadcast(picked.withColumn("weight", 1 / wanted)), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), F.first("label").alias("label"), F.first("weight").alias("weight"))
    )
