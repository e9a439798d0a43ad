"""Turning raw documents into training batches, one stage after the other.

Every stage reads what the one before it kept, as a stored table.  All but
the last return the columns of ``documents``; the last returns the batches
with their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import remove_benchmark_passages
from tallyhouse.llm.jaccard_join import without_near_duplicates
from tallyhouse.llm.packing import pack
from tallyhouse.llm.packs import stored
from tallyhouse.llm.quality_rules import judge_quality, train_quality_rules
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.session import read_table


def _apart(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns in a struct, where no stage can mistake them for its own."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("_"), *others).alias("other_columns"))


def _as_before(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows``, made from :func:`_apart`, with the columns of ``docs`` again."""
    own = {c: F.col("other_columns")[c] for c in docs.columns} | {c: F.col(c) for c in ("doc_id", "text")}
    return rows.select([own[c].alias(c) for c in docs.columns])


def _with_length(docs: DataFrame) -> DataFrame:
    """``docs`` after cuts in ``text``, with ``n_chars`` counted again."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = _apart(docs)
    model = train_quality_rules(rows, read_table(spark, folder, "labels"))
    return _as_before(judge_quality(rows, model).where("kept"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that they share with others."""
    return _with_length(_as_before(remove_repeated_passages(_apart(docs)), docs))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    cut = remove_benchmark_passages(_apart(docs), read_table(spark, folder, "benchmark"))
    return _with_length(_as_before(cut, docs))


def pack_into_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Batches of sequences of similar length, with the text that the stages before left of each."""
    return pack(docs, texts=True)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
