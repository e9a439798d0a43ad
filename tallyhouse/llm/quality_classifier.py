"""A quality score for texts: logistic regression over hashed word n-grams, fitted online.

The model is trained with follow-the-regularised-leader updates (one
learning rate for each coordinate, L1 and L2 penalties), so most weights
stay exactly zero and a text is scored as a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.llm.features import Example, examples, linear_scores, pattern_ngrams, word_ngrams
from tallyhouse.llm.labelled import labelled_sample
from tallyhouse.llm.text import pieces, text_bytes, with_columns
from tallyhouse.session import read_table

#: Features for each n-gram length.
FEATURES = 1 << 17
#: n-grams of one and two words, as written and as patterns.
EXTRACTORS = [*word_ngrams(FEATURES, 2), *pattern_ngrams(FEATURES, 2)]
#: Labelled documents that the model is fitted on, at most (about).
TRAINING_ROWS = 6000


@dataclass(frozen=True)
class Ftrl:
    """Settings of the follow-the-regularised-leader updates."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.002
    l2: float = 0.01
    passes: int = 5


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    intercept: float


def fit(rows: list[Example], size: int, settings: Ftrl = Ftrl()) -> LinearModel:
    """Fit a logistic model with one update for each example and pass; no examples give a score of 0.5.

    The sample may hold the labels in other shares than the corpus; the
    examples' weights set the intercept right for that.
    """
    z, n, w = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    order = np.random.default_rng(7)
    for _ in range(settings.passes):
        for k in order.permutation(len(rows)):
            row = rows[k]
            index, value = np.append(row.index, size), np.append(row.value, np.float32(0.1))
            own = z[index]
            rate = (settings.beta + np.sqrt(n[index])) / settings.alpha + settings.l2
            now = np.where(np.abs(own) <= settings.l1, 0, -(own - np.sign(own) * settings.l1) / rate)
            chance = 1 / (1 + np.exp(-np.clip(now @ value, -35, 35)))
            slope = (chance - row.label) * value
            step = (np.sqrt(n[index] + slope**2) - np.sqrt(n[index])) / settings.alpha
            z[index] += slope - step * now
            n[index] += slope**2
    rate = (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
    w = np.where(np.abs(z) <= settings.l1, 0, -(z - np.sign(z) * settings.l1) / rate)
    stands_for = [np.mean([r.weight for r in rows if r.label == k] or [1.0]) for k in (0, 1)]
    return LinearModel(w[:size].astype(np.float32), float(w[size] * 0.1 + np.log(stands_for[1] / stands_for[0])))


def score_quality(docs: DataFrame, model: LinearModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that a text is of good quality.

    A NULL or empty text has no n-grams and gets the model's intercept.  A
    column named ``score`` is replaced; an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for piece in pieces(batch, text):
                data, bounds = text_bytes(piece.column(text))
                margin = linear_scores(data, bounds, EXTRACTORS, own.weights.reshape(-1, FEATURES)) + own.intercept
                yield with_columns(piece, {"score": pa.array(1 / (1 + np.exp(-np.clip(margin, -35, 35))))})

    kept = docs.drop("score")
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("score", T.DoubleType())]))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None, rows: int = TRAINING_ROWS
) -> LinearModel:
    """Fit the model on about ``rows`` labelled documents for which ``usable`` holds."""
    sample = labelled_sample(docs, labels, "quality", rows, usable)
    return fit(examples(sample, EXTRACTORS, FEATURES), FEATURES * len(EXTRACTORS))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: a quality score and verdict of a model that never saw the held-out third of labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train_quality_model(docs, read_table(spark, folder, "labels"), ~held_out)
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
