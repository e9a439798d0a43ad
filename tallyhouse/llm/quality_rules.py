"""Keeping documents of good quality: counts with fixed limits, then a calibrated classifier.

The counts catch texts that are too short or repeat themselves.  What
passes is judged by a logistic regression over hashed word and character
n-grams, fitted on labelled documents.  Part of the labelled sample is
kept back to turn the regression's margins into probabilities, so that
one fixed threshold means the same after every training run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyhouse.llm.features import Example, byte_ngrams, examples, linear_scores, pattern_ngrams, word_ngrams
from tallyhouse.llm.labelled import labelled_sample
from tallyhouse.llm.text import (
    ROW_BYTES,
    Words,
    byte_set,
    covered,
    find_words,
    mix,
    per_row,
    pieces,
    span_hashes,
    text_bytes,
    whole_windows,
    window_hashes,
    with_columns,
)
from tallyhouse.session import read_table

#: A text with fewer words fails.
LEAST_WORDS = 10
#: A text fails if more than this percentage of its words lies in repeated 5-word windows.
MOST_REPEATED = 20
REPEAT_WINDOW = 5
#: A text is rejected if the probability that it is of good quality is lower.
LEAST_PROBABILITY = 0.5

#: Features for each kind of n-gram.
FEATURES = 1 << 16
EXTRACTORS = [*word_ngrams(FEATURES, 1), *pattern_ngrams(FEATURES, 1), byte_ngrams(FEATURES, 4)]
#: Labelled documents that the classifier is fitted on, at most (about).
TRAINING_ROWS = 5000

_SYMBOLS = byte_set(*[(ord(c), ord(c)) for c in "#*$%&|<>"])
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityModel:
    """A logistic model whose margins are calibrated: probability = sigmoid(slope * margin + offset)."""

    weights: np.ndarray
    slope: float
    offset: float


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _calibrated(margins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a weighted one-variable logistic regression, by Newton steps.

    Targets are drawn in by one pseudo-count a side, so that separable
    margins keep finite probabilities.
    """
    good, bad = weights[labels == 1].sum(), weights[labels == 0].sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    design = np.stack([margins, np.ones_like(margins)], axis=1)
    found = np.array([1.0, 0.0])
    for _ in range(50):
        chance = _sigmoid(design @ found)
        slope = design.T @ (weights * (chance - target)) + 1e-3 * (found - [1.0, 0.0])
        curve = (design * (weights * chance * (1 - chance))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        found = found - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(found[0]), float(found[1])


def fit(rows: list[Example], size: int, passes: int = 5, rate: float = 2.0) -> QualityModel:
    """Fit on four fifths of ``rows`` and calibrate on the rest; with one label only, everything is kept."""
    if len({r.label for r in rows}) < 2:
        return QualityModel(np.zeros(size, np.float32), 0.0, 35.0)
    order = np.random.default_rng(11)
    mixed = order.permutation(len(rows))
    back = [rows[k] for k in mixed[::5]]
    used = [rows[k] for k in np.delete(mixed, np.s_[::5])]
    weights, seen = np.zeros(size), np.full(size, 1e-6)
    for _ in range(passes):
        for k in order.permutation(len(used)):
            row = used[k]
            slope = (_sigmoid(weights[row.index] @ row.value) - row.label) * row.value
            seen[row.index] += slope**2
            weights[row.index] -= rate * slope / np.sqrt(seen[row.index]) + 1e-4 * weights[row.index]
    margins = np.array([weights[r.index] @ r.value for r in back])
    labels, stand_for = np.array([r.label for r in back]), np.array([r.weight for r in back])
    return QualityModel(weights.astype(np.float32), *_calibrated(margins, labels, stand_for))


def train_quality_rules(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit the classifier on about ``rows`` documents that ``labels`` marks with ``quality`` 0 or 1."""
    sample = labelled_sample(docs, labels, "quality", rows)
    return fit(examples(sample, EXTRACTORS, FEATURES), FEATURES * len(EXTRACTORS))


def _repeated(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether its row holds it twice or more, and whether it is the first one there."""
    _, first, where, counts = np.unique(
        mix(keys ^ mix(rows.astype(np.uint64))), return_index=True, return_inverse=True, return_counts=True
    )
    opening = np.zeros(len(keys), bool)
    opening[first] = True
    return counts[where] > 1, opening


def _counts(data: np.ndarray, bounds: np.ndarray, words: Words) -> dict[str, np.ndarray]:
    hashes = span_hashes(data, words.starts, words.ends)
    at = whole_windows(words, REPEAT_WINDOW)
    twice, _ = _repeated(window_hashes(hashes, REPEAT_WINDOW)[at], words.rows[at])
    repeated = covered(at[twice], REPEAT_WINDOW, len(words))

    lines = find_words(data, bounds, ~byte_set((0x0A, 0x0A)))
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    rows = lines.rows[filled]
    _, opening = _repeated(span_hashes(data, lines.starts, lines.ends)[filled], rows)

    # A character starts at every byte that does not continue one.
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[data])])[bounds]
    return {
        "n_words": words.counts,
        "word_chars": per_row(characters[words.ends] - characters[words.starts], words.first),
        "n_symbols": np.diff(symbols),
        "n_dup_lines": np.bincount(rows[~opening], minlength=len(bounds) - 1),
        "n_repeat_words": per_row(repeated.astype(np.int64), words.first),
    }


def _judged(batch: pa.RecordBatch, model: QualityModel, text: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` with their counts and verdicts, a piece at a time."""
    for piece in pieces(batch, text, ROW_BYTES):
        data, bounds = text_bytes(piece.column(text))
        counts = _counts(data, bounds, find_words(data, bounds))
        words, repeats = counts["n_words"], counts["n_repeat_words"]
        failed = (words < LEAST_WORDS) | (100 * repeats > MOST_REPEATED * words)
        margin = linear_scores(data, bounds, EXTRACTORS, model.weights.reshape(-1, FEATURES))
        chance = _sigmoid(model.slope * margin + model.offset)
        columns = {name: pa.array(values.astype(np.int64)) for name, values in counts.items()}
        columns |= {"base_failed": pa.array(failed), "quality_probability": pa.array(chance)}
        yield with_columns(piece, columns | {"kept": pa.array(~failed & (chance >= LEAST_PROBABILITY))})


def judge_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with the counts of each text, ``base_failed``, ``quality_probability`` and ``kept``.

    Words are runs of anything but ASCII white space.  ``word_chars``
    counts their characters, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the lines with a word that equal an earlier one, and
    ``n_repeat_words`` the words in 5-word windows that the text holds twice
    or more.  NULL and empty texts have no words and fail; columns of these
    names are replaced; an empty table stays empty.
    """
    added = {**dict.fromkeys(_COUNTS, "long"), "base_failed": "boolean", "quality_probability": "double", "kept": "boolean"}
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _judged(batch, shared.value, text)

    rows = docs.drop(*added)
    schema = T.StructType([*rows.schema.fields, *T._parse_datatype_string(", ".join(f"{k} {v}" for k, v in added.items()))])
    return rows.mapInArrow(run, schema)


def document_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its counts, whether it fails their limits, and whether it is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_quality_rules(docs, read_table(spark, folder, "labels"))
    return judge_quality(docs, model).select("doc_id", *_COUNTS, "base_failed", "kept", "quality_probability")
