"""Hashed n-gram features of texts, as shares of a text's n-grams, for linear models."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.text import (
    NOT_SPACE,
    ROW_BYTES,
    find_words,
    per_row,
    pieces,
    span_hashes,
    text_bytes,
    whole_windows,
    window_hashes,
)

#: A feature extractor gives the feature number of every n-gram of a text column, and row bounds.
Extractor = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def word_ngrams(size: int, longest: int) -> list[Extractor]:
    """Extractors of word n-grams of 1 to ``longest`` words, hashed to ``size`` features."""

    def of(width: int) -> Extractor:
        def extract(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            words = find_words(data, bounds, NOT_SPACE)
            at = whole_windows(words, width)
            hashes = window_hashes(span_hashes(data, words.starts, words.ends), width)[at]
            return (hashes % np.uint64(size)).astype(np.int32), np.searchsorted(at, words.first)

        return extract

    return [of(width) for width in range(1, longest + 1)]


#: Character classes of word patterns: letters, capitals and digits; any other ASCII character is its own class.
_CLASSES = np.arange(256, dtype=np.uint8)
_CLASSES[0x30:0x3A] = 0x30
_CLASSES[0x41:0x5B] = 0x41
_CLASSES[0x61:0x7B] = 0x61
_CLASSES[0x80:] = 0x61


def pattern_ngrams(size: int, longest: int) -> list[Extractor]:
    """Extractors of n-grams of word patterns, of 1 to ``longest`` words, hashed to ``size`` features.

    A word's pattern is the sequence of its character classes without
    repeats (``Word,`` and ``Other,`` share one); a word equal to the one
    before it has a pattern of its own.  Patterns carry what the writing
    looks like to words that the training texts do not hold.
    """

    def of(width: int) -> Extractor:
        def extract(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            words = find_words(data, bounds, NOT_SPACE)
            classes = _CLASSES[data]
            new = np.ones(len(data), bool)
            new[1:] = classes[1:] != classes[:-1]
            new[words.starts] = True
            before = np.concatenate([[0], np.cumsum(new)])
            patterns = span_hashes(classes[new], before[words.starts], before[words.ends])
            hashes = span_hashes(data, words.starts, words.ends)
            same = np.zeros(len(words), bool)
            same[1:] = hashes[1:] == hashes[:-1]
            same[words.first[:-1][words.counts > 0]] = False
            patterns[same] = 1
            at = whole_windows(words, width)
            return (window_hashes(patterns, width)[at] % np.uint64(size)).astype(np.int32), np.searchsorted(at, words.first)

        return extract

    return [of(width) for width in range(1, longest + 1)]


def byte_ngrams(size: int, width: int) -> Extractor:
    """An extractor of the runs of ``width`` bytes (at most 4) of a text, hashed to ``size`` features."""

    def extract(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(data) < width:
            return np.empty(0, np.int32), np.zeros(len(bounds), np.int64)
        run = np.zeros(len(data) - width + 1, np.uint32)
        for k in range(width):
            run = (run << np.uint32(8)) | data[k : k + len(run)]
        crossing = np.zeros(len(run) + width, bool)
        for k in range(1, width):
            crossing[np.maximum(bounds[1:-1] - k, 0)] = True
        at = np.flatnonzero(~crossing[: len(run)])
        run = ((run[at] * np.uint32(0x9E3779B1)) >> np.uint32(7)) % np.uint32(size)
        return run.astype(np.int32), np.searchsorted(at, bounds)

    return extract


@dataclass(frozen=True)
class Example:
    """A labelled text: its features, their values, the label and the weight."""

    index: np.ndarray
    value: np.ndarray
    label: int
    weight: float


def examples(sample: DataFrame, extractors: list[Extractor], size: int) -> list[Example]:
    """The features of a bounded ``sample`` of labelled texts, extracted by Spark and brought to the driver.

    The extractors' features are numbered one block of ``size`` after the other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", ROW_BYTES):
                data, bounds = text_bytes(piece.column("text"))
                found = [extract(data, bounds) for extract in extractors]
                index, value = [], []
                for row in range(piece.num_rows):
                    numbers, shares = [], []
                    for block, (features, first) in enumerate(found):
                        own = features[first[row] : first[row + 1]]
                        distinct, counts = np.unique(own, return_counts=True)
                        numbers.append(distinct + np.int32(block * size))
                        shares.append((counts / max(1, len(own))).astype(np.float32))
                    index.append(np.concatenate(numbers).astype(np.int32).tobytes())
                    value.append(np.concatenate(shares).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("doc_id"),
                        pa.array(index, pa.binary()),
                        pa.array(value, pa.binary()),
                        piece.column("label"),
                        piece.column("weight"),
                    ],
                    names=["doc_id", "index", "value", "label", "weight"],
                )

    types = dict(sample.dtypes)
    schema = f"doc_id {types['doc_id']}, index binary, value binary, label {types['label']}, weight double"
    rows = sorted(sample.mapInArrow(run, schema).collect(), key=lambda r: r["doc_id"])
    return [
        Example(np.frombuffer(r["index"], np.int32), np.frombuffer(r["value"], np.float32), r["label"], r["weight"])
        for r in rows
    ]


def linear_scores(data: np.ndarray, bounds: np.ndarray, extractors: list[Extractor], weights: np.ndarray) -> np.ndarray:
    """The dot product of each row's features with ``weights`` (one row of weights for each extractor)."""
    total = np.zeros(len(bounds) - 1)
    for extract, own in zip(extractors, weights, strict=True):
        features, first = extract(data, bounds)
        total += per_row(own[features].astype(np.float64), first) / np.maximum(1, np.diff(first))
    return total
