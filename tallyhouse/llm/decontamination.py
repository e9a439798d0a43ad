"""Removal of benchmark passages from training documents.

Each few megabytes of training text get an FM-index, in which the passages
of the benchmark, cut into windows of ten words, are found by backward
search.  Only stretches of words that the benchmark uses can hold a
passage, so only these are indexed.  Occurrences are located by sampled
suffix positions and merge into spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.llm.fm_index import FmIndex
from tallyhouse.llm.text import (
    LETTERS_AND_DIGITS,
    LOWER,
    ROW_BYTES,
    Words,
    covered,
    find_words,
    per_row,
    pieces,
    span_hashes,
    text_bytes,
    whole_windows,
    with_columns,
    without_words,
)
from tallyhouse.session import read_table

#: Words in a window of a benchmark item; a shorter item is one window.
WINDOW = 10
#: Benchmark text held by one broadcast; a larger benchmark is read and searched in blocks of this size.
BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class Passages:
    """Windows of benchmark items over numbered words, and the items that hold each window."""

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray


def _words_of(column: pa.Array) -> tuple[Words, np.ndarray]:
    """Words of letters and digits with A-Z lower-cased, and their hashes."""
    data, bounds = text_bytes(column)
    words = find_words(data, bounds, LETTERS_AND_DIGITS)
    return words, span_hashes(LOWER[data], words.starts, words.ends)


def _passages(ids: list[object], texts: list[str], window: int) -> Passages | None:
    words, hashes = _words_of(pa.array(texts, pa.string()))
    if not len(words):
        return None
    vocabulary, number = np.unique(hashes, return_inverse=True)
    starts = whole_windows(words, window)
    short = np.flatnonzero((words.counts > 0) & (words.counts < window))
    starts = np.concatenate([starts, words.first[short]])
    lengths = np.concatenate([np.full(len(starts) - len(short), window), words.counts[short]])
    place = starts[:, None] + np.arange(window)
    inside = np.arange(window) < lengths[:, None]
    windows = np.where(inside, number[np.where(inside, place, 0)] + 1, 0)
    distinct, which = np.unique(windows, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([which.ravel(), words.rows[starts]], axis=1), axis=0)
    return Passages(
        vocabulary,
        distinct,
        (distinct > 0).sum(axis=1),
        np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)),
        np.array(ids, dtype=object)[pairs[:, 1]],
    )


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Passages]:
    """The benchmark's passages in blocks of bounded size."""
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += 4 * len(row["text"])
        if size >= BLOCK_BYTES:
            yield _passages(ids, texts, window)
            ids, texts, size = [], [], 0
    if texts:
        yield _passages(ids, texts, window)


def _occurrences(words: Words, hashes: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """The window number and first word of every occurrence of a benchmark window."""
    maybe = np.zeros(1 << 16, bool)
    maybe[passages.vocabulary.astype(np.uint16)] = True
    at = np.flatnonzero(maybe[hashes.astype(np.uint16)])
    number = np.searchsorted(passages.vocabulary, hashes[at])
    known = passages.vocabulary[np.minimum(number, len(passages.vocabulary) - 1)] == hashes[at]
    at, number = at[known], number[known] + 1
    if not len(at):
        return np.empty(0, np.int64), np.empty(0, np.int64)

    opening = np.ones(len(at), bool)
    opening[1:] = (at[1:] != at[:-1] + 1) | np.isin(at[1:], words.first)
    run = np.cumsum(opening) - 1
    long = np.bincount(run)[run] >= passages.lengths.min()
    at, number, run = at[long], number[long], np.cumsum(opening[long])
    place = np.arange(len(at)) + run
    text, word = np.zeros(len(at) + int(run.max(initial=0)) + 1, np.int64), np.zeros(len(at) + int(run.max(initial=0)) + 1, np.int64)
    text[place], word[place] = number, at
    window, start = FmIndex(text).search(passages.windows, passages.lengths)
    return window, word[start]


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text``.

    Words are runs of letters and digits, compared without regard to the
    case of A-Z.  A word is hit if it lies in an occurrence of ``window``
    consecutive words of a benchmark item (of all its words, if it has
    fewer).  Hit words go with what follows them up to the next word; texts
    without a hit are unchanged.

    Adds ``n_words``, ``n_hit`` and ``items`` (the distinct ``item_id`` of
    the items found, in no order), replacing columns of these names.  NULL
    and empty texts have no words, NULL and wordless items are never found,
    and with an empty benchmark nothing is hit.
    """
    spark = docs.sparkSession
    blocks: list[Broadcast] = [spark.sparkContext.broadcast(p) for p in _blocks(benchmark, window) if p is not None]
    item_type = benchmark.schema["item_id"].dataType
    arrow_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[item_type.simpleString()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text, ROW_BYTES):
                words, hashes = _words_of(piece.column(text))
                hit = np.zeros(len(words), bool)
                items: list[set] = [set() for _ in range(piece.num_rows)]
                for block in blocks:
                    passages = block.value
                    found, start = _occurrences(words, hashes, passages)
                    hit |= covered(start, passages.lengths[found], len(words))
                    rows = words.rows[start] if len(start) else start
                    for row, which in np.unique(np.stack([rows, found], axis=1), axis=0):
                        items[row].update(passages.items[passages.item_bounds[which] : passages.item_bounds[which + 1]])
                yield with_columns(
                    piece,
                    {
                        text: without_words(piece.column(text), words, hit),
                        "n_words": pa.array(words.counts.astype(np.int64)),
                        "n_hit": pa.array(per_row(hit.astype(np.int64), words.first)),
                        "items": pa.array([list(x) for x in items], pa.list_(arrow_type)),
                    },
                )

    added = ("n_words", "n_hit", "items")
    rows = docs.drop(*added)
    schema = T.StructType(
        [
            *[f for f in rows.schema.fields if f.name != text],
            T.StructField(text, T.StringType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_hit", T.LongType()),
            T.StructField("items", T.ArrayType(item_type)),
        ]
    )
    return rows.mapInArrow(run, schema).select(*rows.columns, *added)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those in benchmark passages, and the benchmark items they come from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = remove_benchmark_passages(docs, read_table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
