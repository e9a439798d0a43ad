"""The language of a text: the one whose model would compress the text best.

For each language a tree of byte contexts of up to three bytes is counted
on labelled texts (prediction by partial matching).  A byte is predicted
in the longest context known; a byte that was never seen there costs an
escape and is predicted in the next shorter context.  Once training ends
the counts are frozen, so the exact code length of a text is a sum of
table entries.  Every context and byte of the training texts has its entry,
and others take no room, so a language loses nothing to larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.llm.text import LOWER, byte_set, pieces, text_bytes, with_columns
from tallyhouse.session import read_table

#: Labelled texts per language that the models are fitted on, at most (about).
TRAINING_ROWS = 400
#: What a text without letters is given.
UNDETERMINED = "und"

_BLANK = 0x20
_SILENT = byte_set((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
_LETTER = r"\p{L}"
_PIECE = 1 << 20


def _spelling(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letters of a text in lower case, with one blank for whatever stands between words."""
    plain = LOWER[data]
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] < 0x9F) & (data[1:] != 0x97)
    plain[accented] |= 0x20
    plain[_SILENT[data]] = _BLANK
    keep = np.ones(len(data), bool)
    keep[1:] = (plain[1:] != _BLANK) | (plain[:-1] != _BLANK)
    keep[bounds[:-1][bounds[:-1] < len(data)]] = True
    return plain[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def _with_context(symbols: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """Each byte with the ``width`` before it as one number; what precedes a text counts as blanks."""
    out = np.zeros(len(symbols), np.int64)
    starts = np.repeat(bounds[:-1], np.diff(bounds))
    place = np.arange(len(symbols)) - starts
    for back in range(width, -1, -1):
        value = np.full(len(symbols), _BLANK, np.int64)
        value[back:] = np.where(place[back:] >= back, symbols[: len(symbols) - back], _BLANK)
        out = (out << 8) | value
    return out


@dataclass(frozen=True)
class Order:
    """What one language knows of contexts of one length: sorted runs of a context and a byte, and sorted contexts."""

    runs: np.ndarray
    run_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Code lengths in bits: ``orders`` has, for each language, contexts of 0, 1, 2 and 3 bytes.

    ``other_bits`` is the cost of a byte that the language never saw, after its escapes.
    """

    languages: list[str]
    orders: list[list[Order]]
    other_bits: float


def _order(runs: np.ndarray, counts: np.ndarray, width: int) -> Order:
    runs, where = np.unique(runs & (1 << 8 * (width + 1)) - 1, return_inverse=True)
    n = np.bincount(where, counts, len(runs))
    contexts, where = np.unique(runs >> 8, return_inverse=True)
    total, kinds = np.bincount(where, n, len(contexts)), np.bincount(where, minlength=len(contexts))
    return Order(runs, np.log2((total + kinds)[where] / n), contexts, np.log2((total + kinds) / kinds))


def fit(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
    """Fit from the counts of four-byte runs: ``{language: (runs, counts)}``."""
    languages = sorted(counts)
    seen = np.unique(np.concatenate([g for g, _ in counts.values()] + [np.array([_BLANK])]) & 0xFF)
    orders = [[_order(*counts[k], width) for width in range(4)] for k in languages]
    return LanguageModel(languages, orders, float(np.log2(len(seen) + 1)))


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in sorted ``table`` each wanted number stands, and whether it does."""
    if not len(table):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


def _run_bits(orders: list[Order], runs: np.ndarray, other_bits: float) -> np.ndarray:
    """Bits for the last byte of each four-byte run, from the longest context down."""
    bits, left = np.zeros(len(runs)), np.arange(len(runs))
    for width in (3, 2, 1, 0):
        order, own = orders[width], runs[left] & (1 << 8 * (width + 1)) - 1
        at, seen = _find(order.runs, own)
        bits[left[seen]] += order.run_bits[at[seen]]
        left, own = left[~seen], own[~seen]
        at, known = _find(order.contexts, own >> 8)
        bits[left[known]] += order.escape_bits[at[known]]
    bits[left] += other_bits
    return bits


def code_lengths(model: LanguageModel, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bits that each language's model needs for each row, one column for each language."""
    symbols, bounds = _spelling(data, bounds)
    out = np.zeros((len(bounds) - 1, len(model.languages)))
    runs = _with_context(symbols, bounds, 3)
    for at in range(0, len(runs), _PIECE):
        # Text repeats its runs, so each different one is looked up once.
        place, different = pd.factorize(runs[at : at + _PIECE])
        inside = np.clip(bounds - at, 0, len(place))
        for column, orders in enumerate(model.orders):
            total = np.concatenate([[0.0], np.cumsum(_run_bits(orders, different, model.other_bits)[place])])
            out[:, column] += total[inside[1:]] - total[inside[:-1]]
    return out


def train_language_model(docs: DataFrame, usable: Column | None = None, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on about ``rows`` texts for each value of ``lang``, from rows for which ``usable`` holds."""
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    if usable is not None:
        known = known.where(usable)
    share = {r["lang"]: min(1.0, rows / r["count"]) for r in known.groupBy("lang").count().collect()}
    if not share:
        return fit({})
    wanted = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col("lang")]
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 24)) < wanted * (1 << 24)).select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                symbols, bounds = _spelling(*text_bytes(piece.column("text")))
                names = piece.column("lang").dictionary_encode()
                lang = np.repeat(names.indices.to_numpy(), np.diff(bounds))
                keys, counts = np.unique(_with_context(symbols, bounds, 3) | (lang.astype(np.int64) << 32), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [names.dictionary.take(pa.array(keys >> 32)), pa.array(keys & 0xFFFFFFFF), pa.array(counts)],
                    names=["lang", "run", "n"],
                )

    found = sample.mapInArrow(run, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    table = found.toArrow()
    names, runs, n = np.array(table["lang"].to_pylist(), object), table["run"].to_numpy(), table["n"].to_numpy()
    return fit({k: (runs[names == k], n[names == k]) for k in set(names)})


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, replacing columns of these names.

    ``score`` is the probability of the language among those learned, from
    code lengths per hundred bytes, so that it tells more than the length
    of the text.  A text without a letter, NULL included, is
    ``und`` with score 0, and so is every text if no language was learned.
    Of languages with equal code lengths the first by name is taken.  An
    empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    flag = "_lettered" + "_" * max(map(len, docs.columns))  # longer than any column's name

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = pa.array([*own.languages, UNDETERMINED])
        for batch in batches:
            for piece in pieces(batch, text):
                data, bounds = text_bytes(piece.column(text))
                best, score = np.full(len(bounds) - 1, len(own.languages)), np.zeros(len(bounds) - 1)
                if own.languages:
                    bits = code_lengths(own, data, bounds)
                    excess = (bits - bits.min(axis=1, keepdims=True)) / np.maximum(1, np.diff(bounds) / 100)[:, None]
                    lettered = piece.column(flag).to_numpy(zero_copy_only=False)
                    best = np.where(lettered, bits.argmin(axis=1), best)
                    score = np.where(lettered, 1 / np.exp2(-np.minimum(excess, 500)).sum(axis=1), 0)
                yield with_columns(piece.drop_columns([flag]), {"lang_pred": names.take(pa.array(best)), "score": pa.array(score)})

    rows = docs.drop("lang_pred", "score")
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    lettered = F.coalesce(F.col(text).rlike(_LETTER), F.lit(False))
    return rows.withColumn(flag, lettered).mapInArrow(run, T.StructType([*rows.schema.fields, *added]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the language predicted by models that never saw the held-out quarter of documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train_language_model(docs, ~held_out)
    return identify_language(docs.drop("lang"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
