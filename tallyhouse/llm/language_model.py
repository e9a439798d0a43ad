"""Scoring texts by how likely a hidden Markov language model finds them.

Words and a final end mark are the tokens of a text.  The model moves
between latent states; each state prefers some *symbols*: the most common
words are symbols of their own, and the others share one with words of
the same ending.  A word then has its share of the symbol's occurrences.
So the model has a fixed size, while the counts of all words stay in
Spark and reach the texts by a join.

Texts are numbered once and stored in packs.  A Baum-Welch round reads all
packs of the texts to learn from, and Spark adds up the expected counts of
all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.llm.hidden_states import Counts, HiddenStates, add_counts, log_likelihoods
from tallyhouse.llm.packs import stored
from tallyhouse.llm.text import LOWER, find_words, mix, pieces, span_hashes, text_bytes
from tallyhouse.session import read_table

#: Latent states, and rounds of Baum-Welch over all texts.
STATES, ROUNDS = 16, 4
#: Words with a symbol of their own, and symbols for the endings of the others.
COMMON, ENDINGS = 8192, 4096
#: The symbol of words that were not learnt, and the number of symbols.
UNKNOWN, SYMBOLS = COMMON + ENDINGS, COMMON + ENDINGS + 1
#: The hash that stands for the end of a text.
END = 0
#: Occurrences that are added to each word's count.
ADDED = 0.5
#: Probability of staying in a state before the first round.
_STAY = 0.9

_TOKENS = "words binary, endings binary, tokens binary, n_tokens array<int>, learn array<boolean>"


def _numbered(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of a column with their endings, each token's word number, and the tokens of each row."""
    data, bounds = text_bytes(column)
    data = LOWER[data]
    words = find_words(data, bounds)
    last = words.first[1:] + np.arange(len(column))
    inside = np.ones(len(words) + len(column), bool)
    inside[last] = False
    hashes = np.full(len(inside), END, np.uint64)
    hashes[inside] = span_hashes(data, words.starts, words.ends)
    endings = np.zeros(len(inside), np.uint64)
    for k in (1, 2, 3):
        endings[inside] = endings[inside] * np.uint64(256) + data[np.maximum(words.ends - k, words.starts)]
    found, first, tokens = np.unique(hashes, return_index=True, return_inverse=True)
    return found, (mix(endings[first]) % np.uint64(ENDINGS)).astype(np.uint16), tokens.astype(np.uint32), words.counts + 1


def _packs(docs: DataFrame) -> DataFrame:
    """``docs (doc_id, text, learn)`` as numbered tokens, a few megabytes of text in a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                words, endings, tokens, sizes = _numbered(piece.column("text"))
                whole = pa.array([0, piece.num_rows], pa.int32())
                rows = [pa.array([words.tobytes()]), pa.array([endings.tobytes()])]
                rows.append(pa.array([pa.compress(tokens.tobytes(), "zstd", asbytes=True)]))
                lists = (pa.array(sizes, pa.int32()), piece.column("learn"), piece.column("doc_id"))
                rows += [pa.ListArray.from_arrays(whole, x) for x in lists]
                yield pa.RecordBatch.from_arrays(rows, names=["words", "endings", "tokens", "n_tokens", "learn", "doc_id"])

    schema = T.StructType.fromDDL(_TOKENS).add("doc_id", T.ArrayType(docs.schema["doc_id"].dataType))
    return stored(docs.mapInArrow(run, schema).withColumn("pack", F.monotonically_increasing_id()))


class _Pack:
    """The tokens of one row of :func:`_packs` as arrays."""

    def __init__(self, rows: pa.RecordBatch | pa.Table, k: int) -> None:
        value = lambda name: rows.column(name)[k]
        sizes = value("n_tokens").values.to_numpy()
        self.learn = value("learn").values.to_numpy(zero_copy_only=False).astype(bool)
        self.bounds = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        size = int(self.bounds[-1]) * 4
        self.tokens = np.frombuffer(pa.decompress(value("tokens").as_buffer(), size, "zstd"), np.uint32)
        self.learnt = self.tokens[np.repeat(self.learn, sizes)]


def _words(rows: pa.RecordBatch, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of a pack, in the order of their numbers, and their endings."""
    words, endings = rows.column("words")[k].as_buffer(), rows.column("endings")[k].as_buffer()
    return np.frombuffer(words, np.int64), np.frombuffer(endings, np.uint16).astype(np.int32)


def _counted(packs: DataFrame) -> DataFrame:
    """``(word, ending, n)``: how often each word occurs in the texts to learn from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                words, endings = _words(batch, k)
                counts = np.bincount(_Pack(batch, k).learnt, minlength=len(words))
                seen = counts > 0
                columns = words[seen], endings[seen], counts[seen]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["word", "ending", "n"])

    rows = packs.drop("doc_id", "pack").mapInArrow(run, "word long, ending int, n long")
    return stored(rows.groupBy("word", "ending").agg(F.sum("n").alias("n")))


class _Symbols:
    """The symbols of words and what they weigh: occurrences of their words, :data:`ADDED` included."""

    def __init__(self, counts: DataFrame) -> None:
        common = counts.orderBy(F.desc("n"), "word").limit(COMMON).toArrow().sort_by("word")
        self.words = common.column("word").to_numpy()
        self.weights = np.zeros(SYMBOLS)
        shared = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
        own, place = common.column("n").to_numpy() + ADDED, shared.column("ending").to_numpy()
        self.n_tokens, self.n_words = (int(shared.column(c).to_numpy().sum()) for c in ("n", "words"))
        self.weights[COMMON + place] = shared.column("n").to_numpy() + ADDED * shared.column("words").to_numpy()
        self.weights[COMMON:UNKNOWN] -= np.bincount(common.column("ending").to_numpy(), own, ENDINGS)
        self.weights[: len(own)] = own
        self.weights[UNKNOWN] = ADDED

    def of(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """The symbols of learnt words."""
        if not len(self.words):
            return COMMON + endings
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[place] == words, place, COMMON + endings)


def _model(counts: Counts, weights: np.ndarray) -> HiddenStates:
    """The model that expected ``counts`` give; one occurrence of each symbol is spread over all states."""
    usual = counts.emit.sum(axis=0) + 1e-9
    usual /= usual.sum()
    shares = (counts.emit + usual) / (counts.emit.sum(axis=1, keepdims=True) + 1)
    emit = shares * weights[:, None]
    move, first = counts.move + 1, counts.first + 1
    parts = first / first.sum(), usual, move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0)
    return HiddenStates(*(x.astype(np.float32) for x in parts))


def _start() -> Counts:
    """Counts before the first round: states that differ by chance in the symbols they prefer."""
    chance = np.random.default_rng(0).dirichlet(np.ones(STATES), SYMBOLS) * 1e6
    stay = np.full((STATES, STATES), (1 - _STAY) / STATES) + np.eye(STATES) * _STAY
    return Counts(np.ones(STATES), stay * 1e6, chance)


def _round(packs: DataFrame, symbols: _Symbols, model: HiddenStates) -> Counts:
    """Expected counts over all texts to learn from, added up across tasks."""
    names = [f"state_{k}" for k in range(STATES)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counts.zero(STATES, SYMBOLS)
        for batch in batches:
            for k in range(batch.num_rows):
                pack = _Pack(batch, k)
                bounds = np.concatenate([[0], np.cumsum(np.diff(pack.bounds)[pack.learn])])
                add_counts(model, symbols.of(*_words(batch, k))[pack.learnt], bounds, total)
        rows = np.concatenate([total.emit, total.move, total.first[None]])
        used = np.flatnonzero(rows.any(axis=1))
        columns = [pa.array(used.astype(np.int32)), *(pa.array(x) for x in rows[used].T)]
        yield pa.RecordBatch.from_arrays(columns, names=["place", *names])

    schema = "place int, " + ", ".join(f"{n} double" for n in names)
    sums = packs.drop("doc_id", "pack").mapInArrow(run, schema).groupBy("place").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
    rows = np.zeros((SYMBOLS + STATES + 1, STATES))
    rows[sums.column("place").to_numpy()] = np.stack([sums.column(n).to_numpy() for n in names], axis=1)
    return Counts(rows[-1], rows[SYMBOLS:-1], rows[:SYMBOLS])


def _scored(packs: DataFrame, counts: DataFrame, symbols: _Symbols, model: HiddenStates) -> DataFrame:
    """Scores of all texts; the counts of learnt words are joined to the packs that hold them."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, pack in enumerate(batch.column("pack").to_pylist()):
                words, endings = _words(batch, k)
                numbers = np.arange(len(words), dtype=np.int32)
                columns = np.full(len(words), pack), words, numbers, symbols.of(words, endings).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["pack", "word", "number", "symbol"])

    asked = packs.select("words", "endings", "pack").mapInArrow(ask, "pack long, word long, number int, symbol int")
    told = stored(asked.join(counts.select("word", "n"), "word").select("pack", "number", "symbol", "n"))
    unit = np.log10(symbols.n_tokens + ADDED * (symbols.n_words + 1))

    def score(rows: pa.Table, told: pa.Table) -> pa.Table:
        pack, number = _Pack(rows, 0), told.column("number").to_numpy()
        size = int(pack.tokens.max()) + 1
        count, symbol = np.zeros(size, np.int64), np.full(size, UNKNOWN)
        count[number], symbol[number] = told.column("n").to_numpy(), told.column("symbol").to_numpy()
        weight = np.log10(count + ADDED)
        row = np.repeat(np.arange(len(pack.learn)), np.diff(pack.bounds))
        added = lambda values: np.bincount(row, values[pack.tokens], len(pack.learn))
        likely = log_likelihoods(model, symbol[pack.tokens], pack.bounds) / np.log(10)
        return pa.table(
            {
                "doc_id": rows.column("doc_id")[0].values,
                "held_out": ~pack.learn,
                "n_tokens": np.diff(pack.bounds),
                "n_known": added(count > 0).astype(np.int64),
                "train_tokens": np.full(len(pack.learn), symbols.n_tokens),
                "base_score": added(weight - unit),
                "score": likely + added(weight - np.log10(symbols.weights[symbol])),
            }
        )

    schema = T.StructType([T.StructField("doc_id", packs.schema["doc_id"].dataType.elementType)])
    for name, kind in (("held_out", "boolean"), ("n_tokens", "long"), ("n_known", "long"), ("train_tokens", "long")):
        schema.add(name, kind)
    schema.add("base_score", "double").add("score", "double")
    texts = packs.select("pack", "tokens", "n_tokens", "learn", "doc_id")
    return texts.groupBy("pack").cogroup(told.groupBy("pack")).applyInArrow(score, schema)


def score_texts(docs: DataFrame, learn: Column, text: str = "text") -> DataFrame:
    """The log10 probability of every text of ``docs`` under a model learnt from those for which ``learn`` holds.

    Returns ``doc_id``, ``held_out`` (not learnt from), ``n_tokens``,
    ``n_known`` (tokens that the learnt texts hold), ``train_tokens`` (tokens
    learnt from), ``base_score`` (the log10 probability if tokens did not
    depend on each other) and ``score``.

    Words end at ASCII white space, with A-Z lower-cased; every text has an
    end mark as its last token, so NULL and empty texts have one token.
    Where ``learn`` is NULL a text is held out.  Repeated rows are all scored
    and all learnt from.  An empty table gives an empty result.
    """
    packs = _packs(docs.select("doc_id", F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn")))
    counts = _counted(packs)
    symbols, expected = _Symbols(counts), _start()
    for _ in range(ROUNDS):
        expected = _round(packs, symbols, _model(expected, symbols.weights))
    return _scored(packs, counts, symbols, _model(expected, symbols.weights))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; one in five, picked by a checksum of its id, is held out."""
    check = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return score_texts(read_table(spark, folder, "documents"), check % 5 != 1)
