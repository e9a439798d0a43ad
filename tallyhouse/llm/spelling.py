"""Spelling variants: words of a corpus that differ by one letter, and the common form each goes back to.

Two words that differ by one letter agree in their first or in their last
half.  Words are therefore dealt to tasks by their halves, and each task
builds a two-way index of its words (:mod:`tallyhouse.llm.two_way_index`):
a search matches one half exactly and goes on across the other with one
error.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.packs import stored
from tallyhouse.llm.two_way_index import TwoWayIndex
from tallyhouse.session import read_table

#: Letters of words: A-Z, a-z and the second half of Latin-1 from its first letter on.
LETTERS = "A-Za-zÀ-ÿ"
#: Fewest letters and occurrences of a word.
SHORTEST, RAREST = 7, 2
#: How many times as common as a word its form is at least.
TIMES = 10
#: One word in so many loses a letter (see :func:`misspelt`).
MISSPELT = 31
#: Words of one half that are indexed together, and words that a task gets, about.
BLOCK, TASK_WORDS = 20_000, 20_000


def words_of(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id`` and ``word`` of every run of at least :data:`SHORTEST` letters, with A-Z lower-cased."""
    runs = F.regexp_extract_all(F.col(text), F.lit(f"([{LETTERS}]{{{SHORTEST},}})"), F.lit(1))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", ascii_uppercase, ascii_lowercase)
    )


def misspelt(key: Column, word: Column) -> Column:
    """``word``, with one letter left out in one of :data:`MISSPELT` cases, picked by a checksum of ``key`` and word."""
    check = F.crc32(F.concat(F.coalesce(key.cast("string"), F.lit("")), F.lit(":"), word))
    at = (check % F.char_length(word)).cast("int")
    return F.when(
        check % MISSPELT == 0, F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.char_length(word)))
    ).otherwise(word)


def vocabulary(words: DataFrame) -> DataFrame:
    """``word`` and its number of occurrences ``n``, without short and rare ones."""
    counted = words.where(F.char_length("word") >= SHORTEST).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= RAREST)


def _halves(words: DataFrame) -> DataFrame:
    """``words`` once for each half by which a word one letter apart may be found.

    ``shorter`` tells that this row looks for words with a letter less, and
    ``half`` is the number of letters that have to agree at one end.  Rows
    with equal ``place`` agree in them.
    """
    length, kinds = F.char_length("word"), []
    for shorter in (False, True):
        least = length - 1 if shorter else length  # letters of the shorter of two words
        for backwards in (False, True):
            half = F.floor(least / 2) if not backwards else least - F.floor(least / 2)
            half = half.cast("int")
            part = F.substring("word", length - half + 1, half) if backwards else F.substring("word", F.lit(1), half)
            kinds.append(
                F.struct(
                    F.lit(shorter).alias("shorter"),
                    F.lit(backwards).alias("backwards"),
                    half.alias("half"),
                    F.xxhash64(least, F.lit(backwards), part).alias("place"),
                )
            )
    return words.select("word", "n", F.explode(F.array(*kinds)).alias("kind")).select("word", "n", "kind.*")


def _letters(words: list[str]) -> tuple[list[np.ndarray], int]:
    """Words as arrays of letter numbers from 1, in the order of code points, and the number after the last."""
    code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    known, number = np.unique(code, return_inverse=True)
    return np.split(number + 1, np.cumsum([len(w) for w in words])[:-1]), len(known) + 1


def _search(rows: pa.Table) -> pa.Table:
    """Pairs of words of one task that are one letter apart, as far as the rows look for them."""
    words, first, of = np.unique(rows.column("word").to_numpy(), return_index=True, return_inverse=True)
    letters, count = _letters(list(words))
    counts = rows.column("n").to_numpy()[first]
    indexed = np.unique(of[rows.column("own").to_numpy()])
    kinds = {k: rows.column(k).to_numpy() for k in ("shorter", "backwards", "half")}
    pairs = [np.empty((0, 2), np.int64)]
    index = TwoWayIndex([letters[k] for k in indexed], count) if len(indexed) else None
    for backwards in (False, True) if index else ():
        use = np.flatnonzero(kinds["backwards"] == backwards)
        if not len(use):
            continue
        step = -1 if backwards else 1
        text = np.concatenate([part for k in range(len(words)) for part in (letters[k][::step], [0])])
        start = np.concatenate([[0], np.cumsum([len(x) + 1 for x in letters])])[of[use]]
        query, near = index.one_error(text, start, kinds["half"][use], kinds["shorter"][use], backwards)
        pairs.append(np.stack([of[use][query], indexed[near]], axis=1))
    found = np.unique(np.concatenate(pairs), axis=0)
    return pa.table(
        {
            "word": pa.array(words[found[:, 0]], pa.string()),
            "near": pa.array(words[found[:, 1]], pa.string()),
            "near_n": pa.array(counts[found[:, 1]], pa.int64()),
        }
    )


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for every two of the distinct ``words (word, n)`` that are one letter apart.

    One letter apart means one inserted, deleted or replaced.  Each pair is
    returned both ways.  Words have at least two letters.  A half that very
    many words share is indexed in blocks, each searched for all of them.
    """
    rows = _halves(words)
    places = rows.groupBy("place").agg(F.count("*").alias("size")).where("size > 1")
    rows = stored(rows.join(places.withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int")).drop("size"), "place"))
    total = rows.agg(F.sum("blocks")).first()[0] or 0
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")) == F.col("block")
    task = F.pmod(F.xxhash64("place", "block"), F.lit(1 + total // TASK_WORDS))
    found = rows.select("word", "n", "shorter", "backwards", "half", own.alias("own"), task.alias("task"))
    return found.groupBy("task").applyInArrow(_search, "word string, near string, near_n long").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the links of ``forms (word, form, form_n)`` lead in the end.

    A form is at least :data:`TIMES` times as common as its word, so chains
    have no more links than the largest count has digits; each join doubles
    the links followed.
    """
    links = stored(forms.select("word", F.col("form").alias("root")))
    longest = len(str(forms.agg(F.max("form_n")).first()[0] or 0))
    followed = 1
    while followed < longest:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = stored(links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
        followed *= 2
    return links


def spelling_forms(words: DataFrame) -> DataFrame:
    """The common form of each of the distinct ``words (word, n)``.

    Returns ``word``, ``form`` (of the words one letter apart the most
    frequent one, the first in the order of code points among equals, if it
    is at least :data:`TIMES` times as frequent; else NULL), ``root`` (where
    forms of forms lead; the word itself without one), ``n``, ``n_near``
    (words one letter apart) and ``form_n``.  An empty table gives an empty
    result.
    """
    words = stored(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    known = words.join(near, "word", "left")
    common = -F.col("best.less") >= TIMES * F.col("n")
    known = stored(
        known.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(common, F.col("best.near")).alias("form"),
            F.when(common, -F.col("best.less")).alias("form_n"),
        )
    )
    known = known.join(_roots(known.where("form IS NOT NULL")), "word", "left")
    return known.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_spelling_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling forms over all documents, of which one word in :data:`MISSPELT` is misspelt on purpose.

    The stored texts hold few misspellings of their own; the letters left
    out stand for them.
    """
    words = words_of(read_table(spark, folder, "documents"))
    return spelling_forms(vocabulary(words.select(misspelt(F.col("doc_id"), F.col("word")).alias("word"))))
