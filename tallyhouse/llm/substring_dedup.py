"""Removal of word passages that a corpus repeats, within a document or across documents.

Every window of a fixed number of consecutive words gets a Rabin-Karp hash
of its word hashes.  Equal hashes are counted over the whole corpus, and
the windows that occur more than once merge into maximal intervals of
words, which are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.llm import packs
from tallyhouse.llm.text import (
    covered,
    find_words,
    per_row,
    span_hashes,
    text_bytes,
    whole_windows,
    window_hashes,
    with_columns,
    without_words,
)
from tallyhouse.session import read_table

#: Words in a window.
WINDOW = 35


def remove_repeated_passages(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with every repeated passage of at least ``window`` words cut out of ``text``.

    Words are runs of anything but ASCII white space.  A word goes if a
    window that covers it also starts at another place of the corpus; all
    copies go, and windows are judged on the input, not on what is left.
    White space after a removed word goes with it; other text is unchanged.

    Adds ``n_words`` (before removal) and ``n_removed``, replacing columns
    of these names.  A NULL text stays NULL and has no words, texts shorter
    than a window are never changed, repeated rows are repeats of each
    other, and an empty table gives an empty table.
    """

    def keys_of(rows: pa.RecordBatch) -> np.ndarray:
        data, bounds = text_bytes(rows.column(text))
        words = find_words(data, bounds)
        return window_hashes(span_hashes(data, words.starts, words.ends), window)[whole_windows(words, window)]

    def cut(rows: pa.RecordBatch, counts: np.ndarray, _: int) -> pa.RecordBatch:
        column = rows.column(text)
        data, bounds = text_bytes(column)
        words = find_words(data, bounds)
        gone = covered(whole_windows(words, window)[counts > 1], window, len(words))
        return with_columns(
            rows,
            {
                text: without_words(column, words, gone),
                "n_words": pa.array(words.counts.astype(np.int64)),
                "n_removed": pa.array(per_row(gone.astype(np.int64), words.first)),
            },
        )

    added = ("n_words", "n_removed")
    kept = [f for f in docs.schema.fields if f.name not in (text, *added)]
    schema = T.StructType([*kept, T.StructField(text, T.StringType()), *[T.StructField(n, T.LongType()) for n in added]])
    out = packs.map_with_counts(packs.pack(docs.drop(*added), text), keys_of, cut, schema)
    return out.select(*[c for c in docs.columns if c not in added], *added)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, the words removed, and a digest of the kept words joined by blanks."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256")
    )
