"""Removal of repeated byte strings against plain Python."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from brute import digest, repeated_bytes_removed
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import packs
from tallyhouse.llm.suffix_dedup import _contexts, documents_without_repeated_bytes, remove_repeated_bytes
from tallyhouse.llm.suffix_sort import equal_windows


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("ab", max_size=60), min_size=1, max_size=5), st.sampled_from([1, 3, 8, 9, 20, 33]))
def test_equal_windows(pieces, width):
    starts = [(k, at) for k, p in enumerate(pieces) for at in range(len(p) - width + 1)]
    counts = Counter(pieces[k][at : at + width] for k, at in starts)
    offset = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
    want = sorted(int(offset[k]) + at for k, at in starts if counts[pieces[k][at : at + width]] > 1)
    data = np.frombuffer("".join(pieces).encode(), np.uint8)
    assert np.flatnonzero(equal_windows(data, offset[1:], width)).tolist() == want


@pytest.mark.parametrize("which", ["odd_folder", "small"])
def test_documents(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    want = {i: x for (i, _), x in zip(rows, repeated_bytes_removed([t for _, t in rows]), strict=True)}
    assert {r[0]: tuple(r[1:]) for r in documents_without_repeated_bytes(spark, folder).collect()} == want


def test_a_passage_in_very_many_documents(spark):
    def letters(seed: int, size: int) -> str:
        return "".join(random.Random(seed).choices("abcdefgh é", k=size))

    shared = letters(0, 600)
    texts = [letters(100 + k, 250) + shared[k % 3 :] + letters(900 + k % 290, 250) for k in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)
    sorted_together = _contexts(packs.pack(docs, "text"), "text").where("NOT common").groupBy("anchor").count()
    assert (sorted_together.agg({"count": "max"}).first()[0] or 0) < packs.MOST
    rows = remove_repeated_bytes(docs).orderBy("doc_id").collect()
    found = [(r["n_bytes"], r["n_removed"], r["n_spans"], digest(bytes(r["kept"]))) for r in rows]
    assert found == [tuple(x) for x in repeated_bytes_removed(texts)]


def test_empty_and_clashing_columns(spark, empty_folder):
    assert documents_without_repeated_bytes(spark, empty_folder).count() == 0
    docs = spark.createDataFrame([(1, "ab", "x", 0), (2, None, "y", 0)], "pack int, text string, start string, n_bytes int")
    rows = remove_repeated_bytes(docs).orderBy("pack").collect()
    assert [tuple(r) for r in rows] == [(1, "x", b"ab", 2, 0, 0), (2, "y", b"", 0, 0, 0)]
