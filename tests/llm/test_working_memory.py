"""Steps in Python need little memory beside the batch of texts that they are given."""

from __future__ import annotations

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.jaccard_join import _cells, _sets_with_cells, _shingle_sets
from tallyhouse.llm.quality_rules import EXTRACTORS, FEATURES, QualityModel, _judged
from tallyhouse.llm.text import find_words, text_bytes, without_words


@pytest.fixture
def texts() -> pa.Array:
    """About 4 MB of made-up texts."""
    words = np.random.default_rng(3).integers(0, 50_000, (2000, 300))
    return pa.array([" ".join(f"w{k:x}" for k in row) + "\n" for row in words] + [None, "", " "])


def peak(run: Callable[[], object]) -> int:
    tracemalloc.start()
    try:
        run()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_judging_quality(texts):
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    model = QualityModel(np.ones(FEATURES * len(EXTRACTORS), np.float32), 1.0, 0.0)
    rows = []
    assert peak(lambda: rows.extend(r.num_rows for r in _judged(batch, model, "text"))) < 15 * texts.nbytes
    assert sum(rows) == len(texts)


def test_removing_words(texts):
    data, bounds = text_bytes(texts)
    words = find_words(data, bounds)
    gone = np.arange(len(words)) % 3 == 0
    left = []
    assert peak(lambda: left.append(without_words(texts, words, gone))) < 12 * texts.nbytes
    flags = iter(gone)
    want = [None if t is None else [w for w in t.split() if not next(flags)] for t in texts.to_pylist()]
    assert [None if t is None else t.split() for t in left[0].to_pylist()] == want


def test_cells_of_shingle_sets(texts):
    rows = pa.RecordBatch.from_arrays([texts], names=["text"])
    found = []
    assert peak(lambda: found.extend(_sets_with_cells(rows))) < 10 * texts.nbytes
    hashes, first = _shingle_sets(texts)
    cells, holders = _cells(hashes, first)
    assert np.array_equal(found[0], hashes) and np.array_equal(found[1], first)
    assert sorted(zip(found[3], found[2], strict=True)) == sorted(zip(holders, cells, strict=True))
