"""Groups of near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
from brute import components
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import jaccard_join
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.count_tree import CountTree
from tallyhouse.llm.jaccard_join import _cells, document_near_duplicates, near_duplicates, without_near_duplicates


@pytest.mark.parametrize("which", ["odd_folder", "small", "medium"])
def test_groups_of_documents(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert {r[0]: (r[1], r[2]) for r in document_near_duplicates(spark, folder).collect()} == components(rows)


def test_sets_around_the_bound(spark):
    """Made-up texts of every size that differ in about as many shingles as linked texts may."""
    rng, texts = random.Random(5), []
    for size in [5, 6, 8, 9, 10, 13, 14, 15, 20, 30, 44, 45, 64, 66, 97, 98, 150, 400, 1500]:
        base = [f"w{rng.random()}" for _ in range(size)]
        for edits in range(5):
            words = list(base)
            for at in rng.sample(range(size), min(size, edits * max(1, size // 60))):
                words[at] = f"e{rng.random()}"
            texts.append(" ".join(words + [f"t{rng.random()}" for _ in range(edits * size // 25)]))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == components(sorted(rows))


def test_large_group_is_not_linked_pair_by_pair(spark, monkeypatch):
    """Made-up near copies: most link only with the tenth of them that has few changes, each with all of those."""
    rng, texts, links = random.Random(3), [], []
    for k in range(400):
        words = [f"w{at}" for at in range(200)]
        for at in rng.sample(range(200), 3 if k % 10 else 1):
            words[at] = f"e{rng.random()}"
        texts.append((k, " ".join(words)))
    monkeypatch.setattr(jaccard_join, "connected_components", lambda x: links.append(x.count()) or connected_components(x))
    got = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == components(texts)
    assert max(links) <= 8 * len(texts)


def test_null_and_repeated_ids(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame(
        [(None, text, 1), (4, text, 2), (4, text, 2), (2, text, 3), (None, None, 4), (9, "", 5)],
        "doc_id int, text string, set_id int",
    )
    got = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert got == sorted([(None, 3, 2), (4, 3, 2), (4, 3, 2), (2, 3, 2), (None, 0, None), (9, 0, 9)], key=str)


def test_empty_table(spark, empty_folder):
    assert document_near_duplicates(spark, empty_folder).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    want = {k: 1 for k in range(2, 41)} | {k: 100 for k in range(101, 140)} | {201: 200}
    assert got == want


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 90), st.integers(0, 1000))
def test_tree_finds_every_pair_within_the_bound(size, seed):
    rng = np.random.default_rng(seed)
    points = rng.poisson(rng.choice([0.5, 3, 20], size=(size, 1)), (size, 8)).astype(np.int32)
    one, other = CountTree(points).pairs(0.8)
    got = {tuple(sorted(p)) for p in zip(one.tolist(), other.tolist(), strict=True)}
    total = points.sum(axis=1)
    want = {
        (a, b)
        for a in range(size)
        for b in range(a + 1, size)
        if 1.8 * np.minimum(points[a], points[b]).sum() >= 0.8 * (total[a] + total[b]) - 1e-6
    }
    assert got == want and len(one) == len(got)


def test_one_row_of_each_group_is_kept(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame(
        [(5, text, 1), (4, text, 2), (4, text, 2), (None, text, 3), (None, None, 4), (None, "", 5), (9, "other", 6), (8, "OTHER", 7)],
        "doc_id int, text string, set_id int",
    )
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["set_id"] for r in kept.collect()) == [2, 4, 5, 7]


def test_short_texts_take_little_memory():
    hashes = np.random.default_rng(2).integers(0, 1 << 63, 60_000).astype(np.uint64)
    tracemalloc.start()
    cells, holders = _cells(hashes, np.arange(60_001))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(cells) == len(holders) >= 60_000
    assert peak < 50 << 20
