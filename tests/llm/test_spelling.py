"""Spelling forms against plain Python that compares all words."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import spelling
from tallyhouse.llm.spelling import corpus_spelling_forms, near_words, spelling_forms


def apart(one: str, other: str) -> bool:
    """Whether one letter inserted, deleted or replaced turns one word into the other."""
    if one == other or abs(len(one) - len(other)) > 1:
        return False
    same = 0
    while same < min(len(one), len(other)) and one[same] == other[same]:
        same += 1
    if len(one) == len(other):
        return one[same + 1 :] == other[same + 1 :]
    return one[same:] == other[same + 1 :] or one[same + 1 :] == other[same:]


def forms(counts: dict[str, int]) -> dict[str, tuple]:
    found = {}
    for word, n in counts.items():
        near = sorted((-m, w) for w, m in counts.items() if apart(w, word))
        form = near[0][1] if near and -near[0][0] >= 10 * n else None
        found[word] = (form, n, len(near), counts[form] if form else None)
    roots = {}
    for word in counts:
        root = word
        while found[root][0]:
            root = found[root][0]
        roots[word] = root
    return {w: (f[0], roots[w], *f[1:]) for w, f in found.items()}


def corpus_words(rows: list[tuple[int, str | None]]) -> Counter:
    counts = Counter()
    for key, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            check = zlib.crc32(f"{key}:{run}".encode())
            at = check % len(run)
            counts[run if check % 31 else run[:at] + run[at + 1 :]] += 1
    return Counter({w: n for w, n in counts.items() if len(w) >= 7 and n >= 2})


@settings(max_examples=150, deadline=None)
@given(st.sets(st.text("abé", min_size=2, max_size=8), min_size=1, max_size=40))
def test_every_pair_is_found(words):
    import pyarrow as pa

    rows = []
    for word in words:
        for shorter in (False, True):
            least = len(word) - shorter
            if least > 1:
                rows += [(word, 1, shorter, b, least - least // 2 if b else least // 2, True) for b in (False, True)]
    columns = zip(*rows, strict=True)
    names = ("word", "n", "shorter", "backwards", "half", "own")
    found = spelling._search(pa.table(dict(zip(names, map(list, columns), strict=True))))
    got = set(zip(found.column("word").to_pylist(), found.column("near").to_pylist(), strict=True))
    assert got == {(a, b) for a in words for b in words if apart(a, b)}


@pytest.mark.parametrize("block", [20_000, 3])
def test_blocks_and_chains(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "TASK_WORDS", 5)
    counts = {"mountain": 9000, "mountains": 800, "mountaims": 50, "montaims": 4, "montaim": 4, "fountain": 9000}
    counts |= {f"station{c}": 3 for c in "abcdefghijkl"} | {"x" * 3000: 2, "x" * 3001: 40, "separat": 2}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    pairs = {(r.word, r.near) for r in near_words(words).collect()}
    assert pairs == {(a, b) for a in counts for b in counts if apart(a, b)}
    assert {r.word: tuple(r[1:]) for r in spelling_forms(words).collect()} == forms(counts)


@pytest.mark.parametrize("which", ["odd_folder", "small", "empty_folder"])
def test_documents(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = corpus_spelling_forms(spark, folder)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {r.word: tuple(r[1:]) for r in got.collect()} == forms(corpus_words(rows))
