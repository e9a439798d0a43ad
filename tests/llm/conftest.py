"""Small corpora for the operators that prepare training texts."""

from __future__ import annotations

import random

import pytest

_SYLLABLES = ["ka", "lo", "mi", "ter", "sun", "vel", "dra", "po", "ne", "shi", "gor", "é", "ßu", "ña"]


def prose(seed: int, words: int) -> str:
    """Made-up words, always the same for a seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def corpus() -> list[tuple[int, str | None]]:
    """Made-up documents with every awkward case: NULL, empty, blank, very long, repeated and nearly repeated texts."""
    shared, base = prose(1, 60), prose(2, 300).split()
    near = [" ".join(base[: 40 * k] + [f"edit{k}"] + base[40 * k + 1 :]) for k in range(6)]
    loop = prose(3, 7)
    rows = [
        None, "", "   \n\t ", "one", "one", "Four words and more", "four WORDS and more",
        prose(4, 9), prose(5, 10), prose(6, 200), prose(6, 200), prose(6, 200).upper(),
        f"{prose(7, 50)} {shared} {prose(8, 50)}", f"{shared}\n{prose(9, 80)}", f"{prose(10, 5)}\n\n{shared}",
        *near, " ".join([loop] * 40), "\n".join([prose(11, 12)] * 9), "x" * 70_000, f"{'y' * 70_000} {shared}",
        prose(12, 20_000), "# $5 | <b>50 %</b> & *more* " * 6, "a b   c\u0085d\x0be\x1ff " * 30,
        "é" * 150 + prose(13, 30), "é" * 150 + prose(14, 30),
    ]
    return list(enumerate(rows))


@pytest.fixture(scope="session")
def odd_corpus() -> list[tuple[int, str | None]]:
    return corpus()


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory, odd_corpus) -> str:
    """The corpus as stored tables; benchmark items are passages of it, short texts, NULL and empty."""
    folder = tmp_path_factory.mktemp("corpus")
    texts = [t for _, t in odd_corpus]
    words = prose(6, 200).split()
    items = [" ".join(words[20:45]), prose(1, 60), "Four, words!", "", None, "!!", prose(99, 30), " ".join(words[30:60])]
    docs = spark.createDataFrame(odd_corpus, "doc_id long, text string").selectExpr(
        "doc_id", "text", "'en' AS lang", "'made up' AS source", "length(text) AS n_chars"
    )
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, int(len((t or "").split()) > 30), 0) for i, t in odd_corpus]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert len(texts) == len(set(range(len(texts))))
    return str(folder)


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory, odd_folder) -> str:
    """The same tables without rows."""
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{odd_folder}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
