"""Quality counts, repeated passages and benchmark passages against plain Python on whole tables."""

from __future__ import annotations

import pytest
from brute import benchmark_found, quality_counts, repeated_words_removed

from tallyhouse.llm.decontamination import benchmark_hits, remove_benchmark_passages
from tallyhouse.llm.quality_rules import document_quality_verdicts
from tallyhouse.llm.substring_dedup import documents_without_repeated_passages, remove_repeated_passages


@pytest.fixture(params=["made up", "stored"])
def folder(request, odd_folder, small) -> str:
    return odd_folder if request.param == "made up" else small


def documents(spark, folder: str) -> list[tuple[int, str | None]]:
    return [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def test_quality_counts(spark, folder):
    got = {r["doc_id"]: r for r in document_quality_verdicts(spark, folder).collect()}
    rows = documents(spark, folder)
    assert len(got) == len(rows)
    for doc_id, text in rows:
        r = got[doc_id]
        counts = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"])
        assert counts == quality_counts(text), doc_id
        assert not (r["base_failed"] and r["kept"])


def test_repeated_passages(spark, folder):
    rows = documents(spark, folder)
    want = {i: x for (i, _), x in zip(rows, repeated_words_removed([t for _, t in rows]), strict=True)}
    got = {r[0]: tuple(r[1:]) for r in documents_without_repeated_passages(spark, folder).collect()}
    assert got == want


def test_benchmark_passages(spark, folder):
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    rows = documents(spark, folder)
    want = {i: x for (i, _), x in zip(rows, benchmark_found([t for _, t in rows], items), strict=True)}
    got = {r[0]: tuple(r[1:]) for r in benchmark_hits(spark, folder).collect()}
    assert got == want


def test_empty_tables(spark, empty_folder):
    for query in (document_quality_verdicts, documents_without_repeated_passages, benchmark_hits):
        assert query(spark, empty_folder).count() == 0


def test_clashing_columns_are_replaced_and_others_stay(spark):
    passage = " ".join(f"w{k}" for k in range(40))
    docs = spark.createDataFrame(
        [(1, "x", f"before {passage} after", -1, -1), (2, None, passage, -1, -1), (3, "z", None, -1, -1)],
        "doc_id int, pack string, text string, n_words int, n_removed int",
    )
    left = {r["doc_id"]: r for r in remove_repeated_passages(docs).collect()}
    assert [left[1][c] for c in ("pack", "text", "n_words", "n_removed")] == ["x", "before after", 42, 40]
    assert [left[2][c] for c in ("text", "n_words", "n_removed")] == ["", 40, 40]
    assert [left[3][c] for c in ("text", "n_words", "n_removed")] == [None, 0, 0]

    benchmark = spark.createDataFrame([("q1", " ".join(f"W{k}" for k in range(10)))], "item_id string, text string")
    hits = {r["doc_id"]: r for r in remove_benchmark_passages(docs, benchmark).collect()}
    assert hits[1]["items"] == ["q1"] and hits[1]["n_hit"] == 10 and hits[1]["text"].startswith("before w10 w11")
    assert hits[3]["text"] is None and hits[3]["items"] == []
