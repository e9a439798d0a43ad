"""Language prediction: exact code lengths, held-out accuracy and odd texts."""

from __future__ import annotations

from math import isclose, log2

import numpy as np
import pyarrow as pa

from tallyhouse.llm.language_id import UNDETERMINED, code_lengths, document_languages, fit, identify_language
from tallyhouse.llm.text import text_bytes


def test_held_out_documents(spark, medium):
    truth = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang")
    got = document_languages(spark, medium)
    assert got.count() == truth.count()
    rows = got.where(f"held_out AND lang_pred <> '{UNDETERMINED}'").join(truth.where("lang IS NOT NULL"), "doc_id").collect()
    assert len(rows) > 100
    assert sum(r["lang_pred"] == r["lang"] for r in rows) / len(rows) > 0.97


def test_odd_and_empty_tables(spark, odd_folder, empty_folder, odd_corpus):
    got = {r["doc_id"]: r for r in document_languages(spark, odd_folder).collect()}
    assert len(got) == len(odd_corpus)
    for doc_id, text in odd_corpus:
        lettered = any(c.isalpha() for c in text or "")
        assert got[doc_id]["lang_pred"] == ("en" if lettered else UNDETERMINED)
        assert 0 <= got[doc_id]["score"] <= 1
    assert document_languages(spark, empty_folder).count() == 0


def _counts(text: str) -> dict[bytes, int]:
    padded, out = b"   " + text.encode(), {}
    for k in range(len(text.encode())):
        run = padded[k : k + 4]
        out[run] = out.get(run, 0) + 1
    return out


def test_code_lengths_equal_a_direct_prediction():
    """Bits from the tables against escapes followed one by one."""
    trained = {"aa": "abra cadabra abra", "bb": "banana bandana anna é"}
    counts = {k: _counts(t) for k, t in trained.items()}
    number = lambda run: int.from_bytes(run, "big")
    model = fit({k: (np.array([number(r) for r in c]), np.array(list(c.values()))) for k, c in counts.items()})
    alphabet = {b for t in trained.values() for b in t.encode()} | {32}

    def bits(language: str, run: bytes) -> float:
        cost = 0.0
        for width in (3, 2, 1, 0):
            own = {}
            for r, n in counts[language].items():
                if r[3 - width : 3] == run[3 - width : 3]:
                    own[r[3]] = own.get(r[3], 0) + n
            if not own:
                continue
            total = sum(own.values()) + len(own)
            if run[3] in own:
                return cost - log2(own[run[3]] / total)
            cost -= log2(len(own) / total)
        return cost + log2(len(alphabet) + 1)

    texts = ["abracadabra", "banana", "é anna zz", ""]
    got = code_lengths(model, *text_bytes(pa.array(texts)))
    for row, text in enumerate(texts):
        padded = b"   " + text.encode()
        runs = [padded[k : k + 4] for k in range(len(text.encode()))]
        for column, language in enumerate(model.languages):
            assert isclose(got[row, column], sum(bits(language, r) for r in runs), abs_tol=1e-3)


def test_rare_languages_keep_their_contexts():
    """A language with few texts is told apart by its longest contexts beside one with very many."""
    rng = np.random.default_rng(3)
    large = np.unique(rng.integers(97, 123, (200_000, 4)) @ (1 << np.array([24, 16, 8, 0])))
    small = {k: _counts(t) for k, t in {"ab": "abcabcabc", "ba": "acbacbacb"}.items()}
    counts = {k: (np.array([int.from_bytes(r, "big") for r in c]), np.array(list(c.values()))) for k, c in small.items()}
    alone, beside = fit(counts), fit(counts | {"large": (large, np.full(len(large), 1000))})
    text = text_bytes(pa.array(["abcabc", "acbacb"]))
    assert np.allclose(code_lengths(alone, *text), code_lengths(beside, *text)[:, :2])


def test_columns_of_the_table_stay(spark):
    docs = spark.createDataFrame([("abc", "mine", 1.5)], "text string, _lettered string, score double")
    row = identify_language(docs, fit({"xx": (np.array([0x20202061]), np.array([1]))})).first()
    assert (row["_lettered"], row["lang_pred"], row["score"]) == ("mine", "xx", 1.0)
