"""Batches hold every token once, within the budget, in the best buckets."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.packing import BATCH_TOKENS, CONTEXT, TOKEN, bucket_lengths, pack, packed_documents


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=8), st.integers(1, 4))
def test_buckets_minimise_padding(histogram, buckets):
    lengths = sorted(histogram)

    def padding(bounds) -> int:
        return sum((min(b for b in bounds if b >= n) - n) * c for n, c in histogram.items())

    choices = [c for k in range(1, buckets + 1) for c in combinations(lengths, min(k, len(lengths))) if c[-1] == lengths[-1]]
    found = bucket_lengths(np.array(lengths), np.array([histogram[n] for n in lengths]), buckets)
    assert len(found) <= buckets and found == sorted(found)
    assert padding(found) == min(map(padding, choices))


def test_every_token_is_packed_once(spark, odd_folder, odd_corpus):
    spans, batches = defaultdict(list), defaultdict(list)
    for r in packed_documents(spark, odd_folder).collect():
        spans[r["doc_id"]].append((r["first_token"], r["n_tokens"]))
        batches[r["batch"]].append(r)
    for doc_id, text in odd_corpus:
        end = 0
        for first, size in sorted(spans[doc_id]):
            assert first == end and 0 < size <= CONTEXT
            end += size
        assert end == len(regex.findall(TOKEN.replace(r"\s", r" \t\n\x0B\f\r"), text or ""))
    for rows in batches.values():
        assert len({r["bucket_length"] for r in rows}) == 1
        assert len(rows) * rows[0]["bucket_length"] <= BATCH_TOKENS
        assert all(r["n_tokens"] <= r["bucket_length"] for r in rows)
        assert sorted(r["place"] for r in rows) == list(range(len(rows)))


def test_sequences_hold_the_text_of_their_tokens(spark, odd_corpus):
    docs = spark.createDataFrame([*odd_corpus, (-1, " \n a1234 b  c, d\t")], "doc_id long, text string")
    for context in (3, CONTEXT):
        parts = defaultdict(list)
        for r in pack(docs, context=context, texts=True).collect():
            assert r["n_tokens"] == len(regex.findall(TOKEN.replace(r"\s", r" \t\n\x0B\f\r"), r["text"]))
            parts[r["doc_id"]].append((r["first_token"], r["text"]))
        for doc_id, text in docs.collect():
            assert "".join(t for _, t in sorted(parts[doc_id])) == (text if text and text.strip() else "")


def test_repeated_ids_own_lengths_and_empty_tables(spark, empty_folder):
    docs = spark.createDataFrame([(1, 5, 0)] * 7 + [(None, 5, 0), (2, 0, 0), (3, None, 0)], "doc_id int, size int, batch int")
    rows = pack(docs, docs["size"], context=4, batch_tokens=8).collect()
    assert len(rows) == 16 and sum(r["n_tokens"] for r in rows) == 40
    assert packed_documents(spark, empty_folder).count() == 0
