"""The hidden Markov model against sums over all paths, and scores of documents against plain Python."""

from __future__ import annotations

import itertools
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import hidden_states
from tallyhouse.llm.hidden_states import Counts, HiddenStates, add_counts, log_likelihoods
from tallyhouse.llm.language_model import document_likelihoods


@pytest.fixture
def model() -> HiddenStates:
    rng = np.random.default_rng(5)
    first, later = rng.dirichlet(np.ones(2), 2)
    return HiddenStates(first, later, rng.dirichlet(np.ones(2), 2), rng.dirichlet(np.ones(4), 2).T.copy())


def paths(model: HiddenStates, symbols: np.ndarray):
    """Every path of states with its probability."""
    for states in itertools.product(range(2), repeat=len(symbols)):
        chance = model.first[states[0]] * model.emit[symbols[0], states[0]]
        for k in range(1, len(symbols)):
            chance *= model.move[states[k - 1], states[k]] * model.emit[symbols[k], states[k]]
        yield states, chance


def sequences() -> tuple[np.ndarray, np.ndarray]:
    sizes = [3, 1, 9, 0, 7, 2]
    return np.random.default_rng(1).integers(0, 4, sum(sizes)), np.concatenate([[0], np.cumsum(sizes)])


@pytest.mark.parametrize("run", [2, 3, 4096])
def test_likelihoods_do_not_depend_on_runs(model, monkeypatch, run):
    monkeypatch.setattr(hidden_states, "SCORED_RUN", run)
    symbols, bounds = sequences()
    want = [math.log(sum(p for _, p in paths(model, symbols[a:b]))) if b > a else 0 for a, b in itertools.pairwise(bounds)]
    np.testing.assert_allclose(log_likelihoods(model, symbols, bounds), want)


def test_expected_counts(model):
    symbols, bounds = sequences()
    got, want = Counts.zero(2, 4), Counts.zero(2, 4)
    add_counts(model, symbols, bounds, got)
    for a, b in itertools.pairwise(bounds):
        found = list(paths(model, symbols[a:b])) if b > a else []
        for states, chance in found:
            chance /= sum(p for _, p in found)
            want.first[states[0]] += chance
            for one, other in itertools.pairwise(states):
                want.move[one, other] += chance
            for state, symbol in zip(states, symbols[a:b], strict=True):
                want.emit[symbol, state] += chance
    for name in ("first", "move", "emit"):
        np.testing.assert_allclose(getattr(got, name), getattr(want, name))


def tokens(text: str | None) -> list[str]:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", text), "\n"]


@pytest.mark.parametrize("which", ["odd_folder", "small", "empty_folder"])
def test_documents(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = {r.doc_id: tokens(r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in rows}
    counts = Counter(t for i, text in rows.items() if not held[i] for t in text)
    total = sum(counts.values())
    found = {r.doc_id: r for r in document_likelihoods(spark, folder).collect()}
    assert found.keys() == rows.keys()
    for i, text in rows.items():
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in text)
        assert tuple(found[i])[1:5] == (held[i], len(text), sum(counts[t] > 0 for t in text), total)
        assert found[i].base_score == pytest.approx(base)
        assert -math.inf < found[i].score < 0
    if which == "small":
        gain = [(found[i].score - found[i].base_score) / len(rows[i]) for i in rows if held[i] and len(rows[i]) > 20]
        assert np.mean(gain) > 0.1
