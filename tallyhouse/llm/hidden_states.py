"""Hidden Markov models over numbered symbols: expected counts for training and exact likelihoods.

Many sequences advance side by side, one symbol a step.  Long ones are cut
into runs.  Training takes each run for itself; a likelihood carries the
states across runs exactly, by following a later run from every state.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Symbols in a run, when training and when scoring.
TRAINED_RUN, SCORED_RUN = 512, 4096
#: Symbols handled together, about.
_TOGETHER = 1 << 17


@dataclass(frozen=True)
class HiddenStates:
    """Probabilities of the first state, of the next one (row: from) and of each symbol (row) in each state (column)."""

    first: np.ndarray
    later: np.ndarray
    move: np.ndarray
    emit: np.ndarray


@dataclass
class Counts:
    """Expected counts: first states, moves between states, and symbols by state."""

    first: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def zero(cls, states: int, symbols: int) -> Counts:
        return cls(np.zeros(states), np.zeros((states, states)), np.zeros((symbols, states)))


def _runs(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and sequence number of the runs of all sequences."""
    count = -(-np.diff(bounds) // length)
    owner = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    start = bounds[owner] + place * length
    return start, np.minimum(length, bounds[owner + 1] - start), owner


def _side_by_side(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Runs, longest first, in groups that hold a bounded number of symbols."""
    order = np.argsort(-sizes, kind="stable")
    group = np.cumsum(sizes[order]) // _TOGETHER
    yield from np.split(order, np.flatnonzero(np.diff(group)) + 1)


def _steps(sizes: np.ndarray) -> np.ndarray:
    """Where each step begins when the symbols of runs (longest first) are laid out step by step."""
    going = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0] if len(sizes) else 0), side="right")
    return np.concatenate([[0], np.cumsum(going)])


def _laid_out(start: np.ndarray, steps: np.ndarray) -> np.ndarray:
    going = np.diff(steps)
    place = np.repeat(np.arange(len(going)), going)
    return start[np.arange(steps[-1]) - np.repeat(steps[:-1], going)] + place


def _forward(model: HiddenStates, state: np.ndarray, seen: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State probabilities after each symbol, given those before, and the factors they were scaled by."""
    after, scale = np.empty_like(seen), np.empty(len(seen), seen.dtype)
    for k, (low, high) in enumerate(zip(steps[:-1], steps[1:], strict=True)):
        state = (state if k == 0 else state[: high - low] @ model.move) * seen[low:high]
        total = state.sum(axis=1)
        state /= total[:, None]
        after[low:high], scale[low:high] = state, total
    return after, scale


def add_counts(model: HiddenStates, symbols: np.ndarray, bounds: np.ndarray, counts: Counts) -> None:
    """Add the expected counts of the sequences that ``bounds`` cut ``symbols`` into (one Baum-Welch step)."""
    start, sizes, owner = _runs(bounds, TRAINED_RUN)
    for group in _side_by_side(sizes):
        steps = _steps(sizes[group])
        if len(steps) < 2:
            continue
        symbol = symbols[_laid_out(start[group], steps)]
        seen = model.emit[symbol]
        begins = start[group] == bounds[owner[group]]
        held, scale = _forward(model, np.where(begins[:, None], model.first, model.later), seen, steps)
        seen /= scale[:, None]
        behind = np.ones((0, held.shape[1]), held.dtype)
        moves = np.zeros_like(model.move)
        for low, high in zip(steps[-2::-1], steps[:0:-1], strict=True):
            ahead = len(behind)
            new = np.ones((high - low, held.shape[1]), held.dtype)
            if ahead:
                behind *= seen[high : high + ahead]
                moves += held[low : low + ahead].T @ behind
                new[:ahead] = behind @ model.move.T
            held[low:high] *= new
            behind = new
        counts.move += moves * model.move
        counts.first += held[: steps[1]][begins].sum(axis=0)
        for k in range(held.shape[1]):
            counts.emit[:, k] += np.bincount(symbol, held[:, k], len(counts.emit))


def log_likelihoods(model: HiddenStates, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The natural logarithm of each sequence's probability (0 for an empty one)."""
    start, sizes, owner = _runs(bounds, SCORED_RUN)
    states = len(model.first)
    begins = start == bounds[owner]
    # A first run is followed from the first states, a later one from each state in turn.
    copies = np.where(begins, 1, states)
    run = np.repeat(np.arange(len(start)), copies)
    from_state = np.arange(len(run)) - np.repeat(np.cumsum(copies) - copies, copies)
    entry = np.where(begins[run][:, None], model.first, model.move[from_state])
    ends, logs = np.empty((len(run), states)), np.zeros(len(run))
    for group in _side_by_side(sizes[run]):
        steps = _steps(sizes[run[group]])
        if len(steps) < 2:
            continue
        after, scale = _forward(model, entry[group], model.emit[symbols[_laid_out(start[run[group]], steps)]], steps)
        going = np.diff(steps)
        row = np.arange(steps[-1]) - np.repeat(steps[:-1], going)
        logs[group] = np.bincount(row, np.log(scale.astype(float)), len(group))
        ends[group] = after[steps[sizes[run[group]] - 1] + np.arange(len(group))]
    found = np.zeros(len(bounds) - 1)
    at = np.cumsum(copies) - copies
    found[owner[begins]] = logs[at[begins]]
    held, now = None, -1
    for k in np.flatnonzero(~begins):
        if owner[k] != now:
            held, now = ends[at[k] - 1] if begins[k - 1] else held, owner[k]
        top = logs[at[k] : at[k] + states].max()
        weight = held * np.exp(logs[at[k] : at[k] + states] - top)
        found[now] += top + np.log(weight.sum())
        held = weight @ ends[at[k] : at[k] + states] / weight.sum()
    return found
