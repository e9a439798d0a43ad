"""A full-text index over numbered words: backward search through wavelet-matrix ranks.

All steps work on arrays, so many phrases are searched at once.
"""

from __future__ import annotations

import numpy as np

_SAMPLE = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` in order, by doubling the compared length.

    Every 0 is a separator of its own, so no comparison runs past one.
    """
    separators = text == 0
    rank = text.astype(np.int64) + int(separators.sum())
    rank[separators] = np.arange(separators.sum())
    step = 0
    while True:
        after = np.zeros(len(text), np.int64)
        if step:
            after[:-step] = rank[step:] + 1
        key = rank * (int(rank.max(initial=0)) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.ones(len(text), bool)
        new[1:] = key[order[1:]] != key[order[:-1]]
        rank[order] = np.cumsum(new) - 1
        if new.all():
            return order
        step = max(1, 2 * step)


class FmIndex:
    """An index of ``text``, an array of word numbers in which 0 separates pieces."""

    def __init__(self, text: np.ndarray) -> None:
        order = suffix_order(text)
        before = np.where(order > 0, text[order - 1], 0)
        self.last = before
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.place = np.where((order % _SAMPLE == 0) | (before == 0), order, -1)
        self.levels = []
        for bit in reversed(range(int(text.max(initial=0)).bit_length())):
            ones = (before >> bit) & 1 == 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(~ones)])))
            before = np.concatenate([before[~ones], before[ones]])

    def _step(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Where suffixes go when ``words`` are put before them: smaller words plus rank up to ``rows``."""
        begin = np.zeros_like(rows)
        end = rows
        for bit, zeros in self.levels:
            one = (words >> bit) & 1 == 1
            begin = np.where(one, zeros[-1] + begin - zeros[begin], zeros[begin])
            end = np.where(one, zeros[-1] + end - zeros[end], zeros[end])
        return self.smaller[words] + end - begin

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find all ``phrases``, one a row, each filling the first ``lengths`` places.

        Returns the phrase number and the start position of every occurrence.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last))
        known = len(self.smaller) - 1
        for place in reversed(range(phrases.shape[1])):
            on = np.flatnonzero((lengths > place) & (low < high))
            words = phrases[on, place]
            high[on[words >= known]] = 0
            on, words = on[words < known], words[words < known]
            low[on], high[on] = self._step(words, low[on]), self._step(words, high[on])
        found = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), found)
        row = np.arange(len(phrase)) - np.repeat(np.cumsum(found) - found, found) + np.repeat(low, found)
        return phrase, self._locate(row)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: walk back to one whose position is stored."""
        position = np.zeros(len(rows), np.int64)
        on = np.arange(len(rows))
        rows = rows.copy()
        for steps in range(_SAMPLE + 1):
            known = self.place[rows[on]] >= 0
            position[on[known]] = self.place[rows[on[known]]] + steps
            on = on[~known]
            if not len(on):
                break
            rows[on] = self._step(self.last[rows[on]], rows[on])
        return position
