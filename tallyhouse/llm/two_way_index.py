"""A full-text index over a list of words that extends matches to the left and to the right.

Two indexes are kept, one of the words and one of the words read backwards.
A match is a range of sorted suffixes in either; putting a letter on one
side narrows the range there and moves the range of the other along.  All
steps work on arrays of matches.
"""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.fm_index import suffix_order

#: The letter number of the border between words.
BORDER = 0


class _Ranks:
    """Letters before the sorted suffixes of a text, as a wavelet matrix."""

    def __init__(self, text: np.ndarray, letters: int) -> None:
        order = suffix_order(text)
        before = np.where(order > 0, text[order - 1], letters)  # nothing stands before the text: a letter of its own
        self.letters = letters
        self.begin = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=letters))])
        self.levels = []
        for bit in reversed(range(letters.bit_length())):
            ones = (before >> bit) & 1 == 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(~ones)])))
            before = np.concatenate([before[~ones], before[ones]])

    def put(self, letter: np.ndarray, low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Put ``letter`` before each match: its new range, and how many matches have a smaller letter there."""
        start, high, smaller = np.zeros_like(low), low + size, np.zeros_like(low)
        for bit, zeros in self.levels:
            one = (letter >> bit) & 1 == 1
            smaller += np.where(one, zeros[high] - zeros[low], 0)
            start, low, high = (np.where(one, zeros[-1] + x - zeros[x], zeros[x]) for x in (start, low, high))
        return self.begin[letter] + low - start, high - low, smaller

    def all_before(self, low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every letter that stands before a match: match number, letter, new range and smaller ones as in :meth:`put`."""
        match, letter, smaller = np.arange(len(low)), np.zeros_like(low), np.zeros_like(low)
        start, high = np.zeros_like(low), low + size
        for bit, zeros in self.levels:
            less = zeros[high] - zeros[low]
            zero, one = less > 0, less < high - low
            match = np.concatenate([match[zero], match[one]])
            letter = np.concatenate([letter[zero], letter[one] | 1 << bit])
            smaller = np.concatenate([smaller[zero], (smaller + less)[one]])
            start, low, high = (np.concatenate([zeros[x[zero]], zeros[-1] + x[one] - zeros[x[one]]]) for x in (start, low, high))
        real = letter < self.letters
        match, letter, smaller, start, low, high = (x[real] for x in (match, letter, smaller, start, low, high))
        return match, letter, self.begin[letter] + low - start, high - low, smaller


def _joined(words: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([[BORDER], *(part for w in words for part in (w, [BORDER]))]).astype(np.int64)


class TwoWayIndex:
    """An index of distinct, non-empty ``words``, arrays of letter numbers from 1 to ``letters - 1``."""

    def __init__(self, words: list[np.ndarray], letters: int) -> None:
        sides = []
        for step in (1, -1):
            # Borders are ordered by position, so words have to stand in their order.
            order = sorted(range(len(words)), key=lambda k: words[k][::step].astype(">u4").tobytes())
            sides.append((_Ranks(_joined([words[k][::step] for k in order]), letters), np.array(order, np.int64)))
        self._forward, self._backward = sides

    def one_error(
        self, text: np.ndarray, start: np.ndarray, half: np.ndarray, shorter: np.ndarray, backwards: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Words that equal a query but for one letter, which lies behind the query's first ``half`` letters.

        Query ``k`` is ``text[start[k]:]`` up to the next border.  If
        ``shorter``, the word lacks a letter of the query; else it has one
        more or another one.  With ``backwards``, queries are words read
        from their end.  Returns pairs of query and word number, repeats included.
        """
        (ahead, numbers), (behind, _) = (self._forward, self._backward) if backwards else (self._backward, self._forward)
        # The half is matched from its end to the border before it, then followed by what comes after.
        at = start + half - 1
        low = behind.begin[text[at]]
        other, size = low.copy(), behind.begin[text[at] + 1] - low
        query = np.flatnonzero(size > 0)
        low, other, size, left = low[query], other[query], size[query], half[query] - 1
        ready = []
        while len(query):
            letter = np.where(left > 0, text[start[query] + np.maximum(left, 1) - 1], BORDER)
            low, size, smaller = behind.put(letter, low, size)
            other = other + smaller
            done = (left == 0) & (size > 0)
            ready.append((query[done], other[done], size[done]))
            on = (left > 0) & (size > 0)
            query, low, other, size, left = query[on], low[on], other[on], size[on], left[on] - 1
        exact = tuple(np.concatenate(x) for x in zip(*ready, strict=True)) if ready else (query, other, size)
        found, changed, place = [], tuple(x[:0] for x in exact), 0
        while len(exact[0]) or len(changed[0]):
            query, low, size = exact
            wanted = text[start[query] + half[query] + place]
            less = shorter[query] & (wanted != BORDER)
            later = [tuple(x[less] for x in exact)]
            match, letter, low, size, _ = ahead.all_before(low, size)
            query, wanted = query[match], wanted[match]
            same = letter == wanted
            on = same & (wanted != BORDER)
            exact = query[on], low[on], size[on]
            new = ~shorter[query] & (letter != BORDER)
            changed = tuple(np.concatenate([x, y[new]]) for x, y in zip(changed, (query, low, size), strict=True))
            new &= ~same & (wanted != BORDER)
            later.append((query[new], low[new], size[new]))
            query, low, size = changed
            wanted = text[start[query] + half[query] + place]
            low, size, _ = ahead.put(wanted, low, size)
            ended = (size > 0) & (wanted == BORDER)
            found.append((query[ended], numbers[low[ended]]))
            on = (size > 0) & (wanted != BORDER)
            later.append((query[on], low[on], size[on]))
            changed = tuple(np.concatenate(x) for x in zip(*later, strict=True))
            place += 1
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (query[:0], query[:0])
