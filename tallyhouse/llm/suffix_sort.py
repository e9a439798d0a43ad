"""Finding equal strings of a fixed length by sorting suffixes with bucket pointers."""

from __future__ import annotations

import numpy as np

#: Bytes of the first buckets.
_Q = 8


def equal_windows(data: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """Flags the positions of ``data`` at which a string of ``width`` bytes starts that also starts elsewhere.

    ``ends`` are the ends of the pieces that ``data`` consists of; strings
    do not run past them.

    Suffixes fall into buckets by their first bytes.  A suffix points to
    the place of its bucket in the sorted order.  Buckets are refined by
    the pointers found some bytes later, which were refined in the same
    way before, so the sorted depth about doubles each time.  Suffixes
    alone in their bucket are done.
    """
    size = len(data)
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(size)
    value = np.zeros(size, np.uint64)
    for k in range(min(_Q, size)):
        value[: size - k] |= data[k:].astype(np.uint64) << np.uint64(56 - 8 * k)
    pointer = np.zeros(size, np.int32)
    open_ = np.flatnonzero(left >= min(_Q, width))
    if width < _Q:
        value &= ~np.uint64((1 << (64 - 8 * width)) - 1)
    _refine(pointer, open_, value[open_])
    depth = min(_Q, width)
    del value
    while depth < width:
        step = min(depth, width - depth)
        open_ = open_[left[open_] >= depth + step]
        open_ = open_[np.bincount(pointer[left >= depth], minlength=size)[pointer[open_]] > 1]
        after = pointer[open_ + step]
        _refine(pointer, open_, (pointer[open_].astype(np.uint64) << np.uint64(32)) | after.astype(np.uint64))
        depth += step
    starts = np.flatnonzero(left >= width)
    found = np.zeros(size, bool)
    found[starts] = np.bincount(pointer[starts], minlength=size)[pointer[starts]] > 1
    return found


def _refine(pointer: np.ndarray, open_: np.ndarray, key: np.ndarray) -> None:
    """Sort the suffixes at ``open_`` by ``key``, which begins with their bucket, and point them to their new buckets."""
    order = np.argsort(key, kind="stable")
    key, at = key[order], open_[order]
    new = np.append(True, key[1:] != key[:-1])[: len(key)]
    old = pointer[at]
    outer = np.append(True, old[1:] != old[:-1])[: len(key)]
    place = np.arange(len(key))
    first = np.maximum.accumulate(np.where(outer, place, 0))
    pointer[at] = old + np.maximum.accumulate(np.where(new, place, 0)) - first
