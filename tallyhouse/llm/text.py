"""Whole-column reading of texts: bytes, words and their hashes as numpy arrays.

The Python side of the corpus operators works on Arrow batches.  A text
column is seen as one run of UTF-8 bytes with row bounds, so words and
windows of a whole batch are found and hashed with a few array operations
instead of a loop over rows.  NULL reads as an empty text everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Bytes of text handled at a time by the vectorised steps (a longer single row is handled whole).
PIECE_BYTES = 4 << 20
#: The same for steps that look at each row alone; their arrays take up to 40 times the text, in every task at once.
ROW_BYTES = 1 << 20

_BLOCK = 1 << 16
_MULTIPLIER = 0x9E3779B97F4A7C15


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask of the bytes in the inclusive ``ranges``."""
    mask = np.zeros(256, bool)
    for low, high in ranges:
        mask[low : high + 1] = True
    return mask


#: Bytes of words that end at ASCII white space only.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of letters and digits (every non-ASCII character counts as a letter).
LETTERS_AND_DIGITS = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_POWERS = _powers(_MULTIPLIER, 2 * _BLOCK)
_INVERSES = _powers(pow(_MULTIPLIER, -1, 1 << 64), 2 * _BLOCK)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string (as UTF-8) or binary column in one array, and the bounds of its rows (one more than rows)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if pa.types.is_binary(column.type):
        column = column.fill_null(b"").cast(pa.large_binary())
    else:
        column = column.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(bounds):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_column(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of :func:`text_bytes`: a string column over ``data`` cut at ``bounds``."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers).cast(pa.string())


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` holding at most ``limit`` bytes of text each, and at least one row."""
    _, bounds = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1)
        yield batch.slice(at, stop - at)
        at = stop


def per_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the rows that ``first`` bounds (empty rows give 0)."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


@dataclass(frozen=True)
class Words:
    """Words of a column: byte ``starts`` and ``ends``, and the index of each row's ``first`` word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        """The row number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def find_words(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of bytes in ``inside``; a word never crosses a row bound."""
    flags = inside[data]
    before = np.empty_like(flags)
    before[1:] = flags[:-1]
    after = np.empty_like(flags)
    after[:-1] = flags[1:]
    full = bounds[:-1] < bounds[1:]
    before[bounds[:-1][full]] = False
    after[bounds[1:][full] - 1] = False
    starts = np.flatnonzero(flags & ~before)
    ends = np.flatnonzero(flags & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, bounds))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and do not overlap.

    Differences of a running polynomial sum give the hash of any span of a
    block; the rare span longer than a block is hashed on its own.
    """
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        begin = int(starts[at])
        stop = int(np.searchsorted(ends, begin + _BLOCK, side="right"))
        if stop <= at:
            digest = blake2b(data[begin : ends[at]].tobytes(), digest_size=8).digest()
            out[at] = int.from_bytes(digest, "little")
            at += 1
            continue
        part = _BYTE_VALUES[data[begin : ends[stop - 1]]]
        part *= _POWERS[: len(part)]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=total[1:])
        low, high = starts[at:stop] - begin, ends[at:stop] - begin
        out[at:stop] = (total[high] - total[low]) * _INVERSES[low]
        at = stop
    return mix(out)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hashes of every run of ``width`` consecutive ``values``, rolled along the array."""
    count = len(values) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    if width > _BLOCK:
        raise ValueError(f"windows hold at most {_BLOCK} values")
    out = np.empty(count, np.uint64)
    for at in range(0, count, _BLOCK):
        size = min(_BLOCK, count - at)
        part = values[at : at + size + width - 1] * _POWERS[: size + width - 1]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=total[1:])
        out[at : at + size] = (total[width:] - total[:size]) * _INVERSES[:size]
    return mix(out)


def byte_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit value for each byte, to build hashes of byte runs from."""
    return _BYTE_VALUES[data]


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each of ``starts`` to ``ends``; ``starts`` ascend, runs may overlap.

    Runs hold at most 65536 bytes.
    """
    out = np.empty(len(starts), np.uint64)
    blocks = np.searchsorted(starts, np.arange(0, len(data) + _BLOCK, _BLOCK))
    for k, (low, high) in enumerate(zip(blocks[:-1], blocks[1:], strict=True)):
        if low == high:
            continue
        begin = k * _BLOCK
        part = _BYTE_VALUES[data[begin : int(ends[low:high].max())]]
        part *= _POWERS[: len(part)]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=total[1:])
        first = starts[low:high] - begin
        out[low:high] = (total[ends[low:high] - begin] - total[first]) * _INVERSES[first]
    return mix(out + (ends - starts).astype(np.uint64))


def whole_windows(words: Words, width: int) -> np.ndarray:
    """Indexes of the words at which a window of ``width`` words of one row starts."""
    last = np.repeat(words.first[1:], words.counts)
    return np.flatnonzero(np.arange(len(words)) + width <= last)


def covered(starts: np.ndarray, width: int | np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in ``[start, start + width)`` of any of ``starts``."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(starts + width, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def without_words(column: pa.Array, words: Words, gone: np.ndarray) -> pa.Array:
    """``column`` without the words flagged in ``gone`` and the bytes between them and the next word.

    ``words`` were found in this column; rows that lose no word, and NULLs, are unchanged.
    """
    if not gone.any():
        return column
    data, bounds = text_bytes(column)
    until = np.append(words.starts[1:], len(data))
    full = words.counts > 0
    until[words.first[1:][full] - 1] = bounds[1:][full]
    starts, until = words.starts[gone], until[gone]
    # The removed spans do not overlap, so small numbers do for each byte.
    change = np.zeros(len(data) + 1, np.int8)
    change[starts] += 1
    change[until] -= 1
    kept = np.cumsum(change[:-1], dtype=np.int8) == 0
    removed = np.concatenate([[0], np.cumsum(until - starts)])
    left = text_column(data[kept], bounds - removed[np.searchsorted(until, bounds, side="right")])
    return pa.compute.if_else(column.is_null(), column, left)


def with_columns(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """``batch`` with ``columns`` added, each replacing a column of its name."""
    names = [n for n in batch.schema.names if n not in columns]
    return pa.RecordBatch.from_arrays(
        [batch.column(n) for n in names] + list(columns.values()), names=names + list(columns)
    )
