"""Removal of byte strings that a corpus repeats, whatever its words are.

A string counts as repeated if its 200 bytes also start anywhere else.
Every such window is judged at its *anchor*, the 16-byte run with the
smallest hash in it.  Equal windows have their anchors at the same place,
so only windows around equal anchors can be equal.  The windows of one
anchor follow each other; the text that they cover is its context.

1. Anchors and contexts are counted over the corpus, one for about ninety
   bytes of text.  A context found twice is repeated as a whole.
2. Contexts whose anchor also occurs in other contexts are brought
   together by anchor, and their suffixes are sorted
   (:mod:`tallyhouse.llm.suffix_sort`) to find the windows that are equal.
3. An anchor with very many occurrences would bring too much together.
   The windows of its contexts are counted by their hashes instead, where
   the middle that neighbouring windows share is found twice.
4. Repeated windows merge into maximal runs of bytes, which are cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.llm import packs
from tallyhouse.llm.packs import MOST, stored, unpacked
from tallyhouse.llm.suffix_sort import equal_windows
from tallyhouse.llm.text import byte_hashes, mix, per_row, run_hashes, text_bytes, window_hashes
from tallyhouse.session import read_table

#: Bytes in a window.
WINDOW = 200
#: Bytes whose hash makes an anchor.
GRAM = 16
#: Bytes of contexts that are sorted together, about.
SORTED_BYTES = 3 << 20

#: Distances from the anchor whose windows are first looked up together, by the bytes that all of them hold.
NEAR = 64

_PART = 1 << 20


def _anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor positions, their hashes, and the first and last window that each stands for."""
    span = WINDOW - GRAM + 1
    places, grams, firsts, lasts = [], [], [], []
    last_start = np.repeat(bounds[1:], np.diff(bounds)) - WINDOW
    for base in range(0, max(0, len(data) - WINDOW + 1), _PART):
        part = data[base : base + _PART + WINDOW - 1]
        hashes = window_hashes(byte_hashes(part), GRAM)
        count = len(hashes) - span + 1
        # The lowest bits hold the position, so the minimum also tells where it is; of equal hashes the first counts.
        key = (hashes >> np.uint64(22) << np.uint64(22)) | np.arange(len(hashes), dtype=np.uint64)
        key = np.concatenate([key, np.full(-len(key) % span, ~np.uint64(0))]).reshape(-1, span)
        ahead = np.minimum.accumulate(key, axis=1).ravel()
        behind = np.minimum.accumulate(key[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(behind[:count], ahead[span - 1 : span - 1 + count])
        owner = (least & np.uint64((1 << 22) - 1)).astype(np.int64)
        whole = np.flatnonzero(np.arange(base, base + count) <= last_start[base : base + count])
        owner = owner[whole]
        new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]))[: len(owner)])
        places.append(base + owner[new])
        grams.append(hashes[owner[new]])
        firsts.append(base + whole[new])
        lasts.append(base + whole[np.append(new[1:] - 1, len(whole) - 1)] if len(new) else new)
    if not places:
        return (*[np.empty(0, np.int64)] * 3, np.empty(0, np.int64))
    return np.concatenate(places), np.concatenate(grams), np.concatenate(firsts), np.concatenate(lasts)


def _keys(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor and context hashes, where contexts start and end, and where the anchor is in them."""
    place, gram, first, last = _anchors(data, bounds)
    end = last + WINDOW
    context = mix(run_hashes(data, first, end) + (place - first).astype(np.uint64))
    return gram.astype(np.uint64), context, first, end, place - first


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of intervals, as disjoint intervals in order."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    new = np.append(True, starts[1:] > ends[:-1])[: len(starts)]
    return starts[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)] if len(ends) else ends


_RUNS = "pack long, start long, end long"
_FOUND = f"{_RUNS}, anchor long, context long, place long, common boolean, bytes binary"


def _found(pack: np.ndarray | int, start: np.ndarray, end: np.ndarray) -> dict[str, pa.Array]:
    return {"pack": pa.array(np.broadcast_to(pack, len(start)).astype(np.int64)), "start": pa.array(start), "end": pa.array(end)}


def _compared(rows: pa.Table) -> pa.Table:
    """The repeated runs of bytes in contexts that share anchors."""
    context = rows.column("context").to_numpy()
    _, distinct = np.unique(context, return_index=True)
    chosen = rows.take(pa.array(distinct))
    texts = [np.frombuffer(x.as_buffer(), np.uint8) for x in chosen.column("bytes")]
    ends = np.cumsum([len(x) for x in texts])
    repeated = np.flatnonzero(equal_windows(np.concatenate(texts), ends, WINDOW))
    which = np.searchsorted(ends, repeated, side="right")
    # Contexts found twice are repeated as a whole and known already; the others occur once.
    offset = chosen.column("start").to_numpy() - np.concatenate([[0], ends[:-1]])
    start, pack = repeated + offset[which], chosen.column("pack").to_numpy()[which]
    new = np.append(True, (np.diff(start) != 1) | (np.diff(which) != 0))[: len(start)]
    last = np.append(np.flatnonzero(new)[1:] - 1, len(start) - 1) if len(start) else np.flatnonzero(new)
    return pa.table(_found(pack[new], start[new], start[last] + WINDOW))


def _near_windows(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups of windows at similar distances from their anchor.

    Returns the row of each group, the first and last window in the row's
    bytes, and the hash of the bytes that all windows at such distances
    hold.
    """
    data, bounds = text_bytes(rows.column("bytes"))
    place, last = rows.column("place").to_numpy(), np.diff(bounds) - WINDOW
    nearest, groups = (place - last) // NEAR, place // NEAR - (place - last) // NEAR + 1
    row = np.repeat(np.arange(len(place)), groups)
    group = nearest[row] + np.arange(len(row)) - np.repeat(np.cumsum(groups) - groups, groups)
    middle = place[row] - group * NEAR
    shared = window_hashes(byte_hashes(data), WINDOW - NEAR + 1)[bounds[row] + middle]
    return row, np.maximum(middle - NEAR + 1, 0), np.minimum(middle, last[row]), mix(shared + group.astype(np.uint64))


def _counted(contexts: DataFrame) -> DataFrame:
    """The repeated runs of bytes in contexts of common anchors, however many there are of one anchor."""

    def likely(rows: pa.RecordBatch, counts: np.ndarray, _: int) -> pa.RecordBatch:
        row, first, last, _ = _near_windows(rows)
        row, first, end = row[counts > 1], first[counts > 1], last[counts > 1] + WINDOW
        data, bounds = text_bytes(rows.column("bytes"))
        texts = [data[a:b].tobytes() for a, b in zip(bounds[row] + first, bounds[row] + end, strict=True)]
        start = rows.column("start").to_numpy()[row]
        columns = _found(rows.column("pack").to_numpy()[row], start + first, start + end)
        return pa.RecordBatch.from_pydict(columns | {"bytes": pa.array(texts, pa.binary())})

    def windows(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, bounds = text_bytes(rows.column("bytes"))
        count = np.diff(bounds) - WINDOW + 1
        row = np.repeat(np.arange(len(count)), count)
        at = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        return row, at, window_hashes(byte_hashes(data), WINDOW)[bounds[row] + at]

    def repeated(rows: pa.RecordBatch, counts: np.ndarray, _: int) -> pa.RecordBatch:
        row, at, _ = windows(rows)
        row, at = row[counts > 1], at[counts > 1]
        new = np.append(True, (np.diff(at) != 1) | (np.diff(row) != 0))[: len(at)]
        last = np.append(new[1:], True)[: len(at)]
        start, pack = rows.column("start").to_numpy()[row] + at, rows.column("pack").to_numpy()[row]
        return pa.RecordBatch.from_pydict(_found(pack[new], start[new], start[last] + WINDOW))

    rows = packs.pack(contexts.select("pack", "start", "place", "bytes"), "bytes")
    near = packs.map_with_counts(rows, lambda x: _near_windows(x)[3], likely, f"{_RUNS}, bytes binary")
    return packs.map_with_counts(packs.pack(near, "bytes"), lambda x: windows(x)[2], repeated, _RUNS)


def _contexts(stored_packs: DataFrame, text: str) -> DataFrame:
    """Runs of bytes that are repeated as a whole (without an anchor), and contexts that may hold repeated windows.

    Contexts are ``common`` if their anchor has so many occurrences that they are not counted exactly.
    """

    def keys_of(rows: pa.RecordBatch) -> np.ndarray:
        gram, context, *_ = _keys(*text_bytes(rows.column(text)))
        return np.concatenate([gram, context])

    def use(rows: pa.RecordBatch, counts: np.ndarray, pack: int) -> pa.RecordBatch:
        data, bounds = text_bytes(rows.column(text))
        gram, context, first, end, place = _keys(data, bounds)
        anchors, contexts = counts[: len(gram)], counts[len(gram) :]
        start, stop = _merged(first[contexts > 1], end[contexts > 1])
        # Counts are exact up to a bound; beyond it there may be other contexts.
        mixed = np.flatnonzero((anchors > contexts) | (anchors == MOST))
        mixed = mixed[np.unique(context[mixed], return_index=True)[1]]
        none = pa.nulls(len(start), pa.int64())
        columns = _found(pack, np.concatenate([start, first[mixed]]), np.concatenate([stop, end[mixed]]))
        columns["anchor"] = pa.concat_arrays([none, pa.array(gram[mixed].view(np.int64))])
        columns["context"] = pa.concat_arrays([none, pa.array(context[mixed].view(np.int64))])
        columns["place"] = pa.concat_arrays([none, pa.array(place[mixed])])
        columns["common"] = pa.concat_arrays([pa.nulls(len(start), pa.bool_()), pa.array(anchors[mixed] == MOST)])
        texts = [data[a:b].tobytes() for a, b in zip(first[mixed], end[mixed], strict=True)]
        columns["bytes"] = pa.concat_arrays([pa.nulls(len(start), pa.binary()), pa.array(texts, pa.binary())])
        return pa.RecordBatch.from_pydict(columns)

    return stored(packs.map_with_counts(stored_packs, keys_of, use, _FOUND))


def _repeated_runs(stored_packs: DataFrame, text: str) -> DataFrame:
    """``(pack, start, end)`` of repeated runs of bytes in the texts of each pack."""
    found = _contexts(stored_packs, text)
    sizes = dict(found.where("anchor IS NOT NULL").groupBy("common").agg(F.sum(F.octet_length("bytes"))).collect())
    mixed, size = found.where("NOT common"), sizes.get(False, 0)
    task = F.pmod(F.xxhash64("anchor"), F.lit(-(-size // SORTED_BYTES) or 1))
    compared = mixed.groupBy(task.alias("task")).applyInArrow(_compared, _RUNS)
    runs = found.where("anchor IS NULL").select("pack", "start", "end").union(compared)
    return runs.union(_counted(found.where("common"))) if sizes.get(True) else runs


def remove_repeated_bytes(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``kept``, the UTF-8 bytes of ``text`` without repeated strings, in place of ``text``.

    A byte goes if a 200-byte string that covers it also starts anywhere
    else, in the same text or another; all copies go.  Cuts may fall inside
    a character, so ``kept`` is binary.  Adds ``n_bytes`` (before removal),
    ``n_removed`` and ``n_spans`` (runs removed), replacing columns of
    these names.  NULL reads as an empty text, texts shorter than a window
    stay whole, repeated rows are repeats of each other, and an empty table
    stays empty.
    """
    added = {"kept": "binary", "n_bytes": "long", "n_removed": "long", "n_spans": "long"}
    rows = docs.drop(*[c for c in added if c != text])
    stored_packs = packs.pack(rows, text)
    runs = _repeated_runs(stored_packs, text).groupBy("pack").agg(F.collect_list(F.struct("start", "end")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, found in zip(batch.column("rows"), batch.column("runs"), strict=True):
                piece = unpacked(packed.as_buffer())
                data, bounds = text_bytes(piece.column(text))
                change = np.zeros(len(data) + 1, np.int64)
                if found.is_valid:
                    ends = found.values.flatten()
                    change += np.bincount(ends[0].to_numpy(), minlength=len(data) + 1)
                    change -= np.bincount(ends[1].to_numpy(), minlength=len(data) + 1)
                gone = np.cumsum(change[:-1]) > 0
                opening = gone.copy()
                opening[1:] &= ~gone[:-1]
                full = bounds[:-1][bounds[:-1] < bounds[1:]]
                opening[full] = gone[full]
                left = np.concatenate([[0], np.cumsum(~gone)])[bounds]
                data = data[~gone]
                columns = {
                    "kept": pa.array([data[a:b].tobytes() for a, b in zip(left[:-1], left[1:], strict=True)], pa.binary()),
                    "n_bytes": pa.array(np.diff(bounds)),
                    "n_removed": pa.array(per_row(gone.astype(np.int64), bounds)),
                    "n_spans": pa.array(per_row(opening.astype(np.int64), bounds)),
                }
                others = piece.select([c for c in piece.schema.names if c != text])
                yield pa.RecordBatch.from_arrays([*others.columns, *columns.values()], names=[*others.schema.names, *columns])

    fields = [T.StructField(k, T._parse_datatype_string(v)) for k, v in added.items()]
    schema = T.StructType([*[f for f in rows.schema.fields if f.name != text], *fields])
    return stored_packs.select("pack", "rows").join(runs, "pack", "left").mapInArrow(cut, schema)


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, those removed, the runs removed, and a digest of what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", digest)
