"""Groups of documents that share most of their word n-grams.

Two texts link when the Jaccard similarity of their sets of five-word
shingles reaches a bound.  No link is missed, and no group of copies is
expanded into all its pairs:

1. Equal sets become one, so exact copies cost nothing further.
2. The shingles of a set are dealt to groups by a hash, more groups than
   the shingles in which two linked sets of that size can differ.  Two
   linked sets therefore have a group in common that is exactly equal.
   Sets that share such a group form a cell.  A set that shares fewer
   groups than a link leaves equal links with nothing.
3. In a few turns each set is compared with one set of its cells that it
   is not connected to yet.  That settles most groups of near copies.
4. In cells whose sets are not yet connected, the group counts are indexed
   in an R-tree (see :mod:`tallyhouse.llm.count_tree`), which bounds the
   overlap of sets and of whole boxes of sets.  Surviving pairs are
   verified on the full sets: first the likeliest pair of each set, which
   connects most of what is linked, then all pairs between sets that are
   still apart.  So a large group is not verified pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.llm import packs
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.count_tree import CountTree
from tallyhouse.llm.packs import stored
from tallyhouse.llm.text import (
    LOWER,
    ROW_BYTES,
    find_words,
    mix,
    pieces,
    span_hashes,
    text_bytes,
    whole_windows,
    window_hashes,
)
from tallyhouse.session import read_table

#: Words in a shingle; a shorter text is one shingle.
SHINGLE = 5
#: Percentage of the union of two sets that their intersection must reach.
LEAST_SHARED = 80
#: Least coordinates of a count vector; they double until one has at most one shingle on average, or, beyond
#: ``FINE`` coordinates, at most ``MEAN_COUNT``.
DIMENSIONS = 64
FINE = 1024
MEAN_COUNT = 8
#: Most coordinates that the tree compares, and most shingles that it adds up in one on average.
SEARCHED = 1024
#: Sets of a cell that are indexed together; larger cells are searched in pairs of blocks.
CELL_BLOCK = 1024
#: Sets that one search task holds, about.
TASK_SETS = 5_000
#: Turns of comparing with one other set, before whole cells are searched.
TURNS = 4

_SMALL = 64
#: Cells of a set that tell whether a pair is also found in another cell.
_FIRST = 32
#: Coordinates compared in one array operation.
_TOGETHER = 1 << 20


def _shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each row, in one array, and the bounds of the rows."""
    data, bounds = text_bytes(column)
    data = LOWER[data]
    words = find_words(data, bounds)
    hashes = span_hashes(data, words.starts, words.ends)
    at = whole_windows(words, SHINGLE)
    found, first = window_hashes(hashes, SHINGLE)[at], np.searchsorted(at, words.first)
    rows = [np.unique(found[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    for row in np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE)):
        rows[row] = window_hashes(hashes[words.first[row] : words.first[row + 1]], int(words.counts[row]))
    sizes = np.array([len(r) for r in rows], np.int64)
    return np.concatenate([*rows, np.empty(0, np.uint64)]), np.concatenate([[0], np.cumsum(sizes)])


def _sums(values: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
    """Sums of 64-bit ``values`` for each of ``size`` places, modulo 2**64."""
    low = np.bincount(place, (values & np.uint64(0xFFFFFFFF)).astype(np.float64), size).astype(np.uint64)
    high = np.bincount(place, (values >> np.uint64(32)).astype(np.float64), size).astype(np.uint64)
    return low + (high << np.uint64(32))


def _bands() -> np.ndarray:
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 3 // 2))
    return np.array(bounds)


_BANDS = _bands()


def _groups(band: np.ndarray) -> np.ndarray:
    """The number of groups for sets of a size band.

    Sets with ``n`` and at most ``n`` shingles that link differ in at most
    2n/9 shingles.  More groups than that are filled for every set but
    with a chance far below that of two equal 64-bit hashes.
    """
    most = _BANDS[band + 1] - 1
    return np.where(most <= _SMALL, 4096, 24 + most * 26 // 100)


def _cells(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cells of each set, one for every filled group, and their holders.

    A set near the top of its size band also joins cells of the next band,
    where larger sets that may link with it are.  Set ``k`` holds cells of
    its own band as ``2 * k`` and cells of the next one as ``2 * k + 1``.
    """
    sizes = np.diff(first)
    own = np.searchsorted(_BANDS, sizes, side="right") - 1
    cells, holders = [], []
    for step in (0, 1):
        use = (sizes > 0) & ((step == 0) | (100 * sizes >= LEAST_SHARED * _BANDS[own + 1]))
        band = own + step
        groups = np.where(use, _groups(band), 0)
        offset = np.concatenate([[0], np.cumsum(groups)])
        inside = np.repeat(use, sizes)
        part, row = hashes[inside], np.repeat(np.arange(len(sizes)), sizes)[inside]
        spread = mix(part ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        place = offset[row] + ((spread >> np.uint64(32)) * groups[row].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        filled, place = np.unique(place, return_inverse=True)
        holder = np.searchsorted(offset, filled, side="right") - 1
        name = mix((filled - offset[holder]).astype(np.uint64) << np.uint64(8) | band[holder].astype(np.uint64))
        cells.append(mix(_sums(spread, place, len(filled)) ^ name))
        holders.append(2 * holder + step)
    return np.concatenate(cells), np.concatenate(holders)


def _sets_with_cells(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The results of :func:`_shingle_sets` and :func:`_cells` for the ``text`` of ``rows``, found for a part at a time."""
    found, done = [], 0
    for piece in pieces(rows, "text", ROW_BYTES):
        hashes, first = _shingle_sets(piece.column("text"))
        cells, holders = _cells(hashes, first)
        found.append((hashes, np.diff(first), cells, holders + 2 * done))
        done += piece.num_rows
    hashes, sizes, cells, holders = map(np.concatenate, zip(*found, strict=True))
    return hashes, np.concatenate([[0], np.cumsum(sizes)]), cells, holders


def _may_link(sizes: np.ndarray, holders: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Which holders share enough of their cells for a link in that band."""
    filled = np.bincount(holders, minlength=2 * len(sizes))
    common = np.bincount(holders[shared], minlength=2 * len(sizes))
    top = _BANDS[np.searchsorted(_BANDS, np.maximum(sizes, 1), side="right")] - 1
    largest = 100 * sizes // LEAST_SHARED
    # Linked sets differ in at most a ninth of both sizes, and each difference changes one group.
    differ = np.stack([sizes + np.minimum(largest, top), sizes + largest], axis=1).ravel() // 9
    return common >= np.maximum(1, filled - differ)


def _set_ids(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    sizes = np.diff(first)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    return mix(_sums(mix(hashes), rows, len(sizes)) + sizes.astype(np.uint64))


def _with_sets(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with ``n_shingles`` and ``set_id``, a hash of the text's set of shingles (NULL for an empty set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text, ROW_BYTES):
                hashes, first = _shingle_sets(piece.column(text))
                sizes, ids = np.diff(first), _set_ids(hashes, first).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns, pa.array(sizes), pa.array(ids, mask=sizes == 0)],
                    names=[*piece.schema.names, "n_shingles", "set_id"],
                )

    added = [T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.LongType())]
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *added]))


def _count_vector(shingles: np.ndarray) -> bytes:
    """The number of shingles in each group, one byte each; larger sets are dealt to more groups.

    Unrelated large sets would look alike in few groups.  As the numbers of
    groups are multiples of each other, a vector folds to any shorter one.
    """
    groups = DIMENSIONS
    while len(shingles) > (1 if groups < FINE else MEAN_COUNT) * groups:
        groups *= 2
    return np.bincount((shingles % np.uint64(groups)).astype(np.int64), minlength=groups).astype(np.uint8).tobytes()


def _folded(vectors: list[bytes], size: int) -> np.ndarray:
    """Count vectors as rows of ``size`` coordinates."""
    return np.stack([np.frombuffer(v, np.uint8).reshape(-1, size).sum(axis=0, dtype=np.uint16) for v in vectors])


def _similar(vectors: list[bytes], parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of vectors with different ``parts`` whose sets may link, and the most that their similarity can be.

    The tree searches coarse points, as its cost follows their length; the
    pairs that it finds are then bounded with all coordinates they share.
    """
    shortest, coarse = min(map(len, vectors)), DIMENSIONS
    points = _folded(vectors, shortest)
    sizes = points.sum(axis=1, dtype=np.int64)
    while coarse < min(SEARCHED, shortest) and sizes.mean() > MEAN_COUNT * coarse:
        coarse *= 2
    tree = CountTree(points.reshape(len(points), -1, coarse).sum(axis=1, dtype=np.int32))
    one, other = tree.pairs(LEAST_SHARED / 100, parts)
    likeness = np.zeros(len(one))
    step = max(1, _TOGETHER // shortest)
    for at in range(0, len(one), step):
        a, b = one[at : at + step], other[at : at + step]
        most = np.minimum(points[a], points[b]).sum(axis=1, dtype=np.int64)
        union = sizes[a] + sizes[b] - most
        likeness[at : at + step] = np.where(100 * most >= LEAST_SHARED * union, most / union, 0)
    fits = likeness > 0
    return one[fits], other[fits], likeness[fits]


def _sharing_sets(texts: DataFrame) -> DataFrame:
    """The sets of ``texts`` that may link with another one: ``set_id``, ``cells``, ``counts`` and ``shingles``."""

    def keys_of(rows: pa.RecordBatch) -> np.ndarray:
        hashes, first, cells, _ = _sets_with_cells(rows)
        return np.concatenate([cells, _set_ids(hashes, first)])

    def use(rows: pa.RecordBatch, counts: np.ndarray, _: int) -> pa.RecordBatch:
        hashes, first, cells, holders = _sets_with_cells(rows)
        # A cell that only copies of the set hold leads nowhere; counts beyond their bound may hide others.
        counts, copies = counts[: len(cells)], counts[len(cells) :]
        shared = (counts > copies[holders // 2]) | (counts == packs.MOST)
        shared &= _may_link(np.diff(first), holders, shared)[holders]
        cells, holders = cells[shared], holders[shared] // 2
        order = np.argsort(holders, kind="stable")
        cells, holders = cells[order].view(np.int64), holders[order]
        found = np.unique(holders)
        bounds = np.searchsorted(holders, np.append(found, len(first)))
        own = [hashes[first[k] : first[k + 1]] for k in found]
        out = pa.RecordBatch.from_arrays(
            [
                pa.array(_set_ids(hashes, first)[found].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(cells)),
                pa.array([_count_vector(x) for x in own], pa.binary()),
                pa.array([x.tobytes() for x in own], pa.binary()),
            ],
            names=["set_id", "cells", "counts", "shingles"],
        )
        return out.take(pa.array(np.unique(out.column("set_id"), return_index=True)[1]))

    schema = "set_id long, cells array<long>, counts binary, shingles binary"
    found = packs.map_with_counts(packs.pack(texts, "text"), keys_of, use, schema)
    return stored(found.dropDuplicates(["set_id"]))


def _members(sets: DataFrame) -> DataFrame:
    """``(cell, set_id, weight)`` of the cells that several sets hold.

    Texts that share a passage share many cells.  Of the cells that the
    same sets hold one is enough; its ``weight`` tells how many there were.
    """
    rows = sets.select("set_id", F.explode("cells").alias("cell"))
    holders = [F.bit_xor(F.xxhash64("set_id", F.lit(k))).alias(f"holders_{k}") for k in (0, 1)]
    cells = rows.groupBy("cell").agg(F.count("*").alias("size"), *holders).where("size > 1")
    distinct = cells.groupBy("size", "holders_0", "holders_1").agg(F.min("cell").alias("cell"), F.count("*").alias("weight"))
    return stored(rows.join(distinct.select("cell", "weight"), "cell"))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs (a, b, part)`` of sets whose similarity reaches the bound."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            link = np.zeros(batch.num_rows, bool)
            for k, (one, other) in enumerate(zip(batch.column("one"), batch.column("other"), strict=True)):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                merged = np.sort(np.concatenate([one, other]))
                both = int((merged[1:] == merged[:-1]).sum())
                link[k] = 100 * both >= LEAST_SHARED * (len(merged) - both)
            yield batch.select(["a", "b", "part"]).filter(pa.array(link))

    one = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("other"))
    rows = pairs.join(one, "a").join(other, "b").select("a", "b", "part", "one", "other")
    return stored(rows.mapInArrow(run, "a long, b long, part long"))


def _labelled(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members (cell, set_id)`` with ``part``, the component that ``links`` put the set in."""
    label = connected_components(links).select(F.col("id").alias("set_id"), F.col("component").alias("part"))
    return stored(members.join(label, "set_id", "left").withColumn("part", F.coalesce("part", "set_id")))


def _proposed(rows: DataFrame, turn: int) -> DataFrame:
    """For each set one with a smaller ``part``, the one picked this turn in most of its cells."""
    pick = F.min_by(F.struct("set_id", "part"), F.xxhash64("set_id", F.lit(turn))).alias("other")
    cells = rows.groupBy("cell").agg(pick, F.min("part").alias("least"), F.max("part").alias("most")).where("least < most")
    shared = rows.join(cells, "cell").where("other.part < part")
    shared = shared.groupBy(F.col("set_id").alias("a"), F.col("other").alias("b")).agg(F.sum("weight").alias("count"))
    return shared.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")).select("a", "b.set_id", "b.part").toDF("a", "b", "part")


def _settled(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that connect most sets of each group, one for a set and turn.

    Sets with equal ``part`` are connected.  A linked set takes the smaller
    part of its partner, so a group gathers in the part of one of its sets.
    """
    rows, links = members.withColumn("part", F.xxhash64("set_id", F.lit(0))), None
    for turn in range(TURNS):
        more = _linked(_proposed(rows, turn), sets)
        links = more if links is None else links.union(more)
        if turn + 1 < TURNS:
            moved = more.select(F.col("a").alias("set_id"), F.col("part").alias("moved"))
            rows = stored(rows.join(moved, "set_id", "left").withColumn("part", F.coalesce("moved", "part")).drop("moved"))
    return links


def _found_before(one: np.ndarray, other: np.ndarray, cell: int) -> np.ndarray:
    """Which pairs also share a cell smaller than ``cell``, by the first cells of both sets."""
    before = np.zeros(len(one), bool)
    for at in range(0, len(one), _SMALL * 16):
        a, b = one[at : at + _SMALL * 16, :, None], other[at : at + _SMALL * 16, None, :]
        before[at : at + _SMALL * 16] = ((a == b) & (a < cell)).any(axis=(1, 2))
    return before


def _likeliest(pairs: np.ndarray, likeness: np.ndarray) -> np.ndarray:
    """Which ``pairs`` are the likeliest one of either of their sets."""
    ends, pair = pairs.T.ravel(), np.tile(np.arange(len(pairs)), 2)
    order = np.lexsort((-likeness[pair], ends))
    chosen = np.zeros(len(pairs), bool)
    chosen[pair[order[np.unique(ends[order], return_index=True)[1]]]] = True
    return chosen


def _search_cells(rows: pa.Table, every: bool) -> pa.Table:
    """Pairs of sets of one cell and pair of blocks that may link and are not in one component yet.

    Without ``every``, only the likeliest pair of each set is returned, and
    a row for each ``cell`` of which pairs were left out.

    A pair that shares many cells is reported by the smallest of them, which
    always reports it, and by others only if that one is not among the first
    cells of both sets.
    """
    counts = rows.column("counts").to_pylist()
    own = rows.column("own").to_numpy()
    first = np.full((len(own), _FIRST), np.iinfo(np.int64).max)
    for k, values in enumerate(rows.column("first").to_pylist()):
        first[k, : len(values)] = values
    ids, parts = rows.column("set_id").to_numpy(), rows.column("part").to_numpy()
    blocks, cells = rows.column("block").to_numpy(), rows.column("cell").to_numpy()
    order = np.lexsort((blocks, cells))
    cuts = np.flatnonzero(np.append(True, (np.diff(cells[order]) != 0) | (np.diff(blocks[order]) != 0)))
    found, scores, sources = [], [], []
    for at in np.split(order, cuts[1:]):
        one, other, likeness = _similar([counts[k] for k in at], parts[at])
        if own[at].min() < own[at].max():  # pairs within one block are found where it meets itself
            across = own[at[one]] != own[at[other]]
            one, other, likeness = one[across], other[across], likeness[across]
        new = ~_found_before(first[at[one]], first[at[other]], cells[at[0]])
        one, other = one[new], other[new]
        found.append(np.sort(np.stack([ids[at[one]], ids[at[other]]], axis=1), axis=1))
        scores.append(likeness[new])
        sources.append(np.full(len(one), cells[at[0]]))
    pairs, first, place = np.unique(np.concatenate(found), axis=0, return_index=True, return_inverse=True)
    chosen = np.ones(len(pairs), bool) if every else _likeliest(pairs, np.concatenate(scores)[first])
    unfinished = np.unique(np.concatenate(sources)[~chosen[place.ravel()]])
    none, nothing = pa.nulls(len(unfinished), pa.int64()), pa.nulls(int(chosen.sum()), pa.int64())
    ends = [pa.chunked_array([pairs[chosen, k], none]) for k in (0, 1)]
    return pa.table({"a": ends[0], "b": ends[1], "cell": pa.chunked_array([nothing, unfinished])})


def _open_pairs(rows: DataFrame, sets: DataFrame, every: bool) -> tuple[DataFrame, DataFrame]:
    """Pairs that may link, from the cells of ``rows (cell, set_id, part)`` that hold more than one component.

    Without ``every``, these are the likeliest pairs of each set; the second
    table has each ``cell`` of which others were left out.
    """
    open_cells = (
        rows.groupBy("cell")
        .agg(F.min("part").alias("least"), F.max("part").alias("most"), F.count("*").alias("size"))
        .where("least < most")
        .select("cell", "size", F.ceil(F.col("size") / CELL_BLOCK).cast("int").alias("blocks"))
    )
    searched = open_cells.agg(F.sum(F.col("size") * F.col("blocks"))).first()[0] or 0
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    block = F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")
    held = stored(rows.join(open_cells, "cell"))
    first = held.groupBy("set_id").agg(F.slice(F.sort_array(F.collect_set("cell")), 1, _FIRST).alias("first"))
    placed = (
        held.select("cell", "set_id", "part", "blocks", own.alias("own"), other.alias("other"))
        .select("cell", "set_id", "part", "own", block.alias("block"))
        .join(sets.select("set_id", "counts").join(first, "set_id"), "set_id")
    )
    tasks = placed.withColumn("task", F.pmod(F.xxhash64("cell", "block"), F.lit(1 + searched // TASK_SETS)))
    found = tasks.groupBy("task").applyInArrow(lambda rows: _search_cells(rows, every), "a long, b long, cell long")
    found = stored(found.distinct())
    pairs = found.where("cell IS NULL").select("a", "b", F.lit(0).cast("long").alias("part"))
    return pairs, found.where("cell IS NOT NULL").select("cell")


def _components(texts: DataFrame) -> DataFrame:
    """``(set_id, component)`` of the sets that link with another one."""
    sets = _sharing_sets(texts)
    members = _members(sets)
    links = _settled(members, sets)
    likeliest, unfinished = _open_pairs(_labelled(members, links), sets, every=False)
    links = links.union(_linked(likeliest, sets))
    if not unfinished.isEmpty():
        rest = _labelled(members.join(unfinished, "cell", "left_semi"), links)
        links = links.union(_linked(_open_pairs(rest, sets, every=True)[0], sets))
    return connected_components(links).select(F.col("id").alias("set_id"), "component")


def _grouped(docs: DataFrame, text: str) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` and ``component`` of every row; NULL stands for a text without words."""
    profile = stored(_with_sets(docs.select("doc_id", F.col(text).alias("text")), "text").drop("text"))
    labels = _components(docs.select(F.col(text).alias("text")))
    return profile.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))


def near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    row's own included.  A text without words (NULL, empty, blank) links
    with nothing; repeated rows link with each other; a NULL ``doc_id`` is
    never the smallest.  An empty table gives an empty table.
    """
    grouped = _grouped(docs, text)
    named = grouped.where("component IS NOT NULL")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = named.join(smallest, "component").select("doc_id", "n_shingles", "component_id")
    alone = grouped.where("component IS NULL")
    return linked.union(alone.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def without_near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest ``doc_id``.

    Of rows with that ``doc_id`` one is kept.  Texts without words are all
    kept, as they are no duplicates of anything.  Columns stay as they are.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "set_id")
    chosen = _grouped(docs, text).where("component IS NOT NULL").groupBy("component").agg(F.min(order).alias("first"))
    chosen = chosen.select(F.col("first.doc_id").alias("_doc_id"), F.col("first.set_id").alias("_set_id"))
    wordless = ~F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    # The table's own columns travel in a struct, so that none can clash with those added here.
    rows = docs.where(~wordless).select(
        "doc_id", F.col(text).alias("text"), F.struct(*[c for c in docs.columns if c != text]).alias("row")
    )
    sets = _with_sets(rows, "text")
    matches = (sets["set_id"] == chosen["_set_id"]) & sets["doc_id"].eqNullSafe(chosen["_doc_id"])
    kept = sets.join(chosen, matches, "left_semi").dropDuplicates(["set_id", "doc_id"])
    columns = [F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns]
    return kept.select(columns).union(docs.where(wordless))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its shingle set and the smallest id of its group of near duplicates."""
    return near_duplicates(read_table(spark, folder, "documents"))
