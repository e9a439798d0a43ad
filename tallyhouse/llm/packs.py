"""Counting hashed keys of a corpus across all its documents, and telling each document the counts.

Operators that look for repeated content derive very many keys per
document (one for each window of words, say).  A row for every key would
multiply the data, so rows of the corpus are first stored in *packs* of a
few megabytes.  Each pack sends its distinct keys, as packed arrays, to
hash buckets; a bucket adds up the counts of equal keys and answers each
pack in the order in which it asked.  A key that a third of all documents
hold reaches its bucket once per pack, not once per document, and the
number of buckets follows the size of the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.llm.text import PIECE_BYTES, mix, pieces
from tallyhouse.session import scratch_root

#: Text bytes whose keys share a bucket, about; a bucket is counted by one task at a time.
BUCKET_BYTES = 12 << 20

#: Counts above this are reported as this.
MOST = 255


#: Spark's setting that removes the shuffle files of a query once it has ended.
_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Spark's limit for the rows that Python gets at once, and what it is set to.
_BATCH_BYTES, _SMALL_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"
#: Whether Parquet reads all ranges of a row group at once, into buffers outside the heap that each reading thread keeps.
_READ_AT_ONCE = "parquet.hadoop.vectored.io.enabled"
#: Parquet's settings for the rows after which it first looks at the size of a page and of a row group (100 by default).
_SIZE_CHECKS = {"parquet.page.size.row.check.min": "1", "parquet.block.size.row.check.min": "1"}


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back, which cuts its lineage.

    Nothing reads the shuffles behind a stored table again, so their files
    go at once instead of when the driver next collects garbage.

    The session's limit for Arrow batches is lowered, and Parquet reads one
    range at a time.  Both stay so, because what follows is often computed
    after the operator has returned: rows hold megabytes here, and an
    executor's memory has to hold several batches at a time.  For the same
    reason Parquet looks at the size of its pages from the first row on: by
    default a page could hold a hundred packs.
    """
    spark = df.sparkSession
    spark.conf.set(_BATCH_BYTES, _SMALL_BATCH)
    spark.conf.set(_READ_AT_ONCE, "false")
    path = f"{scratch_root(spark)}/tallyhouse/{uuid.uuid4().hex}"
    before = spark.conf.get(_CLEAN_SHUFFLES, "false")
    spark.conf.set(_CLEAN_SHUFFLES, "true")
    try:
        df.write.options(**_SIZE_CHECKS).parquet(path)
    finally:
        spark.conf.set(_CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def _packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(rows: object) -> pa.RecordBatch:
    """The rows of the corpus that a pack holds."""
    table = pa.ipc.open_stream(pa.py_buffer(rows)).read_all()
    return table.combine_chunks().to_batches()[0]


def pack(df: DataFrame, text: str, size: int = PIECE_BYTES) -> DataFrame:
    """Store ``df`` as packs: rows ``(pack, size, rows)`` with about ``size`` bytes of ``text`` each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text, size):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([piece.column(text).nbytes], pa.int64()), pa.array([_packed(piece)], pa.binary())],
                    names=["size", "rows"],
                )

    packs = df.mapInArrow(run, "size long, rows binary")
    return stored(packs.select(F.monotonically_increasing_id().alias("pack"), "size", "rows"))


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((mix(keys + np.uint64(1)) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def _asked(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order in which sorted distinct ``keys`` are sent, and the bounds of the buckets in it."""
    bucket = _bucket(keys, buckets)
    return np.argsort(bucket, kind="stable"), np.searchsorted(np.sort(bucket), np.arange(buckets + 1))


def _answer(table: pa.Table) -> pa.Table:
    """Add up a bucket's counts over all packs; one row of answers for each row asked."""
    asked = [np.frombuffer(x, np.uint64) for c in table.column("keys").chunks for x in _views(c)]
    keys = np.concatenate(asked)
    counts = np.concatenate([np.frombuffer(x, np.uint8) for c in table.column("counts").chunks for x in _views(c)])
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    total = np.minimum(np.add.reduceat(counts[order].astype(np.int64), first), MOST).astype(np.uint8)
    answers = np.empty(len(keys), np.uint8)
    answers[order] = np.repeat(total, np.diff(np.append(first, len(keys))))
    ends = np.cumsum([len(x) for x in asked])
    replies = [answers[e - len(x) : e].tobytes() for x, e in zip(asked, ends, strict=True)]
    return pa.table({"pack": table.column("pack"), "bucket": table.column("bucket"), "counts": pa.array(replies, pa.binary())})


def _views(column: pa.Array) -> Iterator[pa.Buffer]:
    for value in column:
        yield value.as_buffer()


def map_with_counts(
    packs: DataFrame,
    keys_of: Callable[[pa.RecordBatch], np.ndarray],
    use: Callable[[pa.RecordBatch, np.ndarray, int], pa.RecordBatch],
    schema: T.StructType | str,
) -> DataFrame:
    """Apply ``use(rows, counts, pack)`` to each pack, where ``counts`` belongs to the keys of its rows.

    ``keys_of(rows)`` derives the 64-bit keys of a pack's rows, repeats
    included; ``counts`` tells for each of them how often the key occurs
    in the whole corpus (:data:`MOST` at most).
    """
    size = packs.agg(F.sum("size")).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack_id, rows in zip(batch.column("pack"), batch.column("rows"), strict=True):
                keys, counts = np.unique(keys_of(unpacked(rows.as_buffer())), return_counts=True)
                order, bounds = _asked(keys, buckets)
                keys, counts = keys[order], np.minimum(counts[order], MOST).astype(np.uint8)
                full = np.flatnonzero(np.diff(bounds))
                cut = [(bounds[b], bounds[b + 1]) for b in full]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(full), pack_id.as_py(), np.int64)),
                        pa.array(full.astype(np.int32)),
                        pa.array([keys[a:b].tobytes() for a, b in cut], pa.binary()),
                        pa.array([counts[a:b].tobytes() for a, b in cut], pa.binary()),
                    ],
                    names=["pack", "bucket", "keys", "counts"],
                )

    answers = (
        packs.select("pack", "rows")
        .mapInArrow(ask, "pack long, bucket int, keys binary, counts binary")
        .groupBy("bucket")
        .applyInArrow(_answer, "pack long, bucket int, counts binary")
        .groupBy("pack")
        .agg(F.sort_array(F.collect_list(F.struct("bucket", "counts"))).alias("answers"))
    )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack_id, rows, answer in zip(*map(batch.column, ("pack", "rows", "answers")), strict=True):
                rows = unpacked(rows.as_buffer())
                keys, where = np.unique(keys_of(rows), return_inverse=True)
                counts = np.zeros(len(keys), np.uint8)
                if len(keys):
                    counts[_asked(keys, buckets)[0]] = np.frombuffer(
                        b"".join(x["counts"] for x in answer.as_py()), np.uint8
                    )
                yield use(rows, counts[where], pack_id.as_py())

    return packs.select("pack", "rows").join(answers, "pack", "left").mapInArrow(apply, schema)
