"""Whitening of embeddings: uncorrelated directions of equal variance.

Vectors are put on a lattice (``floor(64 * entry) + 1000000``), so copies
are recognised exactly and sums have no rounding.  Each distinct lattice
vector counts once when the directions are found:

1. blocks of centred rows are reduced to small triangular matrices by QR,
   which are merged a few at a time;
2. the last one goes to :mod:`tallyhouse.llm.bidiagonal`, which finds the
   variances and their directions.

Every vector is then projected on the first directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.llm.bidiagonal import right_singular
from tallyhouse.llm.packs import stored
from tallyhouse.llm.text import per_row
from tallyhouse.session import read_table

#: Steps of the lattice for one unit, and the place of zero on it.
STEPS, ORIGIN = 64, 1_000_000
#: Directions that vectors are projected on.
COMPONENTS = 16
#: Entries beyond this many steps count as this many.
FARTHEST = 1 << 48
#: Triangular matrices merged by one task, and rows that stand for one of them at least.
_FAN, _ROWS = 16, 10_000

_WIDTHS = (np.int8, np.int16, np.int32, np.int64)


def _lattice(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and lattice vectors (without the origin) of the usable rows, for each vector length."""
    bounds = column.offsets.to_numpy().astype(np.int64)
    first = bounds[0] if len(bounds) else 0
    values = column.values.slice(first, bounds[-1] - first if len(bounds) else 0).cast(pa.float64())
    values = values.to_numpy(zero_copy_only=False)
    bounds = bounds - first
    lengths = np.diff(bounds)
    whole = (per_row((~np.isfinite(values)).astype(np.int64), bounds) == 0) & (lengths > 0)
    whole &= column.is_valid().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[whole]):
        rows = np.flatnonzero(whole & (lengths == length))
        steps = np.floor(STEPS * values[bounds[rows][:, None] + np.arange(length)])
        yield rows, np.clip(steps, -FARTHEST, FARTHEST).astype(np.int64)


def _packed(points: np.ndarray) -> list[bytes]:
    """Each row in the narrowest integers that hold it, so equal rows give equal bytes."""
    most = np.abs(points).max(axis=1)
    width = np.searchsorted([1 << 7, 1 << 15, 1 << 31], most, side="right")
    return [row.astype(_WIDTHS[w]).tobytes() for row, w in zip(points, width, strict=True)]


def _unpacked(column: pa.Array, size: int) -> np.ndarray:
    kinds = {size * np.dtype(w).itemsize: w for w in _WIDTHS}
    rows = [np.frombuffer(x.as_buffer(), kinds[len(x.as_buffer())]) for x in column]
    return np.array(rows, np.int64).reshape(len(rows), size)


def _distinct_points(vectors: DataFrame) -> DataFrame:
    """``(size, point)``: every distinct lattice vector once, with its length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, points in _lattice(batch.column(0)):
                found = pa.array(_packed(np.unique(points, axis=0)), pa.binary())
                size = pa.array(np.full(len(found), points.shape[1], np.int32))
                yield pa.RecordBatch.from_arrays([size, found], names=["size", "point"])

    return stored(vectors.mapInArrow(run, "size int, point binary").distinct())


def _sums(points: DataFrame, size: int) -> list[int]:
    """Exact sums of each coordinate."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = _unpacked(batch.column("point"), size).astype(object).sum(axis=0)
            place = pa.array(np.arange(size, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [place, pa.array([int(x) for x in total], pa.decimal128(38, 0))], names=["place", "total"]
            )

    rows = points.mapInArrow(run, "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total"))
    return [int(r["total"]) for r in rows.orderBy("place").collect()]


def _deviations(points: np.ndarray, count: int, sums: list[int]) -> np.ndarray:
    """``count * point - sums``, exact: 64-bit integers where they are wide enough, Python's otherwise."""
    largest = max(int(np.abs(points).max(initial=0)) * count, *map(abs, sums))
    kind = np.int64 if 4 * points.shape[1] * largest**2 < 1 << 63 else object
    return count * points.astype(kind) - np.array(sums, kind)


def _triangle(rows: np.ndarray) -> np.ndarray:
    """A square upper triangular matrix with the same products as ``rows``."""
    found, size = np.linalg.qr(rows, mode="r"), rows.shape[1]
    return np.vstack([found, np.zeros((size - len(found), size))])


def _reduced(points: DataFrame, count: int, sums: list[int]) -> DataFrame:
    """``(part, triangle)``: one triangular matrix for the centred rows of each task."""
    size = len(sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in (b for b in batches if b.num_rows):
            part = batch.column("part").slice(0, 1)
            rows = (_deviations(_unpacked(batch.column("point"), size), count, sums) / count).astype(float)
            held = _triangle(rows if held is None else np.vstack([held, rows]))
        if held is not None:
            yield pa.RecordBatch.from_arrays([part, pa.array([held.tobytes()])], names=["part", "triangle"])

    return points.select("point", F.spark_partition_id().alias("part")).mapInArrow(run, "part int, triangle binary")


def _directions(points: DataFrame, count: int, sums: list[int], components: int) -> tuple[np.ndarray, np.ndarray]:
    """All variances, largest first, and the first unit directions as columns."""
    size, found = len(sums), _reduced(points, count, sums)

    def merged(table: pa.Table) -> np.ndarray:
        return _triangle(np.vstack([np.frombuffer(x, float).reshape(size, size) for x in table.column("triangle").to_pylist()]))

    def merge(table: pa.Table) -> pa.Table:
        return pa.table({"part": table.column("part")[:1], "triangle": [merged(table).tobytes()]})

    def solve(table: pa.Table) -> pa.Table:
        values, vectors = right_singular(merged(table), components)
        return pa.table({"squares": [values.tobytes()], "vectors": [vectors.tobytes()]})

    groups = _FAN
    while groups * _FAN * _ROWS < count:
        groups *= _FAN
    while groups > 1:
        place = F.pmod(F.xxhash64("part", F.lit(groups)), F.lit(groups))
        found = found.groupBy(place.alias("place")).applyInArrow(merge, "part int, triangle binary")
        groups //= _FAN
    row = found.groupBy(F.lit(0).alias("place")).applyInArrow(solve, "squares binary, vectors binary").first()
    return np.frombuffer(row["squares"], float) / count, np.frombuffer(row["vectors"], float).reshape(size, -1)


def _identity_error(points: DataFrame, count: int, sums: list[int], whiten: np.ndarray) -> float:
    """The largest entry by which the covariance of the whitened points differs from the identity."""
    size, width = len(sums), whiten.shape[1]
    one, other = (x.ravel().astype(np.int32) for x in np.indices((width, width)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((width, width))
        for batch in batches:
            rows = (_deviations(_unpacked(batch.column("point"), size), count, sums) / count).astype(float) @ whiten
            products += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(other), pa.array(products.ravel())], names=["a", "b", "product"])

    found = points.select("point").mapInArrow(run, "a int, b int, product double").groupBy("a", "b").agg(F.sum("product").alias("product"))
    error = F.abs(F.col("product") / count - F.when(F.col("a") == F.col("b"), 1.0).otherwise(0.0))
    return found.agg(F.max(error)).first()[0]


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Each vector's coordinates along the directions of largest variance, scaled to variance 1.

    Returns a row for each usable vector and component: the ``key`` column,
    ``component`` (from 1, by falling variance), ``n`` (distinct lattice
    vectors), ``deviation`` (the sum over dimensions of
    ``(n * x - sum of x)**2``; NULL where a long does not hold it),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the whitened covariance is from the identity).

    Rows whose vector is NULL, empty, or holds NULL, NaN or infinite entries
    are left out.  If vectors differ in length, the length that most distinct
    ones have is used (the larger of two as common) and the others are left
    out.  Repeated rows are all returned and count once.  Directions without
    variance are no components, so a table with fewer than two distinct
    vectors gives an empty result, as an empty table does.
    """
    schema = T.StructType(
        [vectors.schema[key]]
        + [T.StructField(n, T.IntegerType() if n == "component" else T.LongType()) for n in ("component", "n", "deviation")]
        + [T.StructField(n, T.DoubleType()) for n in ("whitened", "explained", "identity_error")]
    )
    points = _distinct_points(vectors.select(vector))
    common = points.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    nothing = vectors.sparkSession.createDataFrame([], schema)
    if common is None:
        return nothing
    size, count = common["size"], common["count"]
    points = points.where(F.col("size") == size).select("point")
    sums = _sums(points, size)
    variances, directions = _directions(points, count, sums, components)
    width = directions.shape[1]
    if width == 0:
        return nothing
    scaled = directions / np.sqrt(variances[:width])
    explained, error = variances[:width] / variances.sum(), _identity_error(points, count, sums, scaled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, found in _lattice(batch.column(1)):
                if found.shape[1] != size:
                    continue
                apart = _deviations(found, count, sums)
                spread = [int(x) if x < 1 << 63 else None for x in (apart**2).sum(axis=1)]
                repeated = np.repeat(np.arange(len(rows)), width)
                columns = [
                    batch.column(0).take(pa.array(np.repeat(rows, width))),
                    pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(repeated), count, np.int64)),
                    pa.array(spread, pa.int64()).take(pa.array(repeated)),
                    pa.array(((apart / count).astype(float) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(rows))),
                    pa.array(np.full(len(repeated), error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return vectors.select(F.col(key), F.col(vector).alias("_vector")).mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The stored embeddings along their sixteen directions of largest variance."""
    return whiten(read_table(spark, folder, "embeddings"))
