"""Generated surrogate keys that are dense, unique and stable.

An identity column hands out ``start, start + step, ...`` to new rows.  The
usual shortcuts do not hold at scale: a window without a partition runs
in one task, and ``monotonically_increasing_id`` leaves gaps and changes
with the partitioning.  :func:`with_dense_keys` numbers rows with two
small aggregations instead:

1. Identical rows are counted together (partial aggregation on the map
   side), so a row repeated a billion times costs one group, not a
   billion shuffled rows.
2. The distinct rows are spread over hash buckets; within a bucket a
   running sum of copies, in a total order of the row values, gives each
   distinct row its own block of indexes.
3. Per-bucket totals (one row per bucket, a bounded table) become bucket
   offsets that are broadcast back.
4. Each distinct row's block is expanded to its copies.  Blocks larger than
   ``chunk_rows`` are cut into chunks that are re-spread across tasks
   before expansion, so a hot row does not land in one task.

The counted rows are stored once after step 2, as steps 3 and 4 read them
several times; otherwise each read would compute the input anew.

The numbering depends only on the row values, never on file splits or
task order, so a re-run stage after a lost executor yields the same keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import materialise

_COPIES = "_th_copies"
_BUCKET = "_th_bucket"
_FIRST = "_th_first"
_CHUNK = "_th_chunk"
_INDEX = "_th_index"


def _bucket_count(df: DataFrame) -> int:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(8, min(parts * 4, 16384))


def with_dense_keys(
    df: DataFrame,
    key: str,
    start: int | Column = 1,
    step: int = 1,
    chunk_rows: int = 1_000_000,
) -> DataFrame:
    """Add column ``key`` = ``start + step * i`` for ``i`` in ``0 .. n-1``, each once.

    ``start`` may be a literal or a column computed from a one-row
    aggregate (for example the current maximum key plus one).
    """
    cols = df.columns
    buckets = _bucket_count(df)
    order = [F.col(c).asc_nulls_first() for c in cols]

    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(_COPIES))
    counted = counted.withColumn(_BUCKET, F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int"))
    within = Window.partitionBy(_BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    counted = materialise(counted.withColumn("_th_upto", F.sum(_COPIES).over(within)))

    totals = counted.groupBy(_BUCKET).agg(F.sum(_COPIES).alias("_th_rows"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _BUCKET, F.coalesce(F.sum("_th_rows").over(before), F.lit(0)).alias("_th_offset")
    )
    placed = counted.join(F.broadcast(offsets), _BUCKET).withColumn(
        _FIRST, F.col("_th_offset") + F.col("_th_upto") - F.col(_COPIES)
    )

    def expand(blocks: DataFrame) -> DataFrame:
        length = F.least(F.lit(chunk_rows), F.col(_COPIES) - F.col(_CHUNK) * chunk_rows)
        first = (F.col(_FIRST) + F.col(_CHUNK) * chunk_rows).cast("bigint")
        return blocks.select(*cols, F.explode(F.sequence(first, first + length - 1)).alias(_INDEX))

    def chunks(blocks: DataFrame) -> DataFrame:
        n_chunks = F.ceil(F.col(_COPIES) / F.lit(chunk_rows)).cast("bigint")
        return blocks.select(
            *cols,
            _COPIES,
            _FIRST,
            F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks - 1)).alias(_CHUNK),
        )

    small = chunks(placed.where(F.col(_COPIES) <= chunk_rows))
    large = chunks(placed.where(F.col(_COPIES) > chunk_rows)).repartition(_FIRST, _CHUNK)
    numbered = expand(small).unionByName(expand(large))

    base = start if isinstance(start, Column) else F.lit(start)
    return numbered.select(
        *cols, (base.cast("bigint") + F.col(_INDEX) * F.lit(step).cast("bigint")).alias(key)
    )


def next_key(df: DataFrame, key: str) -> int:
    """One above the largest value of ``key`` (1 for an empty table)."""
    top = df.agg(F.max(key)).first()[0]
    return 1 if top is None else int(top) + 1
