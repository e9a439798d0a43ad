"""Physical layout jobs for stored tables: clustering, compaction, bucketing, detail.

Every rewrite goes through :func:`tallyhouse.operators.catalog.replace_rows`,
so readers see the old files or the new ones, never a mix, and the rows
are unchanged.  File counts follow the table's size, which comes from a
listing of its files: no row is read for it.
"""

from __future__ import annotations

import math
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators import catalog
from tallyhouse.operators.dimensions import bounded_broadcast

DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024


def file_sizes(df: DataFrame) -> DataFrame:
    """``(file_path, file_size)`` of the data files behind a file-based DataFrame, from a listing."""
    files = [unquote(f) for f in df.inputFiles()]
    if not files:
        return df.sparkSession.createDataFrame([], "file_path string, file_size long")
    listed = df.sparkSession.read.format("binaryFile").load(files)
    return listed.select("_metadata.file_path", "_metadata.file_size")


def stored_bytes(df: DataFrame) -> int:
    """Total size in bytes of the data files behind ``df``."""
    return int(file_sizes(df).agg(F.sum("file_size")).first()[0] or 0)


def files_for(total_bytes: int, target_file_bytes: int) -> int:
    """Number of files of about ``target_file_bytes`` for ``total_bytes`` (at least one)."""
    return max(1, math.ceil(total_bytes / max(1, target_file_bytes)))


def clustered(df: DataFrame, column: str, files: int, null_share: float = 0.0) -> DataFrame:
    """Rows laid out in about ``files`` files of non-overlapping ranges of ``column``, sorted within.

    Rows with a NULL in ``column`` are kept apart, in their own files, so
    they never widen the range of a file with values; they get a number of
    files in proportion to ``null_share`` (their fraction of the rows).
    Range boundaries come from Spark's sampling range partitioner.  One
    value is never split across files, so a file holding a very common
    value is as large as that value's rows.
    """
    c = F.col(column)
    null_files = max(1, math.ceil(files * null_share)) if null_share > 0 else 1
    value_files = max(1, files - (null_files if null_share > 0 else 0))
    values = df.where(c.isNotNull()).repartitionByRange(value_files, c).sortWithinPartitions(c)
    nulls = df.where(c.isNull()).repartition(null_files)
    return values.unionByName(nulls)


def cluster_table(
    spark: SparkSession, table: str, column: str, target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite ``table`` clustered by ``column`` (see :func:`clustered`) and refresh its statistics.

    The table's bytes and the share of NULLs in ``column`` come from one
    pass that reads only that column and the files' metadata.
    """
    current = spark.table(table)
    c = F.col(column)
    per_file = current.groupBy(F.col("_metadata.file_path")).agg(
        F.max("_metadata.file_size").alias("size"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(c.isNull()).alias("nulls"),
    )
    sizes = per_file.agg(F.sum("size").alias("bytes"), F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls")).first()
    files = files_for(int(sizes["bytes"] or 0), target_file_bytes)
    share = (sizes["nulls"] or 0) / sizes["rows"] if sizes["rows"] else 0.0
    out = catalog.replace_rows(spark, table, clustered(current, column, files, share))
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR COLUMNS `{column}`")
    return out


def _folder(path: str) -> Column:
    """The folder of a data file, which stands for its partition."""
    return F.regexp_replace(path, "/[^/]*$", "")


def _well_filled(sizes: DataFrame, target_file_bytes: int) -> bool:
    """Whether all files but one for each partition reach half the target, and none is over twice the target."""
    small, large = F.col("file_size") < target_file_bytes / 2, F.col("file_size") > 2 * target_file_bytes
    wrong = sizes.groupBy(_folder("file_path")).agg(F.count_if(small).alias("small"), F.count_if(large).alias("large"))
    return wrong.where("small > 1 OR large > 0").isEmpty()


def compact_table(
    spark: SparkSession, table: str, target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite ``table``'s files as files of about ``target_file_bytes``, evenly filled within each partition.

    Rows take less room in a large file than in many small ones.  If files
    come out too small (or too large) for that reason, their number is
    taken from what was written, and they are written once more.
    """
    for _ in range(2):
        current = spark.table(table)
        partitions = (
            file_sizes(current)
            .groupBy(_folder("file_path").alias("_th_folder"))
            .agg(F.greatest(F.lit(1), F.round(F.sum("file_size") / target_file_bytes)).cast("int").alias("_th_files"))
        )
        # One row for each partition of the table, which its catalog entry lists as well.
        before = Window.orderBy("_th_folder").rowsBetween(Window.unboundedPreceding, -1)
        partitions = partitions.withColumn("_th_first", F.coalesce(F.sum("_th_files").over(before), F.lit(0)))
        files = partitions.agg(F.sum("_th_files")).first()[0]
        if not files:
            return current
        place = F.col("_th_first") + F.pmod(F.monotonically_increasing_id(), F.col("_th_files"))
        placed = current.withColumn("_th_folder", _folder("_metadata.file_path")).join(bounded_broadcast(partitions), "_th_folder")
        spread = placed.withColumn("_th_place", place.cast("int")).repartitionById(int(files), "_th_place")
        written = catalog.replace_rows(spark, table, spread.select(current.columns))
        if _well_filled(file_sizes(written), target_file_bytes):
            break
    return written


def rebalance_table(spark: SparkSession, table: str, files: int) -> DataFrame:
    """Rewrite ``table`` as ``files`` files of nearly equal row counts (round-robin spreading)."""
    return catalog.replace_rows(spark, table, spark.table(table).repartition(files))


def bucket_slots(df: DataFrame, column: str, buckets: int, files_per_bucket: int) -> DataFrame:
    """``df`` laid out so each task holds one bucket's share, ``files_per_bucket`` shares per bucket.

    A row's slot is its bucket (Spark's bucket id: Murmur3 hash of
    ``column`` modulo ``buckets``) times ``files_per_bucket`` plus a hash of
    the whole row modulo ``files_per_bucket``.  Rows are hash-partitioned by
    slot, so a writer task writes about one file, every row of a key stays in
    its bucket, and a key holding a large share of the rows is spread over
    all files of its bucket.  The layout depends only on row values, so a
    re-run task writes the same rows.
    """
    k = max(1, files_per_bucket)
    bucket = F.pmod(F.hash(F.col(column)), F.lit(buckets))
    share = F.pmod(F.xxhash64(*df.columns), F.lit(k)) if k > 1 else F.lit(0)
    slotted = df.withColumn("_th_slot", bucket * F.lit(k) + share)
    return slotted.repartition(buckets * k, "_th_slot").drop("_th_slot")


def bucketed_copy(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    column: str,
    buckets: int,
    target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES,
    input_bytes: int | None = None,
) -> DataFrame:
    """Save ``df`` as ``table`` in ``buckets`` buckets by ``column``, sorted within each file.

    Each bucket gets ``ceil(bytes / (buckets * target_file_bytes))`` files
    (see :func:`bucket_slots`), where the bytes are ``input_bytes`` or, for
    a file-based ``df``, its files' size.  Joins and aggregations on
    ``column`` between tables bucketed the same way then need no exchange.
    """
    size = stored_bytes(df) if input_bytes is None else input_bytes
    per_bucket = max(1, math.ceil(size / (buckets * max(1, target_file_bytes))))
    laid_out = bucket_slots(df, column, buckets, per_bucket)
    laid_out.write.bucketBy(buckets, column).sortBy(column).saveAsTable(table)
    return spark.table(table)


def table_detail(spark: SparkSession, table: str) -> DataFrame:
    """One row: format, data files, bytes, rows, partition columns and partitions.

    Files, bytes and rows come from one pass over the files' metadata
    columns; no data column is read except the partition values.
    """
    parts = catalog.partition_columns(spark, table)
    df = spark.table(table)
    part_value = F.to_json(F.struct(*[F.col(p) for p in parts])) if parts else F.lit("")
    per_file = df.groupBy(F.col("_metadata.file_path").alias("f")).agg(
        F.max("_metadata.file_size").alias("size"),
        F.count(F.lit(1)).alias("rows"),
        F.max(part_value).alias("part"),
    )
    summary = per_file.agg(
        F.count(F.lit(1)).alias("num_files"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("size_in_bytes"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("num_rows"),
        F.count_distinct("part").alias("num_partitions") if parts else F.lit(0).cast("bigint").alias("num_partitions"),
    )
    partition_columns: Column = F.array(*[F.lit(p) for p in parts]) if parts else F.array().cast("array<string>")
    return summary.select(
        F.lit("parquet").alias("format"),
        "num_files",
        "size_in_bytes",
        "num_rows",
        partition_columns.alias("partition_columns"),
        F.col("num_partitions").cast("bigint").alias("num_partitions"),
    )
