"""Declared constraints checked by Spark jobs before a write.

Spark accepts ``NOT NULL``, ``VARCHAR(n)`` and unique declarations on
Parquet tables without enforcing all of them on every write path, so the
checks are explicit: one aggregation counts the violations per column,
and the write happens only when every count is zero.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """Raised when a write is refused because data breaks a declared constraint."""


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name``, ``null_rows`` (NaN is a value, not NULL).

    All columns are counted in a single pass.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _unpivot(counts, columns, "null_rows")


def over_length_counts(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """One row per limited column: ``column_name``, ``max_length``, ``over_limit_rows``.

    Lengths are in characters; NULL never counts.  One pass for all columns.
    """
    counts = df.agg(*[F.count_if(F.length(c) > F.lit(n)).alias(c) for c, n in limits.items()])
    rows = _unpivot(counts, list(limits), "over_limit_rows")
    limit_map = F.create_map(*[x for c, n in limits.items() for x in (F.lit(c), F.lit(n))])
    return rows.select(
        "column_name", limit_map[F.col("column_name")].cast("int").alias("max_length"), "over_limit_rows"
    )


def _unpivot(one_row: DataFrame, columns: Sequence[str], value: str) -> DataFrame:
    return one_row.unpivot([], list(columns), "column_name", value).select(
        "column_name", F.col(value).cast("bigint").alias(value)
    )


def duplicate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows, with ``row_count``; NULL counts as a value."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")


def require_no_violations(report: DataFrame, count_column: str, what: str) -> None:
    """Raise :class:`ConstraintViolation` if any count in ``report`` is above zero."""
    bad = report.where(F.col(count_column) > 0).collect()
    if bad:
        detail = ", ".join(f"{r['column_name']}={r[count_column]}" for r in bad)
        raise ConstraintViolation(f"{what}: {detail}")


def declare_unique(spark: SparkSession, table: str, columns: Sequence[str]) -> DataFrame:
    """Record ``columns`` as unique on ``table`` unless repeated values exist.

    Returns the repeated values (empty when the declaration was recorded).
    The declaration is kept as a table property.
    """
    repeats = duplicate_keys(spark.table(table), columns)
    if repeats.isEmpty():
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('unique_key' = '{','.join(columns)}')")
    return repeats
