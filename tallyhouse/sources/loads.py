"""Bulk loads of landing data into typed tables.

Two policies:

* **strict** (:func:`strict_append`): every row is validated first with
  one column-pruned aggregation; only when no row is bad are all rows
  appended.  One bad value leaves the target exactly as it was, and loading
  the same input twice appends it twice.
* **quarantine** (:func:`load_with_quarantine`): each row is converted once
  and written once, into one of two partitions of a single write:
  ``outcome=loaded`` (typed values) and ``outcome=quarantined`` (original
  text and the first failing column).  Two external tables are declared
  over the two folders, so each reader touches only its own files and
  columns.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse.operators import catalog
from tallyhouse.session import Workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    rows_read: int
    rows_bad: int
    rows_loaded: int

    @property
    def failed(self) -> bool:
        return self.rows_bad > 0

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.rows_read, self.rows_bad, self.rows_loaded)],
            "rows_read bigint, rows_bad bigint, rows_loaded bigint",
        )


def strict_append(spark: SparkSession, table: str, rows: DataFrame, bad_flag: str = "_bad") -> LoadReport:
    """Append ``rows`` (minus the ``bad_flag`` column) only if no row is flagged bad.

    ``rows`` holds the converted target columns plus a boolean column that
    marks rows which failed conversion or a limit.  The check is one
    aggregation that reads only what the flag needs; the append happens
    only after it found nothing.
    """
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(bad_flag).alias("bad")).first()
    read, failed = int(counts["n"]), int(counts["bad"])
    if failed:
        log.warning("load into %s refused: %d of %d rows are bad; nothing was written", table, failed, read)
        return LoadReport(read, failed, 0)
    catalog.append(spark, table, rows.drop(bad_flag))
    return LoadReport(read, 0, read)


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first column whose check is true, else NULL."""
    expr = F.lit(None).cast("string")
    for name, failed in reversed(list(checks)):
        expr = F.when(failed, F.lit(name)).otherwise(expr)
    return expr


@dataclass(frozen=True)
class QuarantineLoad:
    loaded: str
    quarantined: str


def load_with_quarantine(
    ws: Workspace,
    source: DataFrame,
    converted: Mapping[str, Column],
    reason: Column,
    name: str = "landing_load",
) -> QuarantineLoad:
    """Split ``source`` into typed loaded rows and quarantined original rows, in one write.

    ``converted`` maps each target column to its conversion expression;
    ``reason`` is NULL for good rows and names the first failing column for
    bad ones.  Returns the names of the two declared tables.
    """
    text_cols = source.columns
    staged = source.select(
        *[F.col(c).alias(f"raw_{c}") for c in text_cols],
        *[expr.alias(c) for c, expr in converted.items()],
        reason.alias("failed_column"),
    ).withColumn("outcome", F.when(F.col("failed_column").isNull(), "loaded").otherwise("quarantined"))
    root = ws.path("tables", name)
    staged.write.mode("errorifexists").partitionBy("outcome").parquet(root)

    typed_schema = StructType(
        [StructField(f.name, f.dataType) for f in staged.schema.fields if f.name in converted]
    )
    loaded = ws.table(f"{name}_loaded")
    catalog.create_over_files(ws.spark, loaded, f"{root}/outcome=loaded", typed_schema)

    quarantine_schema = StructType(
        [
            f
            for f in staged.schema.fields
            if f.name.startswith("raw_") or f.name == "failed_column"
        ]
    )
    quarantined = ws.table(f"{name}_quarantine")
    catalog.create_over_files(ws.spark, quarantined, f"{root}/outcome=quarantined", quarantine_schema)
    return QuarantineLoad(loaded, quarantined)
