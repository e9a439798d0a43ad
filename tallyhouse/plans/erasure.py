"""Erasure of a customer's personal data from the stored tables that hold it.

Sales stay as they are; only the customer's extracts and the names on
order lines go.  The tables must be managed tables: a changed table is
written anew under another name, the old one is dropped with its data
files, and the new one takes its name.  A run that stopped at any point can
be repeated: a table that was dropped but not renamed yet is renamed first.
The extracts, which tell the customer's names, are changed last.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.dimensions import checked_side

#: Tables with names on sales, and the column that holds them.
NAMED_TABLES = {"order_lines": "CUSTOMERNAME", "landing_lines": "CUSTOMERNAME", "order_feed": "CustomerName"}
EXTRACTS = "customer_stage"


@dataclass(frozen=True)
class Erased:
    table_name: str
    rows_removed: int = 0
    names_cleared: int = 0


def _plain(name: Column | str) -> Column:
    """A name without case and without outer blanks and double quotes."""
    return F.lower(F.btrim(name, F.lit(' "')))


def _finish_replacement(spark: SparkSession, table: str) -> None:
    """Give ``table`` its new version if an earlier run dropped the old one and stopped."""
    if not spark.catalog.tableExists(table) and spark.catalog.tableExists(f"{table}_erased"):
        spark.sql(f"ALTER TABLE {table}_erased RENAME TO {table}")


def _replace(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Make ``rows`` the contents of managed ``table`` and drop its old data files."""
    rows.write.mode("overwrite").saveAsTable(f"{table}_erased")
    spark.sql(f"DROP TABLE {table} PURGE")
    _finish_replacement(spark, table)


def erase_customer(spark: SparkSession, database: str, customer: str) -> DataFrame:
    """Erase ``customer`` (a CustomerAlternateKey) from the tables of ``database``; returns what each one lost.

    ``customer_stage`` loses the customer's rows.  In ``order_lines``,
    ``landing_lines`` and ``order_feed`` a customer name becomes NULL where
    it equals any of the customer's names, ignoring case and outer blanks
    and double quotes, even if another customer shares it.  Returns
    ``table_name``, ``rows_removed`` and ``names_cleared`` for each table.  A
    table without such rows is not written, so an unknown customer and a
    repeated run change nothing.
    """
    for table in [*NAMED_TABLES, EXTRACTS]:
        _finish_replacement(spark, f"{database}.{table}")
        kind = spark.catalog.getTable(f"{database}.{table}").tableType
        if kind != "MANAGED":
            raise ValueError(f"table {table} is {kind}, not managed, so its old data files would stay")
    extracts = spark.table(f"{database}.{EXTRACTS}")
    is_customer = F.col("CustomerAlternateKey").eqNullSafe(F.lit(customer))
    names = extracts.where(is_customer).select(_plain("CustomerName").alias("_th_name")).where("_th_name <> ''")
    # Read anew for each table rather than stored, as a stored copy would outlive the erasure.
    names = checked_side(names.distinct().withColumn("_th_erase", F.lit(True)))

    report = []
    for table, column in NAMED_TABLES.items():
        rows = spark.table(f"{database}.{table}")
        marked = rows.withColumn("_th_name", _plain(column)).join(names, "_th_name", "left")
        cleared = marked.where("_th_erase").count()
        if cleared:
            kept = marked.withColumn(column, F.when(F.col("_th_erase").isNull(), F.col(column)))
            _replace(spark, f"{database}.{table}", kept.select(*rows.columns))
        report.append(Erased(table, names_cleared=cleared))
    removed = extracts.where(is_customer).count()
    if removed:
        _replace(spark, f"{database}.{EXTRACTS}", extracts.where(~is_customer))
    report.append(Erased(EXTRACTS, rows_removed=removed))
    return spark.createDataFrame(report, "table_name string, rows_removed bigint, names_cleared bigint")
