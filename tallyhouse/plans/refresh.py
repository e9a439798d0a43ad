"""Upkeep of a loaded customer dimension and sales fact.

The first load builds both from what is there.  A refresh brings later
extracts and orders in and touches only what they change:

* customers keep their key; later extracts overwrite their values, and new
  customers get keys above the largest one;
* later order lines are appended to the fact;
* lines whose customer is not known yet wait in a table of their own, and
  only that one is looked up again.

Refreshing again with the same input changes nothing.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key
from tallyhouse.operators import catalog
from tallyhouse.operators.dimensions import checked_side
from tallyhouse.operators.keys import next_key, with_dense_keys
from tallyhouse.plans.customers import (
    customer_dimension,
    customer_rows,
    customer_stage,
    geography_dimension,
    geography_stage,
    order_fact,
    with_geography_key,
)
from tallyhouse.session import Workspace, open_workspace, read_table

GEOGRAPHY, CUSTOMERS, SALES, WAITING = "dim_geography", "dim_customer", "fact_sales", "fact_sales_waiting"
#: What a line needs to be looked up again.
_LINE = ["CUSTOMERNAME", "ORDERDATE"]


def _sales(lines: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fact rows with a customer, and those that wait for one with the columns to look them up by."""
    found = order_fact(lines, customers, extra=["loaded_by", *_LINE])
    return found.where("CustomerKey IS NOT NULL").drop(*_LINE), found.where("CustomerKey IS NULL")


def first_load(ws: Workspace, customers: DataFrame, geography: DataFrame, lines: DataFrame) -> None:
    """Build the geography and customer dimensions and the sales fact as tables of ``ws``."""
    spark = ws.spark
    catalog.store(ws, GEOGRAPHY, geography_dimension(geography)[0])
    dimension, _ = customer_dimension(customers, spark.table(ws.table(GEOGRAPHY)), geography)
    catalog.store(ws, CUSTOMERS, dimension)
    known, waiting = _sales(lines.withColumn("loaded_by", F.lit("first")), spark.table(ws.table(CUSTOMERS)))
    catalog.store(ws, SALES, known)
    catalog.store(ws, WAITING, waiting)


def refresh_customers(ws: Workspace, extracts: DataFrame, geography: DataFrame) -> None:
    """Overwrite the values of customers with their latest extract, and add new customers.

    An extract that the dimension load would reject changes nothing.  The
    table is rewritten only if a value differs or a customer is new.
    """
    spark, table = ws.spark, ws.table(CUSTOMERS)
    stored, key = spark.table(table), "CustomerAlternateKey"
    rows, _ = customer_rows(extracts, geography)
    latest = with_geography_key(rows, spark.table(ws.table(GEOGRAPHY)))
    values = [c for c in latest.columns if c != key]
    incoming = latest.select(key, F.struct(*values).alias("new"))
    differs = stored.join(incoming, key, "right").where(~F.struct(*values).eqNullSafe(F.col("new")) | F.col("CustomerKey").isNull())
    if differs.isEmpty():
        return
    kept = stored.join(checked_side(incoming), key, "left").select(
        "CustomerKey", key, *[F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) for c in values]
    )
    added = with_dense_keys(latest.join(stored.select(key), key, "left_anti"), "CustomerKey", start=next_key(stored, "CustomerKey"))
    catalog.replace_rows(spark, table, kept.unionByName(added))


def refresh_sales(ws: Workspace, lines: DataFrame, since: datetime.datetime) -> None:
    """Append the ``lines`` ordered at or after ``since`` that are not stored yet, and look waiting ones up again."""
    spark, key = ws.spark, ["ORDERNUMBER", "ORDERLINENUMBER"]
    stored, waiting = spark.table(ws.table(SALES)), spark.table(ws.table(WAITING))
    recent = F.col("DateKey") >= date_key(_time(since))  # only these can hold a line of the refresh
    loaded = stored.where(recent).select(key).union(waiting.where(recent).select(key))
    new = lines.where(F.col("ORDERDATE") >= _time(since)).join(loaded, key, "left_anti")
    columns = [*key, "QUANTITYORDERED", "SALES", *_LINE]
    open_lines = waiting.select(*columns, "loaded_by").union(new.select(*columns, F.lit("refresh")))
    known, still_waiting = _sales(open_lines, spark.table(ws.table(CUSTOMERS)))
    # The waiting lines are replaced last: if the run stops between the two steps, the next one must not append twice.
    known = known.join(stored.select(key), key, "left_anti") if _interrupted(stored, waiting) else known
    catalog.append(spark, ws.table(SALES), known.select(stored.columns))
    catalog.replace_rows(spark, ws.table(WAITING), still_waiting)


def _interrupted(stored: DataFrame, waiting: DataFrame) -> bool:
    """Whether some waiting line is in the fact already, as an unfinished refresh leaves it."""
    key = ["ORDERNUMBER", "ORDERLINENUMBER"]
    return not stored.select(key).join(checked_side(waiting.select(key)), key, "left_semi").isEmpty()


def _time(moment: datetime.datetime) -> Column:
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def refreshed_sales(ws: Workspace) -> DataFrame:
    """All rows of the sales fact, those without a customer included."""
    stored = ws.spark.table(ws.table(SALES))
    return stored.unionByName(ws.spark.table(ws.table(WAITING)).drop(*_LINE))


def warehouse_incremental_refresh(
    spark: SparkSession, folder: str, cutoff: datetime.datetime = datetime.datetime(2023, 1, 16)
) -> DataFrame:
    """Load customers and sales dated before ``cutoff``, then refresh them with the later ones.

    Returns the sales fact with ``loaded_by``, ``first`` or ``refresh``.
    """
    ws = open_workspace(spark, "warehouse_refresh")
    extracts, geography, lines = customer_stage(spark, folder), geography_stage(spark, folder), read_table(spark, folder, "order_lines")
    first_load(ws, extracts.where(F.col("extracted_at") < _time(cutoff)), geography, lines.where(F.col("ORDERDATE") < _time(cutoff)))
    refresh_customers(ws, extracts.where(F.col("extracted_at") >= _time(cutoff)), geography)
    refresh_sales(ws, lines, cutoff)
    return refreshed_sales(ws)
