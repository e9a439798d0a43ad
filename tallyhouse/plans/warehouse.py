"""End-to-end warehouse runs: CSV deliveries to a versioned target, and the date dimension.

:func:`load_deliveries` takes headered CSV files of orders from landing to
a target table that keeps every price an order has had:

1. each delivery's text is converted and staged; rows that do not convert
   are quarantined, not loaded;
2. the first delivery fills the target, and each row gets a generated key;
3. of later ones, a row of a known order overwrites the order's number and
   quantity (type 1) and its price starts a new version (type 2), and rows
   of new orders are inserted;
4. the price column's statistics are refreshed and profiled;
5. the target is re-clustered by quantity (the index rebuild).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parse import fails, parse_double, parse_long
from tallyhouse.operators import catalog, changes, layout, profile
from tallyhouse.operators.dimensions import date_attributes, date_spine
from tallyhouse.operators.keys import next_key, with_dense_keys
from tallyhouse.session import Workspace, open_workspace, read_table
from tallyhouse.sources import files, loads

TARGET_SCHEMA = "version_key bigint, surkey bigint, ordernum bigint, quan bigint, price double, is_current boolean"


def stage_delivery(ws: Workspace, path: str, name: str) -> loads.QuarantineLoad:
    """Stage a headered CSV of orders under ``name``; rows without a key or with text that does not convert are set aside."""
    conv = {
        "surkey": parse_long("Surrogatekey"),
        "ordernum": parse_long("ORDERNUMBER"),
        "quan": parse_long("QUANTITYORDERED"),
        "price": parse_double("PRICEEACH"),
    }
    checks = [("Surrogatekey", conv["surkey"].isNull()), ("ORDERNUMBER", fails("ORDERNUMBER", conv["ordernum"]))]
    checks += [("QUANTITYORDERED", fails("QUANTITYORDERED", conv["quan"])), ("PRICEEACH", fails("PRICEEACH", conv["price"]))]
    text = files.read_headered_csv(ws.spark, path)
    return loads.load_with_quarantine(ws, text, conv, loads.first_failure(checks), name=name)


def load_deliveries(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Load the CSV deliveries at ``paths`` one after the other; returns the target with all versions of every order.

    Orders are known by ``surkey``.  Loading a delivery again changes
    nothing.  Several different rows with one ``surkey`` in a delivery are
    an error, and the target keeps what it held.
    """
    ws = open_workspace(spark, "warehouse_run")
    target = catalog.store(ws, "target_orders", spark.createDataFrame([], TARGET_SCHEMA))
    for n, path in enumerate(paths):
        stage = spark.table(stage_delivery(ws, path, f"delivery_{n}").loaded)
        held = spark.table(target)
        kept, new = changes.merge_versions(held, stage, "surkey", "price", "is_current")
        keyed = with_dense_keys(new, "version_key", start=next_key(held, "version_key"))
        catalog.replace_rows(spark, target, kept.unionByName(keyed))
    spark.sql(f"ANALYZE TABLE {target} COMPUTE STATISTICS FOR COLUMNS price")
    profile.column_statistics(spark.table(target), "price").write.saveAsTable(ws.table("price_statistics"))
    return layout.cluster_table(spark, target, "quan")


DATE_DIMENSION_SQL = """
WITH bounds AS (SELECT CAST(MIN(ORDERDATE) AS DATE) AS lo, CAST(MAX(ORDERDATE) AS DATE) AS hi FROM order_lines),
     days AS (SELECT CAST(d AS DATE) AS d FROM bounds, generate_series(lo, hi, INTERVAL 1 DAY) AS t(d))
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS DateKey, CAST(d AS TIMESTAMP) AS DateAltKey,
       CAST(day(d) AS INTEGER) AS DayOfMonth, CAST(dayofweek(d) + 1 AS INTEGER) AS DayOfWeek,
       strftime(d, '%A') AS DayName, CAST(month(d) AS INTEGER) AS MonthOfYear, strftime(d, '%B') AS MonthName,
       CAST(quarter(d) AS INTEGER) AS CalendarQuarter, CAST(year(d) AS INTEGER) AS CalendarYear,
       CAST(quarter(d) AS INTEGER) AS FiscalQuarter, CAST(year(d) AS INTEGER) AS FiscalYear
FROM days
"""


def date_dimension(spark: SparkSession, folder: str, fiscal_start_month: int = 1) -> DataFrame:
    """One row per day from the first to the last order date, with calendar and fiscal attributes.

    Sunday is day 1 of the week; the fiscal year starts in
    ``fiscal_start_month`` and is named for the year it ends in.  The day
    range comes from one aggregation over the order lines; the days
    themselves are generated from it.
    """
    lines = read_table(spark, folder, "order_lines")
    bounds = lines.agg(F.to_date(F.min("ORDERDATE")).alias("lo"), F.to_date(F.max("ORDERDATE")).alias("hi"))
    days = bounds.select(F.explode(date_spine(F.col("lo"), F.col("hi"))).alias("d"))
    attrs = date_attributes(F.col("d"), fiscal_start_month)
    return days.select(*[v.alias(k) for k, v in attrs.items()])
