"""Reports and edits over the order lines table.

``order_lines`` holds one row per line of an order as the shop system
exports it, with exact repeated rows and dirty text left in.  Everything
here counts repeated rows each time, as the source does.

Each job is a function of ``(spark, folder)``, where ``folder`` holds the
warehouse tables as ``<name>.parquet``.  Where a job's result can be stated
in plain SQL, the statement sits beside it as a ``*_SQL`` constant; the
test suite runs it on DuckDB over the same files and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key
from tallyhouse.operators import catalog
from tallyhouse.operators.changes import delete_and_update
from tallyhouse.session import open_workspace, read_table


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The order lines table of ``folder``."""
    return read_table(spark, folder, "order_lines")


# ---------------------------------------------------------------- aggregates

YEARLY_SALES_SQL = """
SELECT YEAR_ID, SUM(SALES) AS total_sales FROM order_lines GROUP BY YEAR_ID
"""


def yearly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per year; NULL SALES are ignored, a year of only NULLs totals NULL."""
    return order_lines(spark, folder).groupBy("YEAR_ID").agg(F.sum("SALES").alias("total_sales"))


YEARLY_SALES_ABOVE_BOUND_SQL = """
SELECT SUM(SALES) AS total_sales, YEAR_ID FROM order_lines
GROUP BY YEAR_ID HAVING SUM(SALES) > 3000
"""


def yearly_sales_having(spark: SparkSession, folder: str, bound: float = 3000) -> DataFrame:
    """Years whose total sales exceed ``bound`` (a HAVING filter on the aggregate)."""
    totals = order_lines(spark, folder).groupBy("YEAR_ID").agg(F.sum("SALES").alias("total_sales"))
    return totals.where(F.col("total_sales") > F.lit(bound)).select("total_sales", "YEAR_ID")


ORDER_LINE_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM order_lines"


def count_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Number of order lines, repeated rows counted each time."""
    return order_lines(spark, folder).agg(F.count(F.lit(1)).alias("row_count"))


MISSING_PRICE_COUNT_SQL = """
SELECT COUNT(*) FILTER (WHERE PRICEEACH IS NULL) AS missing_price_rows FROM order_lines
"""


def missing_price_count(spark: SparkSession, folder: str) -> DataFrame:
    """Lines without a unit price (NaN is a value, not a missing one)."""
    lines = order_lines(spark, folder)
    return lines.agg(F.count_if(F.col("PRICEEACH").isNull()).alias("missing_price_rows"))


# ------------------------------------------------------- filters and ordering

SALES_SORTED_DESC_SQL = "SELECT * FROM order_lines ORDER BY SALES DESC NULLS LAST"


def sales_sorted_desc(spark: SparkSession, folder: str) -> DataFrame:
    """All lines, largest sales first, NULL sales last (a range-partitioned global sort)."""
    return order_lines(spark, folder).orderBy(F.col("SALES").desc_nulls_last())


ORDER_LOOKUP_SQL = "SELECT * FROM order_lines WHERE ORDERNUMBER = 10414"


def order_lookup(spark: SparkSession, folder: str, order: int = 10414) -> DataFrame:
    """Every line of one order; the equality reaches the Parquet scan as a pushed filter."""
    return order_lines(spark, folder).where(F.col("ORDERNUMBER") == F.lit(order).cast("bigint"))


SALES_ABOVE_AVERAGE_SQL = """
SELECT * FROM order_lines WHERE SALES > (SELECT AVG(SALES) FROM order_lines)
"""


def sales_above_average(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose sales exceed the mean over all lines.

    The mean is an uncorrelated scalar subquery: Spark runs it once, as its
    own small aggregation, when the query executes; building the DataFrame
    runs nothing.
    """
    return spark.sql(
        "SELECT * FROM {lines} WHERE SALES > (SELECT AVG(SALES) FROM {lines})", lines=order_lines(spark, folder)
    )


LARGE_SALES_SQL = "SELECT * FROM order_lines WHERE SALES > 200"


def large_sales_cte(spark: SparkSession, folder: str, bound: float = 200) -> DataFrame:
    """Lines with sales above ``bound``, named as a common table expression."""
    return spark.sql(
        "WITH large_sales AS (SELECT * FROM {lines} WHERE SALES > {bound}) SELECT * FROM large_sales",
        lines=order_lines(spark, folder),
        bound=float(bound),
    )


SMALL_SALES_SQL = "SELECT * FROM order_lines WHERE SALES < 2000"


def small_sales_temp_view(spark: SparkSession, folder: str, bound: float = 2000) -> DataFrame:
    """Registers the session view ``temp_sales`` of lines below ``bound`` and reads it."""
    order_lines(spark, folder).where(F.col("SALES") < F.lit(float(bound))).createOrReplaceTempView(
        "temp_sales"
    )
    return spark.sql("SELECT * FROM temp_sales")


# ------------------------------------------------------------ scalar columns

# Spark upper-cases a sharp s to "SS"; DuckDB to a capital sharp s, so the
# statement spells out the "SS" reading.
CUSTOMER_NAME_UPPER_LENGTH_SQL = """
SELECT CUSTOMERNAME, replace(upper(CUSTOMERNAME), 'ẞ', 'SS') AS uppername,
       CAST(length(CUSTOMERNAME) AS INTEGER) AS name_length
FROM order_lines
"""


def customer_name_upper_length(spark: SparkSession, folder: str) -> DataFrame:
    """Customer names with their upper-case form and their length in characters."""
    name = F.col("CUSTOMERNAME")
    return order_lines(spark, folder).select(
        name, F.upper(name).alias("uppername"), F.length(name).alias("name_length")
    )


ORDER_DATE_KEY_SQL = """
SELECT ORDERNUMBER, ORDERLINENUMBER, CAST(ORDERDATE AS DATE) AS order_day,
       CAST(ORDERDATE AS DATE) + 1 AS later_day,
       CAST(strftime(ORDERDATE, '%Y%m%d') AS INTEGER) AS DateKey
FROM order_lines
"""


def order_date_key(spark: SparkSession, folder: str, days: int = 1) -> DataFrame:
    """Each line's order day, the day ``days`` later, and its ``yyyymmdd`` key."""
    day = F.to_date("ORDERDATE")
    return order_lines(spark, folder).select(
        "ORDERNUMBER",
        "ORDERLINENUMBER",
        day.alias("order_day"),
        F.date_add(day, F.lit(days)).alias("later_day"),
        date_key(day).alias("DateKey"),
    )


# ------------------------------------------------------- views and write-back

def yearly_sales_summary_view(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Stores the catalog view ``sales_summary`` (yearly totals) and reads it.

    The view is defined over the order lines table in the catalog, so it
    follows later changes to that table.  It is created in ``database`` (the
    session's current one if none is named) or replaced there.
    """
    ws = open_workspace(spark, "sales_summary")
    source = ws.table("order_lines")
    catalog.create_over_files(
        spark, source, f"{folder.rstrip('/')}/order_lines.parquet", order_lines(spark, folder).schema
    )
    view = f"{database or spark.catalog.currentDatabase()}.sales_summary"
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS "
        f"SELECT YEAR_ID, SUM(SALES) AS total_sales FROM {source} GROUP BY YEAR_ID"
    )
    return spark.table(view)


ORDER_LINES_AFTER_DELETE_UPDATE_SQL = """
SELECT ORDERNUMBER, ORDERLINENUMBER, PRODUCTCODE, PRODUCTLINE, QUANTITYORDERED, PRICEEACH,
       SALES, ORDERDATE,
       CASE WHEN ORDERNUMBER = 10414 THEN 'Shipped' ELSE STATUS END AS STATUS,
       QTR_ID, MONTH_ID, YEAR_ID, CUSTOMERNAME, COUNTRY, DEALSIZE
FROM order_lines WHERE ORDERNUMBER <> 14
"""


def order_lines_delete_update(
    spark: SparkSession, folder: str, delete_order: int = 14, update_order: int = 10414
) -> DataFrame:
    """Deletes one order and marks another Shipped, writing the lines back in place.

    The order lines are declared as a stored table over their files (no
    copy); both changes are applied in a single rewrite, whose new version
    the job's workspace receives.
    """
    ws = open_workspace(spark, "order_lines_edit")
    lines = order_lines(spark, folder)
    table = catalog.attach(ws, "order_lines", f"{folder.rstrip('/')}/order_lines.parquet", lines.schema)
    number = F.col("ORDERNUMBER")
    return delete_and_update(
        spark,
        table,
        delete_when=number == F.lit(delete_order).cast("bigint"),
        update_when=number == F.lit(update_order).cast("bigint"),
        assignments={"STATUS": F.lit("Shipped")},
    )


# ------------------------------------------------------------------ reports

MONTHLY_SALES_BY_PRODUCT_LINE_SQL = """
SELECT YEAR_ID, MONTH_ID, PRODUCTLINE, DEALSIZE, SUM(SALES) AS total_sales,
       SUM(QUANTITYORDERED) AS total_quantity, COUNT(DISTINCT ORDERNUMBER) AS orders
FROM order_lines GROUP BY YEAR_ID, MONTH_ID, PRODUCTLINE, DEALSIZE
"""


def monthly_sales_by_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, quantity and distinct orders per year, month, product line and deal size.

    Values are grouped as stored (a NULL product line or deal size is its
    own group); repeated lines count each time in the sums and once in the
    order count.
    """
    return order_lines(spark, folder).groupBy("YEAR_ID", "MONTH_ID", "PRODUCTLINE", "DEALSIZE").agg(
        F.sum("SALES").alias("total_sales"),
        F.sum("QUANTITYORDERED").alias("total_quantity"),
        F.count_distinct("ORDERNUMBER").alias("orders"),
    )


LATE_FEED_DELIVERIES_SQL = """
SELECT batch_id, COUNT(*) AS delivered_rows,
       COUNT(*) FILTER (WHERE datediff('day', CAST(OrderDate AS DATE), CAST(arrived_at AS DATE)) > 1) AS late_rows,
       COUNT(DISTINCT CASE WHEN datediff('day', CAST(OrderDate AS DATE), CAST(arrived_at AS DATE)) > 1
                           THEN Orderid END) AS late_orders,
       SUM(CASE WHEN datediff('day', CAST(OrderDate AS DATE), CAST(arrived_at AS DATE)) > 1
                THEN CAST(SalesTotal AS DOUBLE) END) AS late_sales
FROM order_feed GROUP BY batch_id
"""


def late_feed_deliveries(spark: SparkSession, folder: str, days: int = 1) -> DataFrame:
    """Per delivery batch of the order feed: rows, and the rows, orders and amount arriving late.

    A row is late when it arrives more than ``days`` calendar days after its
    order date.  Redeliveries and repeats count as rows; late orders are
    counted once per batch.
    """
    feed = read_table(spark, folder, "order_feed")
    lag_days = F.datediff(F.to_date("arrived_at"), F.to_date("OrderDate"))
    late = lag_days > F.lit(days)
    return feed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("delivered_rows"),
        F.count_if(late).alias("late_rows"),
        F.count_distinct(F.when(late, F.col("Orderid"))).alias("late_orders"),
        F.sum(F.when(late, F.col("SalesTotal").cast("double"))).alias("late_sales"),
    )


FEED_LATENCY_COUNTS_SQL = """
WITH firsts AS (SELECT Orderid, MIN(CAST(OrderDate AS DATE)) AS ordered, MIN(CAST(arrived_at AS DATE)) AS arrived
                FROM order_feed GROUP BY Orderid)
SELECT CAST(date_trunc('month', ordered) AS DATE) AS order_month, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE datediff('day', ordered, arrived) > 1) AS late_orders,
       CAST(MAX(datediff('day', ordered, arrived)) AS INTEGER) AS max_days
FROM firsts GROUP BY 1
"""


def feed_delivery_latency(spark: SparkSession, folder: str, late_days: int = 1) -> DataFrame:
    """Per order month: orders, late orders and the spread of days to first arrival in the feed.

    An order's latency is the number of calendar days from its order date to
    its first arrival in the order feed (redeliveries do not count again).
    The median, 90th and 99th percentiles come from an approximate quantile
    sketch that merges partial results, so a busy month never gathers its
    orders in one task; the maximum and the counts are exact.
    """
    feed = read_table(spark, folder, "order_feed")
    firsts = feed.groupBy("Orderid").agg(
        F.min(F.to_date("OrderDate")).alias("ordered"), F.min(F.to_date("arrived_at")).alias("arrived")
    )
    latency = F.datediff("arrived", "ordered")
    per_month = firsts.groupBy(F.trunc("ordered", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(latency > F.lit(late_days)).alias("late_orders"),
        F.max(latency).alias("max_days"),
        F.percentile_approx(latency, [0.5, 0.9, 0.99], 10_000).alias("_th_q"),
    )
    return per_month.select(
        "order_month",
        "orders",
        "late_orders",
        "max_days",
        F.col("_th_q")[0].alias("p50_days"),
        F.col("_th_q")[1].alias("p90_days"),
        F.col("_th_q")[2].alias("p99_days"),
    )
