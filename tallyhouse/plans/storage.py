"""Stored tables: declarations, constraint-checked writes, layout, profiles and exports.

These jobs land warehouse tables in their own workspace and then do what
a warehouse asks of its storage: declare tables (if absent, at a
location, over external files), refuse writes that break declared
constraints, cluster, bucket and compact files, describe a table, profile
a column, and export tables as CSV and Parquet folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators import catalog, constraints, layout, profile
from tallyhouse.session import open_workspace, read_table, table_path
from tallyhouse.sources import files, loads
from tallyhouse.sources.tables import declare_external, require_absolute

# ------------------------------------------------------------------ profiles

BOOK_PRICE_STATISTICS_SQL = """
SELECT 'price' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE price IS NULL) AS null_count,
       COUNT(DISTINCT price) AS distinct_count, MIN(price) AS min_value, MAX(price) AS max_value,
       AVG(price) AS avg_value
FROM order_book
"""


def column_statistics(spark: SparkSession, folder: str, column: str = "price") -> DataFrame:
    """Profile of one order book column; also refreshes the column's catalog statistics."""
    ws = open_workspace(spark, "column_statistics")
    book = read_table(spark, folder, "order_book")
    table = catalog.attach(ws, "order_book", table_path(folder, "order_book"), book.schema)
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR COLUMNS `{column}`")
    return profile.column_statistics(spark.table(table), column)


BOOK_PRICE_HISTOGRAM_SQL = """
WITH v AS (SELECT price AS v, COUNT(*) AS n FROM order_book WHERE price IS NOT NULL GROUP BY price),
     r AS (SELECT v, n, SUM(n) OVER (ORDER BY v) AS upto, SUM(n) OVER () AS total FROM v)
SELECT CAST(ceil(200 * upto / total) AS INTEGER) AS bucket, MIN(v) AS low, MAX(v) AS high,
       CAST(SUM(n) AS BIGINT) AS rows, arg_max(n, v) AS eq_rows, COUNT(*) AS distinct_values
FROM r GROUP BY 1
"""


def column_histogram(spark: SparkSession, folder: str, column: str = "price", buckets: int = 200) -> DataFrame:
    """Equal-depth histogram of an order book column (``buckets`` buckets)."""
    return profile.equal_depth_histogram(read_table(spark, folder, "order_book"), column, buckets)


# -------------------------------------------------------------------- layout

BOOK_ROWS_SQL = "SELECT * FROM order_book"


def cluster_by_column(
    spark: SparkSession, folder: str, column: str = "quan", target_file_bytes: int = layout.DEFAULT_TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite the stored order book in non-overlapping, sorted ranges of ``column``."""
    ws = open_workspace(spark, "cluster_book")
    book = read_table(spark, folder, "order_book")
    table = catalog.attach(ws, "order_book", table_path(folder, "order_book"), book.schema)
    return layout.cluster_table(spark, table, column, target_file_bytes)


BOOK_PRICE_BELOW_100_SQL = "SELECT * FROM order_book WHERE price < 100"


def filtered_extract(
    spark: SparkSession, folder: str, bound: float = 100, target_file_bytes: int = layout.DEFAULT_TARGET_FILE_BYTES
) -> DataFrame:
    """Store the order book rows priced below ``bound`` as an extract clustered by price."""
    ws = open_workspace(spark, "price_extract")
    rows = read_table(spark, folder, "order_book").where(F.col("price") < F.lit(float(bound)))
    table = catalog.store(ws, "cheap_orders", rows)
    return layout.cluster_table(spark, table, "price", target_file_bytes)


ORDER_LINES_SQL = "SELECT * FROM order_lines"


def bucket_by_key(spark: SparkSession, folder: str, buckets: int = 64) -> DataFrame:
    """Save the order lines in ``buckets`` buckets by order number, sorted within buckets."""
    ws = open_workspace(spark, "bucket_lines")
    lines = read_table(spark, folder, "order_lines")
    return layout.bucketed_copy(spark, lines, ws.table("order_lines_by_order"), "ORDERNUMBER", buckets)


def compact_files(
    spark: SparkSession, folder: str, target_file_bytes: int = layout.DEFAULT_TARGET_FILE_BYTES
) -> DataFrame:
    """Declare the order lines over their files, then rewrite them toward ``target_file_bytes`` each."""
    ws = open_workspace(spark, "compact_lines")
    lines = read_table(spark, folder, "order_lines")
    table = catalog.attach(ws, "order_lines", table_path(folder, "order_lines"), lines.schema)
    return layout.compact_table(spark, table, target_file_bytes)


def table_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Describe the order lines stored as Parquet partitioned by year."""
    ws = open_workspace(spark, "table_detail")
    table = catalog.store(ws, "order_lines", read_table(spark, folder, "order_lines"), partition_by=["YEAR_ID"])
    return layout.table_detail(spark, table)


# ------------------------------------------------------------- declarations

FEED_DECLARATION = (
    "Orderid bigint NOT NULL, OrderDate timestamp_ntz NOT NULL, CustomerName string, SalesTotal float NOT NULL"
)
FEED_COLUMNS_SQL = "SELECT Orderid, OrderDate, CustomerName, SalesTotal FROM order_feed"


def create_table_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Declare the order feed table unless it exists, append the feed, declare again."""
    ws = open_workspace(spark, "feed_table")
    table = ws.table("orders_feed")
    declare = f"CREATE TABLE IF NOT EXISTS {table} ({FEED_DECLARATION}) USING parquet"
    spark.sql(declare)
    feed = read_table(spark, folder, "order_feed").select("Orderid", "OrderDate", "CustomerName", "SalesTotal")
    catalog.append(spark, table, feed)
    spark.sql(declare)
    return spark.table(table)


def create_table_at_location(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Create a table at ``path``, fill it, drop it, and create it again over the same files.

    ``path`` must be an absolute path or URI; by default it is a folder of
    the job's workspace.
    """
    ws = open_workspace(spark, "table_at_location")
    location = require_absolute(ws.path("located", "order_lines") if path is None else path)
    lines = read_table(spark, folder, "order_lines")
    table = ws.table("located_lines")
    catalog.create_over_files(spark, table, location, lines.schema)
    catalog.append(spark, table, lines)
    spark.sql(f"DROP TABLE {table}")
    catalog.create_over_files(spark, table, location, lines.schema)
    return spark.table(table)


CAR_SPECS_SQL = "SELECT * FROM car_specs"

CAR_DECLARATION = (
    "model varchar(4000), mpg double, cyl int, disp double, hp int, drat double, wt double, qsec double, "
    "vs int, am int, gear int, carb int"
)


def scan_external_parquet(
    spark: SparkSession, folder: str, root: str | None = None, relative_path: str = "car_specs.parquet"
) -> DataFrame:
    """Declare an external table over the vehicle spec files at ``root``/``relative_path`` and read it."""
    ws = open_workspace(spark, "external_cars")
    table = ws.table("cars")
    declare_external(spark, table, root or folder, relative_path, "parquet", CAR_DECLARATION)
    return spark.table(table)


CAR_SPECS_STRICT_LOAD_SQL = """
SELECT COUNT(*) AS rows_read, COUNT(*) FILTER (WHERE length(model) > 4000) AS rows_bad,
       CASE WHEN COUNT(*) FILTER (WHERE length(model) > 4000) = 0 THEN COUNT(*) ELSE 0 END AS rows_loaded
FROM car_specs
"""


def car_specs_strict_load(spark: SparkSession, folder: str) -> DataFrame:
    """All-or-nothing load of vehicle specs into the typed car stage (model up to 4000 characters)."""
    ws = open_workspace(spark, "car_stage")
    table = ws.table("stage_car")
    # The declared varchar(4000) is also enforced by Spark on write; the check
    # below refuses the load before any row is written.
    spark.sql(f"CREATE TABLE {table} ({CAR_DECLARATION}) USING parquet")
    cars = read_table(spark, folder, "car_specs")
    flagged = cars.withColumn("_bad", F.coalesce(F.length("model") > F.lit(4000), F.lit(False)))
    return loads.strict_append(spark, table, flagged).frame(spark)


# --------------------------------------------------------------- constraints

FEED_REQUIRED = ["Orderid", "OrderDate", "SalesTotal"]

FEED_NULL_COUNTS_SQL = """
SELECT 'Orderid' AS column_name, COUNT(*) FILTER (WHERE Orderid IS NULL) AS null_rows FROM order_feed
UNION ALL SELECT 'OrderDate', COUNT(*) FILTER (WHERE OrderDate IS NULL) FROM order_feed
UNION ALL SELECT 'SalesTotal', COUNT(*) FILTER (WHERE SalesTotal IS NULL) FROM order_feed
"""


def enforce_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of the feed's required columns; fails, and writes nothing, unless all are zero."""
    feed = read_table(spark, folder, "order_feed")
    report = constraints.null_counts(feed, FEED_REQUIRED)
    constraints.require_no_violations(report, "null_rows", "NULL in required columns")
    ws = open_workspace(spark, "feed_not_null")
    table = ws.table("orders_feed")
    spark.sql(f"CREATE TABLE {table} ({FEED_DECLARATION}) USING parquet")
    catalog.append(spark, table, feed.select("Orderid", "OrderDate", "CustomerName", "SalesTotal"))
    return report


# Declared text lengths of the customer extract, in characters.
CUSTOMER_TEXT_LIMITS = {
    "CustomerAlternateKey": 15,
    "CustomerName": 80,
    "EmailAddress": 50,
    "Phone": 25,
    "StreetAddress": 100,
    "City": 20,
    "PostalCode": 10,
    "CountryRegion": 20,
}

CUSTOMER_OVER_LENGTH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({n} AS INTEGER) AS max_length, "
    f"COUNT(*) FILTER (WHERE length({c}) > {n}) AS over_limit_rows FROM customer_stage"
    for c, n in CUSTOMER_TEXT_LIMITS.items()
)


def enforce_max_length(spark: SparkSession, folder: str) -> DataFrame:
    """Over-long values per limited column; the extract is written only if there are none."""
    stage = read_table(spark, folder, "customer_stage")
    report = constraints.over_length_counts(stage, CUSTOMER_TEXT_LIMITS)
    if report.where("over_limit_rows > 0").isEmpty():
        ws = open_workspace(spark, "customer_lengths")
        stage.write.saveAsTable(ws.table("stage_customer"))
    return report


# ------------------------------------------------------------------- exports

SHOPPER_EXPORT_SCHEMA = "CustomerID bigint, Age bigint, Annual_Income bigint, Spending_Score bigint, Genre string"
SHOPPER_EXPORT_SQL = """
SELECT CustomerID, Age, Annual_Income_k AS Annual_Income, Spending_Score, Genre FROM shopper_profiles
"""


def export_shoppers_by_genre(spark: SparkSession, folder: str, path: str) -> None:
    """Shoppers as header-less CSV, one folder per Genre value (NULL in Spark's default folder)."""
    shoppers = read_table(spark, folder, "shopper_profiles").withColumnRenamed("Annual_Income_k", "Annual_Income")
    files.write_csv(shoppers, path, partition_by=["Genre"])


def write_exports(spark: SparkSession, folder: str, ws) -> dict[str, str]:
    """Write the three exports into ``ws``; returns their folders by name."""
    paths = {
        "feed_csv": ws.path("feed_csv"),
        "feed_parquet": ws.path("feed_parquet"),
        "shoppers_by_genre": ws.path("shoppers_by_genre"),
    }
    feed = read_table(spark, folder, "order_feed")
    files.write_csv(feed, paths["feed_csv"])
    files.write_parquet(feed, paths["feed_parquet"])
    export_shoppers_by_genre(spark, folder, paths["shoppers_by_genre"])
    return paths


def table_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Export the order feed as CSV and Parquet and the shoppers as CSV split by Genre.

    Returns the shopper export read back from its root, Genre recovered
    from the folder names.
    """
    paths = write_exports(spark, folder, open_workspace(spark, "exports"))
    return files.read_csv(spark, paths["shoppers_by_genre"], StructType.fromDDL(SHOPPER_EXPORT_SCHEMA))


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The data files of the shoppers' Genre-partitioned CSV export, with sizes and Genre values."""
    ws = open_workspace(spark, "file_inventory")
    root = ws.path("shoppers_by_genre")
    export_shoppers_by_genre(spark, folder, root)
    return files.file_inventory(spark, root, "Genre")
