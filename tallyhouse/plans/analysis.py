"""Reports that need more than one pass over the order lines: baskets, customers, and shares of a country's sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.dimensions import bounded_broadcast, checked_side, integer_code
from tallyhouse.operators.neighbours import as_of_join
from tallyhouse.operators.profile import running_totals
from tallyhouse.plans.customers import (
    DIMENSION_ROWS_SQL,
    code_sql,
    customer_rows,
    customer_stage,
    customers_by_name,
    geography_stage,
)
from tallyhouse.session import materialise, read_table

#: Products of an order whose pairs one row yields at most (twice as many for a pair of blocks).
BASKET_BLOCK = 256


def product_pairs(lines: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Every two products that share an order, with their common orders and lift.

    An order with very many products is cut into blocks, and each pair of
    blocks is a row of its own, so no task gets all pairs of one order.
    """
    items = lines.select("ORDERNUMBER", F.col("PRODUCTCODE").alias("product")).where("product IS NOT NULL").distinct()
    sizes = items.groupBy("ORDERNUMBER").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    large = checked_side(sizes.where("blocks > 1"))
    placed = items.join(large, "ORDERNUMBER", "left").fillna(1, ["blocks"])
    placed = placed.withColumn("own", F.pmod(F.xxhash64("product"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    baskets = placed.groupBy("ORDERNUMBER", low, high).agg(F.collect_list(F.struct("product", "own")).alias("items"))
    firsts = baskets.select("low", "high", "items", F.explode("items").alias("a"))
    # Within two different blocks only pairs across them count; the others come from each block alone.
    across = (F.col("low") == F.col("high")) | (F.col("a.own") != F.col("b.own"))
    pairs = firsts.select("low", "high", "a", F.explode("items").alias("b")).where("a.product < b.product").where(across)
    together = pairs.groupBy(F.col("a.product").alias("product_a"), F.col("b.product").alias("product_b")).agg(
        F.count("*").alias("orders_together")
    )
    alone = items.groupBy("product").agg(F.count("*").alias("orders"))
    orders = lines.select("ORDERNUMBER").distinct().count()
    for side in ("a", "b"):
        counts = alone.select(F.col("product").alias(f"product_{side}"), F.col("orders").cast("double").alias(f"orders_{side}"))
        together = together.join(checked_side(counts), f"product_{side}")
    lift = F.col("orders_together") * F.lit(float(orders)) / (F.col("orders_a") * F.col("orders_b"))
    return together.select("product_a", "product_b", "orders_together", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT ORDERNUMBER, PRODUCTCODE AS p FROM order_lines WHERE PRODUCTCODE IS NOT NULL),
     n AS (SELECT p, COUNT(*) AS n FROM items GROUP BY p),
     pairs AS (SELECT a.p AS product_a, b.p AS product_b, COUNT(*) AS orders_together
               FROM items a JOIN items b ON a.ORDERNUMBER = b.ORDERNUMBER AND a.p < b.p GROUP BY 1, 2)
SELECT product_a, product_b, orders_together,
       CAST(orders_together AS DOUBLE) * (SELECT COUNT(DISTINCT ORDERNUMBER) FROM order_lines) / (x.n * y.n) AS lift
FROM pairs JOIN n x ON x.p = product_a JOIN n y ON y.p = product_b
"""


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For every two products that share an order, their common orders and how far that exceeds chance."""
    return product_pairs(read_table(spark, folder, "order_lines"))


SALES_BY_CUSTOMER_LOCATION_SQL = f"""
WITH d AS (SELECT DISTINCT CustomerAlternateKey, lower(trim(CustomerName)) AS name FROM ({DIMENSION_ROWS_SQL})),
     names AS (SELECT name, MIN(CustomerAlternateKey) AS k FROM d GROUP BY name HAVING COUNT(*) = 1),
     lines AS (SELECT DISTINCT * FROM order_lines),
     places AS (SELECT l.*, (SELECT MAX_BY(struct_pack(c := GeographyAlternateKey), extracted_at) FROM customer_stage s
                             WHERE s.CustomerAlternateKey = n.k AND s.extracted_at <= l.ORDERDATE).c AS code
                FROM lines l LEFT JOIN names n ON lower(trim(l.CUSTOMERNAME)) = n.name)
SELECT g.GeographyAlternateKey, g.City, g.CountryRegion, COUNT(DISTINCT ORDERNUMBER) AS orders, SUM(SALES) AS total_sales
FROM places p LEFT JOIN geography_stage g ON {code_sql("p.code")} = {code_sql("g.GeographyAlternateKey")}
GROUP BY 1, 2, 3
"""


def sales_by_customer_location(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and sales per geography, each line credited to where its customer was when ordering.

    That is the place in the customer's latest extract not after the order,
    so later moves leave earlier sales alone.  Lines without a customer, an
    extract that early or a known place share one row of NULLs.
    """
    lines = read_table(spark, folder, "order_lines").dropDuplicates(["ORDERNUMBER", "ORDERLINENUMBER"])
    extracts, geography = customer_stage(spark, folder), geography_stage(spark, folder)
    customers, _ = customer_rows(extracts, geography)
    names = customers_by_name(customers, ["CustomerAlternateKey"])
    sales = lines.select("ORDERNUMBER", "ORDERDATE", "SALES", F.lower(F.trim("CUSTOMERNAME")).alias("_th_name"))
    sales = sales.join(bounded_broadcast(names), "_th_name", "left").drop("_th_name")
    moves = extracts.select("CustomerAlternateKey", "extracted_at", integer_code("GeographyAlternateKey").alias("code"))
    placed = as_of_join(sales, moves, "CustomerAlternateKey", ("ORDERDATE", "extracted_at"), ["code"], "place")
    # Orders are counted in two steps, so a place with very many of them is added up in parts.
    per_order = placed.groupBy(F.col("place.code").alias("code"), "ORDERNUMBER").agg(F.sum("SALES").alias("sales"))
    places = geography.select(integer_code("GeographyAlternateKey").alias("code"), "GeographyAlternateKey", "City", "CountryRegion")
    where = ["GeographyAlternateKey", "City", "CountryRegion"]
    located = per_order.join(bounded_broadcast(places.where("code IS NOT NULL")), "code", "left")
    per_order = located.groupBy(*where, "ORDERNUMBER").agg(F.sum("sales").alias("sales"))
    return per_order.groupBy(*where).agg(F.count("*").alias("orders"), F.sum("sales").alias("total_sales"))


CUSTOMER_SALES_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT CustomerAlternateKey, CustomerName, lower(trim(CustomerName)) AS name FROM ({DIMENSION_ROWS_SQL})),
     names AS (SELECT name, MIN(CustomerAlternateKey) AS k FROM d GROUP BY name HAVING COUNT(*) = 1),
     sold AS (SELECT n.k, l.* FROM (SELECT DISTINCT * FROM order_lines) l JOIN names n ON lower(trim(l.CUSTOMERNAME)) = n.name)
SELECT d.CustomerAlternateKey, d.CustomerName, COALESCE(SUM(SALES), 0) AS total_sales, COUNT(DISTINCT ORDERNUMBER) AS orders,
       CAST(MIN(ORDERDATE) AS DATE) AS first_order_date, CAST(MAX(ORDERDATE) AS DATE) AS last_order_date
FROM d LEFT JOIN sold s ON d.CustomerAlternateKey = s.k
GROUP BY 1, 2
"""


def customer_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, orders, and first and last order day of every customer of the dimension, with or without orders.

    Order lines belong to the only customer of their name, as in the sales
    fact.  They are added up by order and by name before customers are
    looked up, so a customer with very many lines is spread over all tasks.
    """
    lines = read_table(spark, folder, "order_lines").dropDuplicates(["ORDERNUMBER", "ORDERLINENUMBER"])
    named = lines.withColumn("_th_name", F.lower(F.trim("CUSTOMERNAME"))).where("_th_name IS NOT NULL")
    per_order = named.groupBy("_th_name", "ORDERNUMBER").agg(
        F.sum("SALES").alias("sales"), F.min("ORDERDATE").alias("first"), F.max("ORDERDATE").alias("last")
    )
    per_name = per_order.groupBy("_th_name").agg(
        F.sum("sales").alias("sales"), F.count("*").alias("orders"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    customers, _ = customer_rows(customer_stage(spark, folder), geography_stage(spark, folder))
    buyers = customers_by_name(customers, ["CustomerAlternateKey"]).join(per_name, "_th_name")
    return customers.select("CustomerAlternateKey", "CustomerName").join(buyers, "CustomerAlternateKey", "left").select(
        "CustomerAlternateKey",
        "CustomerName",
        F.coalesce("sales", F.lit(0.0)).alias("total_sales"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.to_date("first").alias("first_order_date"),
        F.to_date("last").alias("last_order_date"),
    )


CUSTOMER_VALUE_SCORES_SQL = f"""
WITH s AS (SELECT *, CAST(round(total_sales * 100) AS BIGINT) AS cents FROM ({CUSTOMER_SALES_SUMMARY_SQL}) WHERE orders > 0)
SELECT CustomerAlternateKey,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY cents) - 1) // COUNT(*) OVER () AS INTEGER) AS value_score
FROM s
"""


def fifth_of(df: DataFrame, column: str, rows: int) -> Column:
    """A score from 1 to 5 by the share of the ``rows`` rows of ``df`` whose ``column`` is lower.

    Equal values get equal scores.  Rows are counted per value and ranked by
    range, so no task sorts them all.  Only the least value of each score,
    five at most, comes back to build the expression.
    """
    counts = materialise(df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n")))
    # Whole-number division: a quotient just below a whole number must not be rounded up to it.
    score_of = F.expr(f"1 + 5 * (upto - n) DIV {max(rows, 1)}")
    ranked = running_totals(counts, "value", "n").withColumn("score", score_of)
    score = F.lit(1)
    for row in sorted(ranked.groupBy("score").agg(F.min("value").alias("start")).collect()):
        score = F.when(F.col(column) >= row["start"], row["score"]).otherwise(score)
    return score.cast("int")


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores from 1 to 5 (best) for how recently, how often and for how much each customer ordered.

    A score tells which share of the customers with orders is strictly
    worse, in fifths.  Customers without orders have no scores.
    """
    buyers = customer_sales_summary(spark, folder).where("orders > 0").select(
        "CustomerAlternateKey",
        F.datediff("last_order_date", F.lit("1970-01-01").cast("date")).alias("day"),
        "orders",
        F.round(F.col("total_sales") * 100).cast("bigint").alias("cents"),
    )
    buyers = materialise(buyers)
    customers = buyers.count()
    scores = {"recency_score": "day", "frequency_score": "orders", "value_score": "cents"}
    return buyers.select("CustomerAlternateKey", *[fifth_of(buyers, c, customers).alias(s) for s, c in scores.items()])


PRODUCT_LINE_SHARE_SQL = """
SELECT COUNTRY, PRODUCTLINE, SUM(SALES) AS total_sales,
       SUM(SALES) / NULLIF(SUM(SUM(SALES)) OVER (PARTITION BY COUNTRY), 0) AS country_share
FROM (SELECT DISTINCT * FROM order_lines) GROUP BY COUNTRY, PRODUCTLINE
"""


def product_line_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of each product line in each country, and their share of the country's sales (NULL if those are 0)."""
    lines = read_table(spark, folder, "order_lines").dropDuplicates(["ORDERNUMBER", "ORDERLINENUMBER"])
    totals = lines.groupBy("COUNTRY", "PRODUCTLINE").agg(F.sum("SALES").alias("total_sales"))
    country = F.sum("total_sales").over(Window.partitionBy("COUNTRY"))
    return totals.withColumn("country_share", F.col("total_sales") / F.nullif(country, F.lit(0.0)))


CUSTOMER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT lower(trim(CUSTOMERNAME)) AS name, CAST(date_trunc('month', ORDERDATE) AS DATE) AS m
                FROM order_lines WHERE trim(CUSTOMERNAME) <> ''),
     firsts AS (SELECT name, MIN(m) AS cohort FROM active GROUP BY name),
     cohorts AS (SELECT cohort, COUNT(*) AS customers, (SELECT MAX(m) FROM active) AS last FROM firsts GROUP BY cohort),
     months AS (SELECT cohort, customers, CAST(t.m AS DATE) AS m
                FROM cohorts, generate_series(cohort, last, INTERVAL 1 MONTH) AS t(m)),
     counts AS (SELECT cohort, m, COUNT(*) AS n FROM active JOIN firsts USING (name) GROUP BY cohort, m)
SELECT cohort AS cohort_month, CAST(datediff('month', cohort, m) AS INTEGER) AS months_since,
       COALESCE(n, 0) AS active_customers, COALESCE(n, 0) / customers AS retention
FROM months LEFT JOIN counts USING (cohort, m)
"""


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each month of first order are active in every month from then on.

    A customer is a name, whatever its case and outer blanks, and is active
    in the months of its order lines.  Months up to the last one with any
    active customer are listed, those without customers of the cohort with 0.
    """
    name, month = F.lower(F.trim("CUSTOMERNAME")), F.to_date(F.date_trunc("month", "ORDERDATE"))
    active = read_table(spark, folder, "order_lines").select(name.alias("name"), month.alias("month")).where("name <> ''")
    last = F.lit(active.agg(F.max("month")).first()[0]).cast("date")
    # A customer has at most one entry for each calendar month.
    customers = active.distinct().groupBy("name").agg(F.min("month").alias("cohort_month"), F.collect_list("month").alias("months"))
    counts = customers.select("cohort_month", F.explode("months").alias("month")).groupBy("cohort_month", "month").agg(
        F.count("*").alias("active")
    )
    cohorts = customers.groupBy("cohort_month").agg(F.count("*").alias("customers"))
    listed = cohorts.withColumn("month", F.explode(F.sequence("cohort_month", last, F.expr("INTERVAL 1 MONTH"))))
    found = F.coalesce("active", F.lit(0)).cast("bigint")
    return listed.join(counts, ["cohort_month", "month"], "left").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        found.alias("active_customers"),
        (found / F.col("customers")).alias("retention"),
    )
