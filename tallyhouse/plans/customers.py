"""The customer star schema: geography and customer dimensions, their reports, the fact.

``customer_stage`` holds one to three extracts per customer (business key
``CustomerAlternateKey``), ``geography_stage`` the geography extract with
zero-padded codes.  Customer extracts may carry the code without padding,
so the dimension load links a customer to its geography by comparing codes
as integers.  Reports count customers per name, city and country over the
dimension, and the fact load gives every distinct order line the keys of
its customer, geography and date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key
from tallyhouse.operators import dimensions, layout
from tallyhouse.operators.dimensions import bounded_broadcast, integer_code
from tallyhouse.operators.neighbours import day_chunk, with_neighbour
from tallyhouse.session import open_workspace, read_table

# Declared text lengths of the geography dimension, in characters.
GEOGRAPHY_LIMITS = {
    "GeographyAlternateKey": 10,
    "StreetAddress": 100,
    "City": 20,
    "PostalCode": 10,
    "CountryRegion": 20,
}
# Declared text lengths of the customer dimension, in characters.
CUSTOMER_LIMITS = {
    "CustomerAlternateKey": 15,
    "CustomerName": 80,
    "EmailAddress": 50,
    "Phone": 25,
}


def customer_stage(spark: SparkSession, folder: str) -> DataFrame:
    """The customer extracts table of ``folder``."""
    return read_table(spark, folder, "customer_stage")


def geography_stage(spark: SparkSession, folder: str) -> DataFrame:
    """The geography extract table of ``folder``."""
    return read_table(spark, folder, "geography_stage")


# ----------------------------------------------------------- extract joins

CUSTOMER_GEOGRAPHY_JOIN_SQL = """
SELECT c.CustomerAlternateKey, c.CustomerName, g.City, g.PostalCode
FROM customer_stage c JOIN geography_stage g ON c.GeographyAlternateKey = g.GeographyAlternateKey
"""


def customer_geography_join(spark: SparkSession, folder: str) -> DataFrame:
    """Customer extracts joined to geography on the code exactly as stored."""
    c, g = customer_stage(spark, folder).alias("c"), geography_stage(spark, folder).alias("g")
    joined = c.join(bounded_broadcast(g), F.col("c.GeographyAlternateKey") == F.col("g.GeographyAlternateKey"))
    return joined.select("c.CustomerAlternateKey", "c.CustomerName", "g.City", "g.PostalCode")


_DUCK_CODE = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"

def code_sql(column: str) -> str:
    """SQL for a geography code read as an integer."""
    return _DUCK_CODE.format(c=column)


CUSTOMER_GEOGRAPHY_COERCED_JOIN_SQL = f"""
SELECT c.CustomerAlternateKey, c.CustomerName, g.GeographyAlternateKey, g.City, g.CountryRegion
FROM customer_stage c JOIN geography_stage g
  ON {_DUCK_CODE.format(c='c.GeographyAlternateKey')} = {_DUCK_CODE.format(c='g.GeographyAlternateKey')}
"""


def customer_geography_coerced_join(spark: SparkSession, folder: str) -> DataFrame:
    """Customer extracts joined to geography with codes compared as integers.

    A code that is NULL or not a plain integer matches nothing and does
    not fail the job.
    """
    c = customer_stage(spark, folder).select(
        "CustomerAlternateKey", "CustomerName", integer_code("GeographyAlternateKey").alias("_th_code")
    )
    g = geography_stage(spark, folder)
    g = g.select(
        integer_code("GeographyAlternateKey").alias("_th_code"),
        F.col("GeographyAlternateKey").alias("_th_geo_code"),
        "City",
        "CountryRegion",
    )
    joined = c.join(bounded_broadcast(g), "_th_code")
    return joined.select(
        "CustomerAlternateKey",
        "CustomerName",
        F.col("_th_geo_code").alias("GeographyAlternateKey"),
        "City",
        "CountryRegion",
    )


# -------------------------------------------------------------- dimensions

def geography_dimension(geography: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded rows with ``GeographyKey``, rejected rows with ``reject_reason``)."""
    accepted, rejected = dimensions.split_by_limits(geography, GEOGRAPHY_LIMITS)
    return dimensions.add_surrogate_key(accepted, "GeographyKey"), rejected


def geography_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """Builds and stores the geography dimension; over-long rows go to a rejects table."""
    ws = open_workspace(spark, "geography_dimension")
    loaded, rejected = geography_dimension(geography_stage(spark, folder))
    loaded.write.saveAsTable(ws.table("dim_geography"))
    rejected.write.saveAsTable(ws.table("dim_geography_rejects"))
    return spark.table(ws.table("dim_geography"))


def customer_rows(customers: DataFrame, geography: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(customer dimension rows without keys, rejected latest extracts with ``reject_reason``).

    Each customer's latest extract is taken; a NULL name or an over-long
    value rejects it.  The customer's code is matched to the geography
    extract as an integer, which yields the stored (padded) code or NULL.
    """
    latest = dimensions.latest_per_key(customers, "CustomerAlternateKey", "extracted_at")
    accepted, rejected = dimensions.split_by_limits(latest, CUSTOMER_LIMITS, required=["CustomerName"])
    codes = geography.select(
        integer_code("GeographyAlternateKey").alias("_th_code"),
        F.col("GeographyAlternateKey").alias("_th_geo_code"),
    ).where(F.col("_th_code").isNotNull())
    linked = (
        accepted.withColumn("_th_code", integer_code("GeographyAlternateKey"))
        .drop("GeographyAlternateKey")
        .join(bounded_broadcast(codes), "_th_code", "left")
    )
    rows = linked.select(
        "CustomerAlternateKey",
        F.col("_th_geo_code").alias("GeographyAlternateKey"),
        "CustomerName",
        "EmailAddress",
        "Phone",
    )
    return rows, rejected


def with_geography_key(rows: DataFrame, geography_dim: DataFrame) -> DataFrame:
    """The rows of :func:`customer_rows` with the geography dimension's key for their code."""
    keys = geography_dim.select(F.col("GeographyAlternateKey"), F.col("GeographyKey").cast("bigint"))
    return rows.join(bounded_broadcast(keys), "GeographyAlternateKey", "left").select(
        "CustomerAlternateKey", "GeographyKey", "GeographyAlternateKey", "CustomerName", "EmailAddress", "Phone"
    )


def customer_dimension(customers: DataFrame, geography_dim: DataFrame, geography: DataFrame):
    """(customer dimension with keys, rejected latest extracts with ``reject_reason``).

    The rows of :func:`customer_rows` get the geography dimension's key for
    their code and a generated ``CustomerKey``.
    """
    rows, rejected = customer_rows(customers, geography)
    keyed = with_geography_key(rows, geography_dim)
    return dimensions.add_surrogate_key(keyed, "CustomerKey"), rejected


def _dimensions(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Loads the geography then the customer dimension into a workspace; returns both tables."""
    ws = open_workspace(spark, "customer_dimension")
    geography = geography_stage(spark, folder)
    geo_dim, geo_rejects = geography_dimension(geography)
    geo_dim.write.saveAsTable(ws.table("dim_geography"))
    geo_rejects.write.saveAsTable(ws.table("dim_geography_rejects"))
    geo_dim = spark.table(ws.table("dim_geography"))
    cust_dim, cust_rejects = customer_dimension(customer_stage(spark, folder), geo_dim, geography)
    cust_dim.write.saveAsTable(ws.table("dim_customer"))
    cust_rejects.write.saveAsTable(ws.table("dim_customer_rejects"))
    return spark.table(ws.table("dim_customer")), geo_dim


def customer_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """Builds and stores the customer dimension from each customer's latest extract."""
    return _dimensions(spark, folder)[0]


# Customer dimension rows without generated keys, for the reports below.
DIMENSION_ROWS_SQL = f"""
SELECT l.CustomerAlternateKey, l.CustomerName, g.GeographyAlternateKey
FROM (
  SELECT * FROM customer_stage c
  WHERE extracted_at = (SELECT MAX(extracted_at) FROM customer_stage x
                        WHERE x.CustomerAlternateKey = c.CustomerAlternateKey)
) l
LEFT JOIN geography_stage g
  ON {_DUCK_CODE.format(c='l.GeographyAlternateKey')} = {_DUCK_CODE.format(c='g.GeographyAlternateKey')}
WHERE l.CustomerName IS NOT NULL
  AND length(l.CustomerAlternateKey) <= 15 AND length(l.CustomerName) <= 80
  AND coalesce(length(l.EmailAddress), 0) <= 50 AND coalesce(length(l.Phone), 0) <= 25
"""

CUSTOMERS_PER_CITY_COUNTRY_SQL = f"""
SELECT d.CustomerName, g.City, g.CountryRegion, COUNT(d.CustomerName) AS d
FROM (SELECT DISTINCT * FROM ({DIMENSION_ROWS_SQL})) d
JOIN geography_stage g ON d.GeographyAlternateKey = g.GeographyAlternateKey
GROUP BY d.CustomerName, g.City, g.CountryRegion
ORDER BY g.CountryRegion
"""

CUSTOMERS_PER_COUNTRY_SQL = f"""
SELECT d.CustomerName, g.CountryRegion, COUNT(*) AS numbe_of_customers
FROM (SELECT DISTINCT * FROM ({DIMENSION_ROWS_SQL})) d
JOIN geography_stage g ON d.GeographyAlternateKey = g.GeographyAlternateKey
GROUP BY d.CustomerName, g.CountryRegion
ORDER BY g.CountryRegion
"""


def _customers_with_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension rows (no keys needed) with their geography's city and country.

    One lazy plan: the reports read the extracts directly and store nothing.
    """
    geography = geography_stage(spark, folder)
    rows, _ = customer_rows(customer_stage(spark, folder), geography)
    places = geography.select("GeographyAlternateKey", "City", "CountryRegion")
    return rows.select("CustomerName", "GeographyAlternateKey").join(
        bounded_broadcast(places), "GeographyAlternateKey"
    )


def customers_per_city_country(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per (name, city, country) over the dimension, ordered by country."""
    rows = _customers_with_geography(spark, folder)
    counts = rows.groupBy("CustomerName", "City", "CountryRegion").agg(F.count("CustomerName").alias("d"))
    return counts.orderBy("CountryRegion")


def customers_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per (country, name) over the dimension, ordered by country."""
    rows = _customers_with_geography(spark, folder)
    counts = rows.groupBy("CountryRegion", "CustomerName").agg(F.count(F.lit(1)).alias("numbe_of_customers"))
    return counts.select("CustomerName", "CountryRegion", "numbe_of_customers").orderBy("CountryRegion")


def approx_customers_per_country(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customer names per country (HyperLogLog++, relative error ``rsd``).

    The sketch is merged from partial aggregates, so a large country never
    needs its names in one task.
    """
    rows = _customers_with_geography(spark, folder)
    return rows.groupBy("CountryRegion").agg(F.approx_count_distinct("CustomerName", rsd).alias("number"))


# --------------------------------------------------------------------- fact

def customers_by_name(customer_dim: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the customers whose name, trimmed and in lower case (``_th_name``), no other customer has."""
    by_name = customer_dim.groupBy(F.lower(F.trim("CustomerName")).alias("_th_name")).agg(
        F.count(F.lit(1)).alias("_th_n"), F.any_value(F.struct(*columns)).alias("_th_c")
    )
    return by_name.where("_th_n = 1").select("_th_name", *[F.col(f"_th_c.{c}").alias(c) for c in columns])


def order_fact(lines: DataFrame, customer_dim: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One fact row per distinct order line with customer, geography and date keys.

    A line's customer is the dimension row whose name equals the line's
    name after trimming and ignoring case; a name shared by several
    dimension rows identifies no one.  Repeated lines are collapsed on
    their key with partial aggregation first.  Columns of the lines named
    in ``extra`` follow those of the fact.
    """
    distinct_lines = lines.dropDuplicates(["ORDERNUMBER", "ORDERLINENUMBER"])
    keys = ["CustomerKey", "CustomerAlternateKey", "GeographyKey", "GeographyAlternateKey"]
    keyed = distinct_lines.withColumn("_th_name", F.lower(F.trim("CUSTOMERNAME")))
    joined = dimensions.lookup_join(keyed, customers_by_name(customer_dim, keys), "_th_name", "left")
    return joined.select(
        "ORDERNUMBER",
        "ORDERLINENUMBER",
        *keys,
        date_key(F.col("ORDERDATE")).alias("DateKey"),
        "QUANTITYORDERED",
        "SALES",
        *extra,
    )


def order_fact_load(spark: SparkSession, folder: str, buckets: int = 16) -> DataFrame:
    """Loads the dimensions, then the sales fact bucketed on the customer key.

    Files per bucket follow the size of the order lines (see
    :func:`tallyhouse.operators.layout.bucket_slots`), and a customer holding
    a large share of the lines is spread over all files of its bucket rather
    than funnelled into one writer task.
    """
    customers, _ = _dimensions(spark, folder)
    lines = read_table(spark, folder, "order_lines")
    fact = order_fact(lines, customers)
    ws = open_workspace(spark, "order_fact")
    table = ws.table("fact_sales")
    return layout.bucketed_copy(spark, fact, table, "CustomerKey", buckets, input_bytes=layout.stored_bytes(lines))


# ------------------------------------------------------- dimension history

# Customer attributes whose change starts a new version of the customer.
TRACKED = [
    "CustomerName",
    "EmailAddress",
    "Phone",
    "StreetAddress",
    "City",
    "PostalCode",
    "CountryRegion",
    "GeographyAlternateKey",
]


def customer_versions(customers: DataFrame) -> DataFrame:
    """Type 2 history of customers: one row per version, with validity and a current flag.

    Exact copies of an extract count once.  An extract starts a new version
    when any tracked attribute differs (NULL-safe) from the customer's
    previous extract; ``valid_from`` is its extract time and ``valid_to``
    the start of the next version (NULL for the current one).  Neighbouring
    extracts and versions are found per chunk of time, so a customer with a
    very long history does not fall to one task.
    """
    key, ts = "CustomerAlternateKey", "extracted_at"
    extracts = customers.dropDuplicates([key, ts])
    with_prev = with_neighbour(extracts, key, ts, day_chunk(ts), TRACKED, "_th_prev")
    differs = F.lit(False)
    for c in TRACKED:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_th_prev.{c}"))
    starts = with_prev.where(F.col("_th_prev").isNull() | differs).select(
        key, *TRACKED, F.col(ts).alias("valid_from")
    )
    with_next = with_neighbour(starts, key, "valid_from", day_chunk("valid_from"), ["valid_from"], "_th_next", "next")
    return with_next.select(
        key,
        *TRACKED,
        "valid_from",
        F.col("_th_next.valid_from").alias("valid_to"),
        F.col("_th_next").isNull().alias("is_current"),
    )


CUSTOMER_VERSIONS_SQL = """
WITH e AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY CustomerAlternateKey, extracted_at) AS k
                          FROM customer_stage) WHERE k = 1),
     p AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY CustomerAlternateKey ORDER BY extracted_at) AS n,
                  LAG(CustomerName) OVER w AS p1, LAG(EmailAddress) OVER w AS p2, LAG(Phone) OVER w AS p3,
                  LAG(StreetAddress) OVER w AS p4, LAG(City) OVER w AS p5, LAG(PostalCode) OVER w AS p6,
                  LAG(CountryRegion) OVER w AS p7, LAG(GeographyAlternateKey) OVER w AS p8
           FROM e WINDOW w AS (PARTITION BY CustomerAlternateKey ORDER BY extracted_at)),
     s AS (SELECT * FROM p WHERE n = 1 OR CustomerName IS DISTINCT FROM p1 OR EmailAddress IS DISTINCT FROM p2
              OR Phone IS DISTINCT FROM p3 OR StreetAddress IS DISTINCT FROM p4 OR City IS DISTINCT FROM p5
              OR PostalCode IS DISTINCT FROM p6 OR CountryRegion IS DISTINCT FROM p7
              OR GeographyAlternateKey IS DISTINCT FROM p8)
SELECT CustomerAlternateKey, CustomerName, EmailAddress, Phone, StreetAddress, City, PostalCode, CountryRegion,
       GeographyAlternateKey, extracted_at AS valid_from,
       LEAD(extracted_at) OVER (PARTITION BY CustomerAlternateKey ORDER BY extracted_at) AS valid_to,
       LEAD(extracted_at) OVER (PARTITION BY CustomerAlternateKey ORDER BY extracted_at) IS NULL AS is_current
FROM s
"""


def customer_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the type 2 customer dimension: every version with a generated ``CustomerKey``."""
    versions = customer_versions(customer_stage(spark, folder))
    keyed = dimensions.add_surrogate_key(versions, "CustomerKey")
    ws = open_workspace(spark, "customer_history")
    table = ws.table("dim_customer_history")
    keyed.write.saveAsTable(table)
    return spark.table(table)
