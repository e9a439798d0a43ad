"""Cleaning and summarising the mall shopper profiles.

``shopper_profiles`` has one row per shopper extract, with exact repeated
rows, conflicting versions of some ids, NULLs and implausible ages.  The
jobs here are the everyday column and row operations: projections,
derived and renamed columns, NULL handling, de-duplication, grouped
summaries, and publishing the cleaned table to a managed table and to
CSV and Parquet folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.segments import with_segments
from tallyhouse.session import Workspace, open_workspace, read_table
from tallyhouse.sources import files


def shopper_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The shopper profiles table of ``folder``."""
    return read_table(spark, folder, "shopper_profiles")


def cleaned_shoppers(shoppers: DataFrame) -> DataFrame:
    """Drop Age, then keep one copy of rows equal in all remaining columns.

    Rows that differed only in Age collapse; conflicting versions of an id
    stay.  Values are not trimmed, re-cased or filled.
    """
    return shoppers.drop("Age").dropDuplicates()


SELECT_CUSTOMER_INCOME_SQL = "SELECT CustomerID, Annual_Income_k FROM shopper_profiles"


def select_customer_income(spark: SparkSession, folder: str) -> DataFrame:
    """Shoppers projected to their id and income, column names as stored."""
    return shopper_profiles(spark, folder).select("CustomerID", F.col("Annual_Income_k"))


INCOME_PLUS_TWENTY_SQL = """
SELECT *, Annual_Income_k + 20 AS New_annual_income FROM shopper_profiles
"""


def income_plus_twenty(spark: SparkSession, folder: str) -> DataFrame:
    """Every shopper with ``New_annual_income`` = income + 20 (NULL stays NULL)."""
    return shopper_profiles(spark, folder).withColumn(
        "New_annual_income", F.col("Annual_Income_k") + F.lit(20)
    )


RENAME_INCOME_SQL = """
SELECT CustomerID, Genre, Age, Annual_Income_k AS Annual_Income, Spending_Score FROM shopper_profiles
"""


def rename_income_column(spark: SparkSession, folder: str) -> DataFrame:
    """Shoppers with ``Annual_Income_k`` renamed ``Annual_Income``, column order kept."""
    return shopper_profiles(spark, folder).withColumnRenamed("Annual_Income_k", "Annual_Income")


DROP_AGE_SQL = "SELECT CustomerID, Genre, Annual_Income_k, Spending_Score FROM shopper_profiles"


def drop_age_column(spark: SparkSession, folder: str) -> DataFrame:
    """Shoppers without the Age column; rows are not de-duplicated."""
    return shopper_profiles(spark, folder).drop("Age")


HIGH_INCOME_SQL = "SELECT * FROM shopper_profiles WHERE Annual_Income_k > 50"


def high_income_shoppers(spark: SparkSession, folder: str, bound: int = 50) -> DataFrame:
    """Shoppers with income strictly above ``bound`` thousand (NULL incomes left out)."""
    return shopper_profiles(spark, folder).where(F.col("Annual_Income_k") > F.lit(bound))


SHOPPERS_BY_TWO_IDS_SQL = """
SELECT CustomerID, Genre, Age, Annual_Income_k AS Annual_Income, Spending_Score
FROM shopper_profiles WHERE CustomerID = 160 OR CustomerID = 132
"""


def shoppers_by_two_ids(
    spark: SparkSession, folder: str, first: int = 160, second: int = 132
) -> DataFrame:
    """Shoppers with either id, saved over a managed table with a plain income name."""
    wanted = (F.col("CustomerID") == F.lit(first)) | (F.col("CustomerID") == F.lit(second))
    rows = shopper_profiles(spark, folder).where(wanted)
    rows = rows.withColumnRenamed("Annual_Income_k", "Annual_Income")
    ws = open_workspace(spark, "shopper_lookup")
    table = ws.table("shopper_lookup")
    rows.write.mode("overwrite").saveAsTable(table)
    return spark.table(table)


SHOPPERS_WITHOUT_NULLS_SQL = """
SELECT * FROM shopper_profiles
WHERE CustomerID IS NOT NULL AND Genre IS NOT NULL AND Age IS NOT NULL
  AND Annual_Income_k IS NOT NULL AND Spending_Score IS NOT NULL
"""


def shoppers_without_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Rows without a NULL (or NaN) in any column; blank text is kept."""
    return shopper_profiles(spark, folder).dropna(how="any")


SHOPPERS_FILL_DEFAULTS_SQL = """
SELECT CustomerID, Genre, COALESCE(Annual_Income_k, 0) AS Annual_Income_k,
       COALESCE(Spending_Score, 1) AS Spending_Score
FROM (SELECT DISTINCT CustomerID, Genre, Annual_Income_k, Spending_Score FROM shopper_profiles)
"""


def shoppers_fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """De-duplicated shoppers with missing income 0 and missing score 1."""
    return cleaned_shoppers(shopper_profiles(spark, folder)).fillna(
        {"Annual_Income_k": 0, "Spending_Score": 1}
    )


SHOPPER_AGE_FLAG_SQL = """
SELECT CustomerID, Age,
       CASE WHEN Age > 30 THEN 0 WHEN Age < 30 THEN 1 ELSE NULL END AS alias_name
FROM shopper_profiles
"""


def shopper_age_flag(spark: SparkSession, folder: str) -> DataFrame:
    """0 for over 30, 1 for under 30, NULL for exactly 30 or unknown."""
    age = F.col("Age")
    flag = F.when(age > 30, F.lit(0)).when(age < 30, F.lit(1))
    return shopper_profiles(spark, folder).select("CustomerID", age, flag.alias("alias_name"))


DISTINCT_SHOPPERS_SQL = "SELECT DISTINCT * FROM shopper_profiles"


def distinct_shoppers(spark: SparkSession, folder: str) -> DataFrame:
    """Shopper rows with exact repeats removed (NULLs equal, text compared exactly)."""
    return shopper_profiles(spark, folder).dropDuplicates()


GENRE_SCORE_SUM_SQL = """
SELECT Genre, CAST(SUM(Spending_Score) AS BIGINT) AS sum_spending_score
FROM (SELECT DISTINCT CustomerID, Genre, Annual_Income_k, Spending_Score FROM shopper_profiles)
GROUP BY Genre
"""


def genre_score_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Total spending score per genre, from a column-to-function mapping."""
    summary = cleaned_shoppers(shopper_profiles(spark, folder)).groupBy("Genre").agg(
        {"Spending_Score": "sum"}
    )
    return summary.withColumnRenamed("sum(Spending_Score)", "sum_spending_score")


GENRE_SCORE_AVG_SUM_SQL = """
SELECT Genre, AVG(Spending_Score) AS average_spending_score,
       CAST(SUM(Spending_Score) AS BIGINT) AS sum_spending_score
FROM (SELECT DISTINCT CustomerID, Genre, Annual_Income_k, Spending_Score FROM shopper_profiles)
GROUP BY Genre
"""


def genre_score_avg_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Average and total spending score per genre in one aggregation."""
    return cleaned_shoppers(shopper_profiles(spark, folder)).groupBy("Genre").agg(
        F.avg("Spending_Score").alias("average_spending_score"),
        F.sum("Spending_Score").alias("sum_spending_score"),
    )


PUBLISHED_SHOPPERS_SQL = """
SELECT DISTINCT CustomerID, Genre, Annual_Income_k AS Annual_Income, Spending_Score
FROM shopper_profiles
"""


def publish_shoppers(spark: SparkSession, folder: str, ws: Workspace) -> dict[str, str]:
    """Write the cleaned shoppers to a managed table, a header-less CSV and a Parquet folder.

    The cleaned rows are computed once into the managed table; the CSV and
    Parquet copies are written from that table, so the cleaning shuffle runs
    once.  Returns the table name and the two folders.
    """
    rows = cleaned_shoppers(shopper_profiles(spark, folder)).withColumnRenamed(
        "Annual_Income_k", "Annual_Income"
    )
    out = {
        "table": ws.table("mall_customers"),
        "csv": ws.path("exports", "mall_customers_csv"),
        "parquet": ws.path("exports", "mall_customers_parquet"),
    }
    rows.write.mode("overwrite").saveAsTable(out["table"])
    published = spark.table(out["table"])
    files.write_csv(published, out["csv"])
    files.write_parquet(published, out["parquet"])
    return out


def shopper_profile_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Clean shoppers and publish them as a managed table, header-less CSV and Parquet.

    Returns the managed table (see :func:`publish_shoppers`).
    """
    return spark.table(publish_shoppers(spark, folder, open_workspace(spark, "shopper_publish"))["table"])


INLINE_PEOPLE = [("Alice", 34), ("Bob", 45), ("Cathy", 29)]

INLINE_PEOPLE_BY_AGE_SQL = """
SELECT p.Name, p.Age, s.CustomerID, s.Genre, s.Spending_Score
FROM (VALUES ('Alice', 34), ('Bob', 45), ('Cathy', 29)) AS p(Name, Age)
JOIN shopper_profiles s ON s.Age = p.Age
"""


def inline_people_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Literal rows with inferred types, joined to shoppers on Age.

    The literal side has three rows, so it is broadcast and the shopper
    table is never shuffled.
    """
    people = spark.createDataFrame(INLINE_PEOPLE, ["Name", "Age"])
    shoppers = shopper_profiles(spark, folder)
    joined = shoppers.join(F.broadcast(people), "Age")
    return joined.select("Name", "Age", "CustomerID", "Genre", "Spending_Score")


def shopper_segments(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Shoppers in ``k`` segments of similar income and spending score, with the centre of each segment.

    Every distinct combination of id, income and score counts as one
    shopper; those without income or score belong to no segment.
    """
    columns = ["Annual_Income_k", "Spending_Score"]
    shoppers = shopper_profiles(spark, folder).select("CustomerID", *columns).distinct()
    return with_segments(shoppers, columns, k).select(
        "CustomerID",
        *columns,
        "segment",
        F.col("centre_Annual_Income_k").alias("centre_income"),
        F.col("centre_Spending_Score").alias("centre_score"),
    )
