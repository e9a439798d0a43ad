"""Clean copies of dirty tables: each order line once, with uniform names and the gaps that its order reveals filled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parse import cleaned
from tallyhouse.operators.dimensions import checked_side
from tallyhouse.session import materialise, open_workspace, read_table

CLEAN_LINES_TABLE = "clean_order_lines"


def with_common_spelling(df: DataFrame, column: str) -> DataFrame:
    """``df`` with spellings of ``column`` that differ only in case replaced by the commonest of them.

    Of equally common ones the first by character code is taken.  Only
    spellings that change are looked up, so common values that are spelled
    well never meet in one task.
    """
    spellings = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    best = F.min(F.struct(-F.col("n"), F.col(column).alias("to"))).alias("_th_best")
    chosen = spellings.groupBy(F.lower(column).alias("_th_folded")).agg(best, F.collect_list(column).alias("_th_all"))
    changed = chosen.select(F.explode("_th_all").alias(column), F.col("_th_best.to").alias("_th_to")).where(
        F.col(column) != F.col("_th_to")
    )
    replaced = df.join(checked_side(changed), column, "left").withColumn(column, F.coalesce("_th_to", column))
    return replaced.select(*df.columns)


def with_names_from_order(lines: DataFrame) -> DataFrame:
    """``lines`` with a missing CUSTOMERNAME taken from the order's other lines, if they name exactly one customer."""
    unnamed = lines.where("CUSTOMERNAME IS NULL")
    asked = checked_side(unnamed.select("ORDERNUMBER").distinct())
    named = lines.where("CUSTOMERNAME IS NOT NULL").join(asked, "ORDERNUMBER", "left_semi")
    only = named.groupBy("ORDERNUMBER").agg(F.min("CUSTOMERNAME").alias("_th_name"), F.max("CUSTOMERNAME").alias("_th_other"))
    only = only.where("_th_name = _th_other").drop("_th_other")
    filled = unnamed.join(checked_side(only), "ORDERNUMBER", "left").withColumn("CUSTOMERNAME", F.col("_th_name"))
    return lines.where("CUSTOMERNAME IS NOT NULL").unionByName(filled.select(*lines.columns))


def cleaned_lines(lines: DataFrame) -> DataFrame:
    """Each order line once, spelled uniformly, with missing names, prices and amounts filled where they can be told.

    A missing price is the amount by the quantity, a missing amount their
    product, in cents; both stay NULL if the other or the quantity is
    missing, or the quantity to divide by is 0.  No line is dropped for its
    values, and cleaning the result again changes nothing.
    """
    once = lines.dropDuplicates(["ORDERNUMBER", "ORDERLINENUMBER"])
    once = materialise(once.withColumns({c: cleaned(c) for c in ("CUSTOMERNAME", "STATUS")}))
    named = with_names_from_order(materialise(with_common_spelling(with_common_spelling(once, "STATUS"), "CUSTOMERNAME")))
    quantity = F.col("QUANTITYORDERED")
    return named.withColumns(
        {
            "PRICEEACH": F.coalesce("PRICEEACH", F.round(F.try_divide("SALES", quantity), 2)),
            "SALES": F.coalesce("SALES", F.round(quantity * F.col("PRICEEACH"), 2)),
        }
    ).select(*lines.columns)


_COMMON_SPELLING = """
SELECT lower({c}) AS folded, FIRST({c} ORDER BY n DESC, {c}) AS spelling
FROM (SELECT {c}, COUNT(*) AS n FROM once WHERE {c} IS NOT NULL GROUP BY {c}) GROUP BY 1
"""

CLEAN_ORDER_LINES_SQL = f"""
WITH once AS (SELECT DISTINCT * REPLACE (NULLIF(trim(CUSTOMERNAME), '') AS CUSTOMERNAME, NULLIF(trim(STATUS), '') AS STATUS)
              FROM (SELECT DISTINCT * FROM order_lines)),
     names AS ({_COMMON_SPELLING.format(c="CUSTOMERNAME")}),
     statuses AS ({_COMMON_SPELLING.format(c="STATUS")}),
     spelled AS (SELECT o.* REPLACE (n.spelling AS CUSTOMERNAME, s.spelling AS STATUS)
                 FROM once o LEFT JOIN names n ON lower(o.CUSTOMERNAME) = n.folded
                 LEFT JOIN statuses s ON lower(o.STATUS) = s.folded),
     sole AS (SELECT ORDERNUMBER, MIN(CUSTOMERNAME) AS name FROM spelled GROUP BY 1 HAVING COUNT(DISTINCT CUSTOMERNAME) = 1)
SELECT l.* REPLACE (COALESCE(CUSTOMERNAME, name) AS CUSTOMERNAME,
                    COALESCE(PRICEEACH, round(SALES / NULLIF(QUANTITYORDERED, 0), 2)) AS PRICEEACH,
                    COALESCE(SALES, round(QUANTITYORDERED * PRICEEACH, 2)) AS SALES)
FROM spelled l LEFT JOIN sole USING (ORDERNUMBER)
"""


def clean_order_lines(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Publish the clean order lines (see :func:`cleaned_lines`) as table ``clean_order_lines``, replacing it.

    The table goes to ``database``, or to one of this run if none is named.
    """
    table = f"{database or open_workspace(spark, 'clean_lines').database}.{CLEAN_LINES_TABLE}"
    cleaned_lines(read_table(spark, folder, "order_lines")).write.mode("overwrite").saveAsTable(table)
    return spark.table(table)
