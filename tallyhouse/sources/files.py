"""File sinks and file listings.

CSV exports are written without a header line, so reading one back needs
the schema.  Partitioned exports
use one folder per column value (``col=value``), with Spark's default
folder for NULL values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark's folder name for a NULL partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Timestamp text in CSV exports keeps microseconds (Spark's default keeps
# milliseconds only), so exports read back unchanged.
CSV_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the CSV folder at ``path`` with ``df``, without a header line.

    Leading and trailing blanks of values are written as they are (Spark's
    CSV writer trims them unless told not to).
    """
    writer = (
        df.write.mode("overwrite")
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .options(**CSV_TIMESTAMP_OPTIONS)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a header-less CSV export with its schema."""
    return spark.read.schema(schema).option("header", "false").options(**CSV_TIMESTAMP_OPTIONS).csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet folder at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def file_inventory(spark: SparkSession, root: str, partition_column: str | None = None) -> DataFrame:
    """One row per data file under ``root``: path, size and partition value.

    Lists through Spark's ``binaryFile`` source without reading file
    contents, recursively, skipping names that start with ``_`` or ``.``
    (markers and checksums).  With ``partition_column`` the value encoded
    in the ``column=value`` folder of each path is decoded; Spark's NULL
    folder gives NULL.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(F.col("path"), F.col("length").alias("size_bytes"))
    )
    name = F.element_at(F.split("path", "/"), -1)
    listing = listing.where(~name.startswith("_") & ~name.startswith("."))
    if partition_column is None:
        return listing.withColumn("partition_value", F.lit(None).cast("string"))
    raw = F.regexp_extract("path", f"/{partition_column}=([^/]*)/", 1)
    # Folder names escape special characters as %XX but leave '+' alone, so
    # '+' is protected from being decoded as a blank.
    decoded = F.url_decode(F.regexp_replace(raw, r"\+", "%2B"))
    value = F.when(raw == F.lit(NULL_PARTITION), F.lit(None)).otherwise(decoded)
    return listing.withColumn("partition_value", value)


def read_headered_csv(spark: SparkSession, path: str, sep: str = ",", null_value: str | None = None) -> DataFrame:
    """Read delimited text with a header line; every column is a string, nothing is trimmed.

    Only the first line is taken as the header; header lines repeated
    inside the data stay as rows.  ``null_value`` is the file's marker for
    a missing value, if it has one (otherwise an empty field is NULL).
    """
    reader = spark.read.option("header", "true").option("sep", sep).option("inferSchema", "false")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)
