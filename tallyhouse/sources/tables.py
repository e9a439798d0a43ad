"""Declaring catalog tables over files that already exist.

An external table is declared with its column types over a storage
location given as a root plus a relative path, the way a warehouse
declares an external data source, a file format and a table.  Dropping
such a table removes only the catalog entry; the files stay.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parse import fails, parse_double, parse_long


def require_absolute(location: str) -> str:
    """``location`` if it is an absolute path or a URI with a scheme; refuses empty or relative ones."""
    if not location or not (location.startswith("/") or urlparse(location).scheme):
        raise ValueError(f"table location must be an absolute path or URI, got {location!r}")
    return location


def join_location(root: str, relative: str) -> str:
    """``root`` (absolute path or URI) joined with a relative path."""
    return require_absolute(root).rstrip("/") + "/" + relative.lstrip("/")


def declare_external(
    spark: SparkSession,
    table: str,
    root: str,
    relative_path: str,
    fmt: str,
    columns_ddl: str,
    options: dict[str, str] | None = None,
) -> None:
    """``CREATE TABLE table (columns) USING fmt [OPTIONS] LOCATION root/relative_path``."""
    clauses = [f"CREATE TABLE {table} ({columns_ddl}) USING {fmt}"]
    if options:
        clauses.append("OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")")
    clauses.append(f"LOCATION '{join_location(root, relative_path)}'")
    spark.sql(" ".join(clauses))


def typed_csv_view(
    spark: SparkSession,
    raw_table: str,
    view: str,
    types: dict[str, str],
) -> DataFrame:
    """A typed view over a text CSV table whose columns bind by position.

    ``types`` maps each column, in file order, to ``bigint`` or ``double``.
    Fields are converted strictly (blanks trimmed, empty is NULL); a row
    with any field that does not convert is left out.
    """
    raw = spark.table(raw_table)
    parsers = {"bigint": parse_long, "double": parse_double}
    converted = [parsers[t](F.col(c)).alias(c) for c, t in types.items()]
    bad = None
    for c, t in types.items():
        failed = fails(F.col(c), parsers[t](F.col(c)))
        bad = failed if bad is None else bad | failed
    typed = raw.where(~bad).select(*converted)
    typed.createOrReplaceTempView(view)
    return spark.table(view)
