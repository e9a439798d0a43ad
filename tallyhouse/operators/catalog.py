"""Stored tables: creation, appends and in-place rewrites.

Tables written by this package are Parquet tables registered in the
session catalog with an explicit location.  Each table's data lives in a
version folder ``<table root>/v-<id>``.  Rewriting a table (a DELETE, an
UPDATE, a MERGE, a compaction) writes the complete new contents to a new
version folder and then points the catalog entry at it with ``ALTER TABLE
... SET LOCATION``.  Readers therefore see either the old or the new files,
never a mix, and a failed rewrite leaves the table unchanged.  This also
sidesteps Spark's refusal to overwrite a table that the same query reads.

The rewrite assumes one writer per table at a time; it is not a
multi-writer transaction log.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.session import Workspace


def _version_folder(root: str) -> str:
    return f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"


def table_location(spark: SparkSession, table: str) -> str:
    """The storage location the catalog records for ``table``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    if not rows:
        raise ValueError(f"table {table} has no recorded location")
    return rows[0]["data_type"]


# Table property naming the folder that receives a table's new versions.
VERSIONS_PROPERTY = "versions_root"


def _table_root(location: str) -> str:
    head, _, tail = location.rstrip("/").rpartition("/")
    return head if tail.startswith("v-") else location.rstrip("/") + "_versions"


def versions_root(spark: SparkSession, table: str) -> str:
    """Where ``table``'s next version folder goes: its recorded versions root, else beside its data."""
    for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect():
        if row["key"] == VERSIONS_PROPERTY:
            return row["value"]
    return _table_root(table_location(spark, table))


def attach(ws: Workspace, name: str, path: str, schema: StructType) -> str:
    """Declare table ``name`` over existing files at ``path`` without copying them.

    ``schema`` may list a subset of the files' columns.  The files are only
    read: every rewrite of the table writes its new version into the
    workspace (recorded as the table's versions root), so the files at
    ``path`` are never changed.  Appends need a table whose current version
    the workspace owns; use :func:`store` for those.
    """
    table = ws.table(name)
    create_over_files(ws.spark, table, path, schema)
    root = ws.path("tables", name)
    ws.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{VERSIONS_PROPERTY}' = '{root}')")
    return table


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast ``df``'s columns, by name, to ``schema``."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def store(
    ws: Workspace,
    name: str,
    df: DataFrame,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as a new table ``name`` of the workspace; returns its full name.

    Fails, writing nothing to the catalog, when the table already exists.
    """
    table = ws.table(name)
    if ws.exists(name):
        raise ValueError(f"table {table} already exists")
    location = _version_folder(ws.path("tables", name))
    writer = df.write.format("parquet").mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    create_over_files(ws.spark, table, location, df.schema, partition_by)
    return table


def create_over_files(
    spark: SparkSession,
    table: str,
    location: str,
    schema: StructType,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Register an external table with a declared schema over files at ``location``."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    clauses = [f"CREATE TABLE {table} ({columns}) USING {fmt}"]
    if options:
        opts = ", ".join(f"'{k}' '{v}'" for k, v in options.items())
        clauses.append(f"OPTIONS ({opts})")
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(partition_by)})")
    clauses.append(f"LOCATION '{location}'")
    spark.sql(" ".join(clauses))
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {table}")


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """The partition columns the catalog records for ``table``, in order."""
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def _partition_spec(spec: str) -> str:
    """``a=1/b=x`` (as listed by SHOW PARTITIONS) as a partition clause ``a = '1', b = 'x'``."""
    pairs = [part.split("=", 1) for part in spec.split("/")]
    quoted = [(k, unquote(v).replace("\\", "\\\\").replace("'", "\\'")) for k, v in pairs]
    return ", ".join(f"`{k}` = '{v}'" for k, v in quoted)


def replace_rows(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    """Make ``df`` (which may read ``table`` itself) the table's complete contents.

    The rows are written to a new version folder first; only after the
    write succeeded does the catalog switch to it, in one statement.  For a
    partitioned table the partitions are then re-registered from the new
    version, one catalog statement each; between those statements a reader
    may see some partitions of each version (never a mix within one
    partition).  Returns the table as read afterwards.
    """
    target = spark.table(table)
    rows = conform(df, target.schema)
    parts = partition_columns(spark, table)
    fresh = _version_folder(versions_root(spark, table))
    writer = rows.write.format("parquet").mode("errorifexists")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.save(fresh)
    old_specs = [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()] if parts else []
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{fresh}'")
    if parts:
        for spec in old_specs:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({_partition_spec(spec)})")
        spark.sql(f"MSCK REPAIR TABLE {table} ADD PARTITIONS")
    spark.sql(f"REFRESH TABLE {table}")
    return spark.table(table)


def append(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    """Append ``df``'s columns to ``table`` by position; returns the table."""
    df.write.insertInto(table)
    spark.sql(f"REFRESH TABLE {table}")
    return spark.table(table)


def add_column(spark: SparkSession, table: str, name: str, type_ddl: str) -> None:
    """Add a nullable column; rows written before read NULL in it."""
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS (`{name}` {type_ddl})")
    spark.sql(f"REFRESH TABLE {table}")


def session_table(ws: Workspace, name: str, df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a table visible to this session only, under the view ``name``.

    The rows are written once to the workspace, so later changes to the
    sources of ``df`` do not reach the session table.  Drop it with
    :func:`drop_session_table`; it also ends with the session.
    """
    path = _version_folder(ws.path("session", name))
    df.write.format("parquet").mode("errorifexists").save(path)
    ws.spark.read.parquet(path).createOrReplaceTempView(name)
    return ws.spark.table(name)


def drop_session_table(spark: SparkSession, name: str) -> None:
    """Drop a session table made by :func:`session_table` (its files stay for lazy readers)."""
    spark.catalog.dropTempView(name)


def insert_values(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    """``INSERT INTO table VALUES ...``: append literal rows, typed by the table's schema."""
    schema = spark.table(table).schema
    return append(spark, table, spark.createDataFrame(rows, schema))


def recreate_table(spark: SparkSession, table: str) -> None:
    """Drop managed ``table`` with its data and create it anew, empty, with the same name and columns.

    Fails, changing nothing, if the table is not a managed one, as the data
    of other tables outlives them.
    """
    kind = spark.catalog.getTable(table).tableType
    if kind != "MANAGED":
        raise ValueError(f"table {table} is {kind}, not managed, so dropping it would leave its data")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.table(table).schema.fields)
    spark.sql(f"DROP TABLE {table}")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet")
