"""Session helpers: where jobs keep the tables they write.

Every job that stores something gets its own :class:`Workspace`: a folder
under the cluster's shared checkpoint directory (``spark.checkpoint.dir``)
and a catalog database located in that folder.  Jobs never write next to
their inputs and never use a machine-local temporary folder, so a lost
executor can always re-read what an earlier stage wrote.

The returned DataFrames are lazy and read from the workspace, so the
workspace is kept after the job returns.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate and job-owned tables.

    Uses the session's checkpoint directory.  Only when none is configured
    (a bare local session) is one set, under the SQL warehouse folder,
    which is where managed tables live anyway.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            configured = warehouse.rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def materialise(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, cutting its lineage.

    Makes sure the session has a checkpoint folder first (see
    :func:`scratch_root`).
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _slug(text: str) -> str:
    return re.sub(r"[^a-z0-9_]", "_", text.lower())


@dataclass(frozen=True)
class Workspace:
    """A job's own folder and catalog database."""

    spark: SparkSession
    root: str
    database: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table(name))


def open_workspace(spark: SparkSession, job: str) -> Workspace:
    """Create a fresh workspace for one run of ``job``."""
    run = uuid.uuid4().hex[:12]
    name = _slug(job)
    root = f"{scratch_root(spark)}/tallyhouse/{name}-{run}"
    database = f"th_{name}_{run}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{root}/catalog'")
    return Workspace(spark, root, database)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory, asked of the cluster's file system."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(target) and fs.getFileStatus(target).isDirectory())


def table_path(folder: str, name: str) -> str:
    """Where the warehouse table ``name`` lives under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the warehouse table ``name`` stored as ``<folder>/<name>.parquet`` (a file or a directory)."""
    return spark.read.parquet(table_path(folder, name))
