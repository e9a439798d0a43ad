"""Version history of the small managed tables described by ``table_edits``.

Each job reads the whole edit log and answers one question a versioned
table format answers: the current rows of every table, the rows as of a
version, the rows added and removed by each version, a restore or an insert
recorded as a new version, and the expiry of old versions.  Jobs that change history
store the new log (headers and row actions) as tables of their workspace
and answer from what they stored.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import history as hist
from tallyhouse.session import Workspace, open_workspace, read_table


def edit_history(spark: SparkSession, folder: str) -> hist.History:
    """The edit log of ``folder`` split into version headers and row actions."""
    return hist.from_edit_log(read_table(spark, folder, "table_edits"))


def _now() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None, microsecond=0)


def store_history(ws: Workspace, h: hist.History) -> hist.History:
    """Write a history's headers, row actions and oldest readable versions as workspace tables and read them back."""
    h.versions.write.saveAsTable(ws.table("history_versions"))
    h.rows.write.saveAsTable(ws.table("history_rows"))
    if h.bases is not None:
        h.bases.write.saveAsTable(ws.table("history_bases"))
    spark = ws.spark
    return hist.History(
        spark.table(ws.table("history_versions")),
        spark.table(ws.table("history_rows")),
        None if h.bases is None else spark.table(ws.table("history_bases")),
    )


def _rows(states: DataFrame) -> DataFrame:
    return states.select(hist.TABLE, F.col("id").cast("int").alias("id"), "name")


def table_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Every table's rows at its latest version, repeated rows repeated."""
    h = edit_history(spark, folder)
    return _rows(hist.states(h, hist.last_versions(h)))


def read_as_of_version(spark: SparkSession, folder: str, as_of_version: int = 1) -> DataFrame:
    """Every table's rows at its greatest version not above ``as_of_version``."""
    if as_of_version < 0:
        raise ValueError("as_of_version must be at least 0")
    h = edit_history(spark, folder)
    return _rows(hist.read_as_of(h, as_of_version))


def changes_between_versions(
    spark: SparkSession, folder: str, from_version: int = 1, to_version: int | None = None
) -> DataFrame:
    """Rows that each table gained or lost between two versions, with their number in either.

    A table's state at a version is the one that :func:`read_as_of_version`
    returns; without ``to_version`` it is compared with its latest.  A
    renamed row shows as a copy less under its old name and one more under
    its new name.
    """
    h = edit_history(spark, folder)
    after = hist.last_versions(h) if to_version is None else hist.versions_at_or_before(h, to_version)
    changed = hist.differences(h, hist.versions_at_or_before(h, from_version), after)
    return changed.select(hist.TABLE, F.col("id").cast("int").alias("id"), "name", "copies_before", "copies_after")


def row_version_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """In which versions of its table each row existed, to find the version to restore when a row is missed.

    One row per row content (id and name) and unbroken run of versions that
    hold it, however many copies each holds.  A row that went and came back
    has one run for each stay; ``is_current`` marks those that last until
    the table's latest version.
    """
    h = edit_history(spark, folder)
    ranges = hist.version_ranges(h).join(hist.last_versions(h), hist.TABLE)
    return ranges.select(
        hist.TABLE,
        F.col("id").cast("int").alias("id"),
        "name",
        "first_version",
        "last_version",
        (F.col("last_version") == F.col("q")).alias("is_current"),
    )


def change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every table, newest first, with rows added and removed."""
    h = edit_history(spark, folder)
    changes = hist.change_counts(h)
    return changes.select(
        hist.TABLE, hist.VERSION, "committed_at", "operation", "rows_added", "rows_removed"
    ).orderBy(F.col(hist.TABLE), F.col(hist.VERSION).desc())


def insert_literal_rows(
    spark: SparkSession,
    folder: str,
    rows: Sequence[tuple[int | None, str | None]] = ((1, "sample"),),
    clock: datetime.datetime | None = None,
) -> DataFrame:
    """Insert literal ``rows`` (id, name) into every table as a new version; returns the tables' current rows.

    The rows are added as they are, whatever the tables hold, and earlier
    versions stay readable.
    """
    h = hist.record_insert(edit_history(spark, folder), rows, clock or _now())
    stored = store_history(open_workspace(spark, "insert_rows"), h)
    return _rows(hist.states(stored, hist.last_versions(stored)))


def restore_version(
    spark: SparkSession,
    folder: str,
    table_name: str | None = None,
    version: int = 1,
    clock: datetime.datetime | None = None,
) -> DataFrame:
    """Restore a table (every table when none is named) as a new version; fails if one lacks ``version``.

    The restore is recorded as the table's next version, with operation
    RESTORE; earlier versions, including those after the restored one, stay
    readable.  Returns the current rows of the restored tables.
    """
    h = edit_history(spark, folder)
    if table_name is None:
        targets = h.versions.select(hist.TABLE, F.lit(version).cast("bigint").alias("q")).distinct()
    else:
        targets = spark.createDataFrame([(table_name, version)], f"{hist.TABLE} string, q bigint")
    restored = hist.record_restore(h, targets, clock or _now())
    stored = store_history(open_workspace(spark, "restore_version"), restored)
    current = hist.last_versions(stored).join(targets.select(hist.TABLE), hist.TABLE, "left_semi")
    return _rows(hist.states(stored, current))


def expire_history(
    spark: SparkSession,
    folder: str,
    clock: datetime.datetime | None = None,
    retention_hours: float = 168,
) -> DataFrame:
    """Expire versions older than the retention period, keeping every later version readable.

    Per table the base is the last version committed at or before
    ``clock - retention``.  The stored history keeps the base (with its
    rows in full) and every later version, and records the base so that
    reading an older version fails.  Returns the row count of each version
    that remains readable.
    """
    cutoff = (clock or _now()) - datetime.timedelta(hours=retention_hours)
    h = edit_history(spark, folder)
    expired, _ = hist.expire(h, F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))
    stored = store_history(open_workspace(spark, "expire_history"), expired)
    return hist.row_counts(stored)
