"""Star schema building blocks: latest extracts, dimension loads, lookups, dates.

Dimensions get generated surrogate keys from
:func:`tallyhouse.operators.keys.with_dense_keys`.  Rows that break a
declared text limit are not loaded; they are returned separately with the
first column that broke a limit.

Lookups from a large table into a dimension broadcast the dimension only
after checking it against a size bound (:func:`bounded_broadcast`); a larger
dimension is joined by shuffle, where adaptive execution splits a skewed
key (one customer holding a large share of the lines) across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key
from tallyhouse.functions.parse import parse_long, within_length
from tallyhouse.operators.keys import with_dense_keys
from tallyhouse.sources.loads import first_failure

# Largest estimated size of a table that is broadcast to every task.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


# Bytes assumed per value when estimating a row; text gets a generous width.
_TYPE_WIDTH = {
    "string": 64,
    "bigint": 8,
    "int": 4,
    "smallint": 2,
    "tinyint": 1,
    "double": 8,
    "float": 4,
    "boolean": 1,
    "date": 4,
    "timestamp": 8,
    "timestamp_ntz": 8,
}


def row_width(df: DataFrame) -> int:
    """Estimated bytes per row from the schema (32 bytes for types not listed)."""
    return max(1, sum(_TYPE_WIDTH.get(f.dataType.simpleString(), 32) for f in df.schema.fields))


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``df`` marked for broadcast if it provably fits in ``max_bytes``, else unchanged.

    The bound is checked by counting at most ``max_bytes / row width + 1``
    rows, so an oversized table is never counted in full.  A table over the
    bound is joined by shuffle instead.
    """
    max_rows = max(1, max_bytes // row_width(df))
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def checked_side(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """A join side that is broadcast only when proven small, and joined by sort-merge otherwise.

    The merge hint keeps the planner from broadcasting the side on the
    strength of file-size estimates alone.
    """
    checked = bounded_broadcast(df, max_bytes)
    return checked if checked is not df else df.hint("merge")


def lookup_join(big: DataFrame, dim: DataFrame, on: Column | str | list, how: str = "left") -> DataFrame:
    """Join a large table to a dimension, broadcasting the dimension only when its size allows."""
    return big.join(bounded_broadcast(dim), on, how)


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the greatest ``order`` value for each ``key``.

    One aggregation with ``max_by``; partial aggregation on the map side
    keeps a key with many extracts from piling up in one task.
    """
    others = [c for c in df.columns if c != key]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order)).alias("_th_row"))
    return latest.select(key, *[F.col(f"_th_row.{c}").alias(c) for c in others])


def split_by_limits(df: DataFrame, limits: Mapping[str, int], required: list[str] | None = None):
    """Split ``df`` into rows within the limits and rejected rows with a reason.

    ``limits`` maps columns to their longest allowed length in characters;
    ``required`` columns must not be NULL.  Returns ``(accepted, rejected)``
    where ``rejected`` has an extra ``reject_reason`` column naming the
    first failing column.
    """
    checks = [(c, F.col(c).isNull()) for c in (required or [])]
    checks += [(c, ~within_length(c, n)) for c, n in limits.items()]
    flagged = df.withColumn("reject_reason", first_failure(checks))
    accepted = flagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = flagged.where(F.col("reject_reason").isNotNull())
    return accepted, rejected


def add_surrogate_key(df: DataFrame, key: str, start: int = 1) -> DataFrame:
    """Prefix ``df`` with a dense generated key column starting at ``start``."""
    keyed = with_dense_keys(df, key, start=start)
    return keyed.select(key, *df.columns)


def integer_code(c: Column | str) -> Column:
    """A code read as an integer after trimming blanks ('17' and '0017' both give 17)."""
    return parse_long(c)


def date_spine(start: Column, end: Column) -> Column:
    """Array of every day from ``start`` to ``end``, both included (empty if reversed)."""
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<date>")
    )


def date_attributes(day: Column, fiscal_start_month: int = 1) -> dict[str, Column]:
    """Calendar and fiscal attributes of a date for the date dimension.

    Sunday is day 1 of the week.  The fiscal year starts in
    ``fiscal_start_month`` and is named for the calendar year it ends in.
    """
    shifted = F.add_months(day, 12 - fiscal_start_month + 1) if fiscal_start_month != 1 else day
    return {
        "DateKey": date_key(day),
        "DateAltKey": day.cast("timestamp_ntz"),
        "DayOfMonth": F.dayofmonth(day),
        "DayOfWeek": F.dayofweek(day),
        "DayName": F.date_format(day, "EEEE"),
        "MonthOfYear": F.month(day),
        "MonthName": F.date_format(day, "MMMM"),
        "CalendarQuarter": F.quarter(day),
        "CalendarYear": F.year(day),
        "FiscalQuarter": F.quarter(shifted),
        "FiscalYear": F.year(shifted),
    }
