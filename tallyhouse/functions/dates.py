"""Calendar expressions used by date keys and the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """The integer ``yyyymmdd`` of a date or timestamp (2024-02-29 gives 20240229).

    Computed arithmetically rather than through a formatted string.
    """
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def timestamp_parts(ts: Column) -> dict[str, Column]:
    """Calendar fields of a timestamp; seconds as a whole number."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
        "minute": F.minute(ts),
        "second": F.second(ts),
    }
