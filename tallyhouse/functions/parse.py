"""Strict text-to-value conversions as Spark column expressions.

Landing feeds deliver every value as text.  These expressions read such
text the way a strict warehouse load does: leading and trailing blanks are
removed, empty text is a missing value, and anything that is not plainly
of the target type converts to NULL instead of failing the task.  Each
parser comes with a ``*_fails`` companion that is true exactly when a
value is present but does not convert, which is what loads count and
quarantine.

All of them are built-in expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain integer: optional sign, then digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal or exponent notation: 12, 12., 12.5, .5, 1e2, -3.4E-5.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# yyyy-MM-dd, optionally followed by HH:mm:ss after a blank (or a T).
DATE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
DATE_TIME_SPACE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cleaned(c: Column | str) -> Column:
    """Text with outer blanks removed; empty text becomes NULL."""
    t = F.trim(_col(c))
    return F.when(t != F.lit(""), t)


def parse_long(c: Column | str) -> Column:
    """64-bit integer from plain signed digits, else NULL."""
    t = cleaned(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_int(c: Column | str) -> Column:
    """32-bit integer from plain signed digits, else NULL."""
    t = cleaned(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_double(c: Column | str) -> Column:
    """Double from decimal or exponent notation, else NULL.

    NaN, infinities, currency signs and thousands or decimal commas do not
    convert.
    """
    t = cleaned(c)
    value = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_timestamp(c: Column | str, allow_t: bool = True) -> Column:
    """``timestamp_ntz`` from ``yyyy-MM-dd[ HH:mm:ss]`` text naming a real moment.

    A date alone means midnight.  With ``allow_t`` the ISO ``T`` separator is
    also accepted.  The pattern check admits only these exact shapes; the
    cast then rejects impossible dates (February 30) and times (24:00,
    seconds 60) by giving NULL.  Year 0000 is refused.  The result has no
    time zone, so it does not depend on the session's zone.
    """
    t = cleaned(c)
    pattern = DATE_TIME_PATTERN if allow_t else DATE_TIME_SPACE_PATTERN
    shaped = t.rlike(pattern) & (F.substring(t, 1, 4) != F.lit("0000"))
    return F.when(shaped, t.try_cast("timestamp_ntz"))


def fails(text: Column | str, parsed: Column) -> Column:
    """True when ``text`` holds a value that ``parsed`` could not convert."""
    return cleaned(text).isNotNull() & parsed.isNull()


def within_length(c: Column | str, limit: int) -> Column:
    """True unless the text is longer than ``limit`` characters (NULL passes)."""
    return F.coalesce(F.length(_col(c)) <= F.lit(limit), F.lit(True))
