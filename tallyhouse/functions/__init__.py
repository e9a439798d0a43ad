"""Column expressions: strict parsing of landing text and calendar keys."""

from tallyhouse.functions.dates import date_key, timestamp_parts
from tallyhouse.functions.parse import (
    cleaned,
    fails,
    parse_double,
    parse_int,
    parse_long,
    parse_timestamp,
    within_length,
)

__all__ = [
    "cleaned",
    "date_key",
    "fails",
    "parse_double",
    "parse_int",
    "parse_long",
    "parse_timestamp",
    "timestamp_parts",
    "within_length",
]
