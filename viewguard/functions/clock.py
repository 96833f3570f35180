"""Epoch-based time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    timestamp_millis,
    timestamp_seconds,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# 9999-12-31T23:59:59Z, the upper bound of the SQL timestamp range.
MAX_EPOCH_SECONDS = 253_402_300_799

# Sentinels for unbounded start and end times, with headroom to avoid 64-bit overflow.
MIN_TICK = -(2**62)
MAX_TICK = 2**62

_ISO_MINUTE_PATTERN = r"\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def floor_to(value: Column, step: int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def truncate_timestamp(timestamp: Column | str, interval_seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its UTC interval, such as a minute or an hour."""
    return timestamp_seconds(floor_to(unix_seconds(timestamp), interval_seconds))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(floor_div(unix_seconds(timestamp), DAY).cast("int"))


def is_on_utc_date(timestamp_col: str, day: date) -> Column:
    """Check whether ``timestamp_col`` falls on the UTC date ``day``.

    Comparing the column directly lets predicate pushdown skip files and row groups.
    """
    start_epoch = (day - date(1970, 1, 1)).days * DAY
    start_ts, end_ts = (
        timestamp_seconds(lit(s)) for s in (start_epoch, start_epoch + DAY)
    )
    return (col(timestamp_col) >= start_ts) & (col(timestamp_col) < end_ts)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with ``Z`` or a UTC offset; return null for anything else.

    A plain cast would also accept bare years and local times, and assume a time zone for them.
    """
    has_seconds = text.rlike(
        rf"\A{_ISO_MINUTE_PATTERN}:[0-5]\d(?:\.\d+)?{_UTC_OFFSET_PATTERN}\z"
    )
    omits_seconds = text.rlike(rf"\A{_ISO_MINUTE_PATTERN}{_UTC_OFFSET_PATTERN}\z")
    padded_text = regexp_replace(text, _ISO_MINUTE_PATTERN, "$0:00")
    return (
        when(has_seconds, text).when(omits_seconds, padded_text).try_cast("timestamp")
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp rounded to the millisecond, or null if out of range."""
    millis = F.round(seconds * 1000).cast("long")
    return when(F.abs(seconds) <= MAX_EPOCH_SECONDS, timestamp_millis(millis))
