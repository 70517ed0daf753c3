"""Timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, window

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400


def floor_time(timestamp: str, seconds: int) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned interval of length `seconds`."""
    micros = f"unix_micros({timestamp})"
    return expr(
        f"timestamp_micros({micros} - pmod({micros}, {seconds * MICROS_PER_SECOND}))"
    )


def add_seconds(timestamp: str, seconds: int) -> Column:
    """Add `seconds`, which may be negative, to `timestamp`."""
    return expr(
        f"timestamp_micros(unix_micros({timestamp}) + {seconds * MICROS_PER_SECOND})"
    )


def micros_between(start: str, end: str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return expr(f"unix_micros({end}) - unix_micros({start})")


def millis_between(start: str, end: str) -> Column:
    """Return `end` minus `start` after rounding each down to epoch milliseconds."""
    return expr(f"unix_millis({end}) - unix_millis({start})")


def utc_date(timestamp: str) -> Column:
    """Return the calendar date of `timestamp` in UTC."""
    return expr(
        f"date_from_unix_date(cast(floor(unix_seconds({timestamp}) / {DAY}) AS int))"
    )


def time_window(timestamp: str, seconds: int, slide: int | None = None) -> Column:
    """Return the grouping column `window` for `timestamp`. Windows are half-open, and tumbling unless `slide` is set."""
    return window(timestamp, f"{seconds} seconds", f"{slide or seconds} seconds")


def window_bounds() -> list[Column]:
    """Flatten the grouping column `window` into `window_start` and `window_end`."""
    return [expr("window.start AS window_start"), expr("window.end AS window_end")]
