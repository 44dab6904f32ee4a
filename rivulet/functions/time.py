"""Strict time parsing and formatting, always in the session zone (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event-time layout of access-log lines.
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Two-digit month, day, hour, minute and second, nothing before or after.
LOG_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_time_strict(col: Column, fmt: str = LOG_TIME_FORMAT,
                      pattern: str = LOG_TIME_PATTERN) -> Column:
    """Parse a time string strictly; null for any other shape or an
    impossible date such as 30 February."""
    return F.when(col.rlike(pattern), F.try_to_timestamp(col, F.lit(fmt)))


def epoch_millis(col: Column) -> Column:
    """Milliseconds since the epoch of a timestamp."""
    return F.unix_millis(col)


def from_epoch_millis(col: Column) -> Column:
    """Timestamp of a count of epoch milliseconds."""
    return F.timestamp_millis(col)


def format_time(col: Column, fmt: str = LOG_TIME_FORMAT) -> Column:
    """Format a timestamp with a datetime pattern."""
    return F.date_format(col, fmt)
