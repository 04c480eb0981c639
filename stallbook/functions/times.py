"""Helpers for timezone-naive timestamps. They ignore the session time zone, so every day has 24 hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# The only timestamp format the feeds use: yyyy-MM-dd HH:mm:ss. Year 0 is not a valid calendar year.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_timestamp(text: Column) -> Column:
    """Parse ``text``, returning null if it is not a valid timestamp in the feed format."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def date_of(time: str) -> Column:
    return F.col(time).cast("date")


def month_of(time: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(date_of(time), "month")


def week_start(time: str) -> Column:
    """Truncate a timestamp to the Monday on or before its date."""
    return F.trunc(date_of(time), "week")


def seconds_between(start: str, end: str) -> Column:
    return (F.col(end) - F.col(start)).cast("bigint")


def days_between(start: str, end: str) -> Column:
    """Return the difference in fractional 24-hour days, negative if ``end`` is before ``start``."""
    return seconds_between(start, end) / SECONDS_PER_DAY
