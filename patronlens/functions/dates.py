"""Date and time arithmetic in the shop's local time, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches only yyyy-MM-dd or yyyy-MM-dd HH:mm:ss. Year 0000 is rejected because it is not a valid calendar year.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"


def parse_timestamp(text: Column) -> Column:
    """Parse a date string. Return null if the format is unsupported or the date or time is invalid."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("timestamp_ntz"))


def is_unparseable_date(text: Column) -> Column:
    """Check whether a date string is non-null but cannot be parsed."""
    return text.isNotNull() & parse_timestamp(text).isNull()


def timestamp_literal(timestamp: datetime | str | None) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would interpret a datetime in the system time zone."""
    return F.lit(None if timestamp is None else str(timestamp)).cast("timestamp_ntz")


def add_days(timestamp: Column, days: int) -> Column:
    """Add whole days to a timestamp, preserving the time of day."""
    return timestamp + F.make_dt_interval(F.lit(days))


def elapsed_days(start: Column, end: Column) -> Column:
    """Count 24-hour periods from ``start`` to ``end``, rounded down. This is not the calendar-day difference."""
    elapsed = end - start
    truncated_days = elapsed.cast("interval day")
    return truncated_days.cast("long") - (elapsed < truncated_days).cast("long")


def elapsed_weeks(start: Column, end: Column) -> Column:
    """Return the whole elapsed days as fractional weeks."""
    return elapsed_days(start, end) / 7


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return F.trunc(timestamp.cast("date"), "month")
