"""Date and month helpers that use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions.text import as_column

MICROS_PER_HOUR = 3_600_000_000


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86_400))


def format_month(date: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.substring_index(as_column(date).cast("string"), "-", 2)


def month_index(date: Column | str) -> Column:
    """Return the number of months since January 1970, for month arithmetic."""
    return (F.year(date) - 1970) * 12 + F.month(date) - 1


def month_start(index: Column | str) -> Column:
    """Return the first day of the month with the given :func:`month_index`."""
    return F.add_months(F.date_from_unix_date(F.lit(0)), as_column(index))


def add_hours(timestamp: Column | str, hours: int) -> Column:
    """Add elapsed hours to a timestamp, ignoring daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + hours * MICROS_PER_HOUR)
