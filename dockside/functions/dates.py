"""Date and time helpers. Timestamps are truncated in UTC regardless of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import TimestampType

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()


def days_before(day: date, days: int) -> date:
    """Subtract `days` days from a date."""
    return day - timedelta(days=days)


def days_between(start: str, end: str) -> str:
    """Return the days from `start` to `end` as a bigint, or null if either date is null."""
    return f"bigint(datediff({end}, {start}))"


def micros_between(start: str, end: str) -> str:
    """Return the microseconds from timestamp `start` to `end`."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def micros_to_units(micros: str, micros_per_unit: int) -> str:
    """Convert microseconds to a larger unit using exact integer floor division."""
    return f"(({micros} - pmod({micros}, {micros_per_unit})) div {micros_per_unit})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    days = micros_to_units(f"unix_micros({timestamp})", MICROS_PER_DAY)
    return f"date_from_unix_date(int({days}))"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour in UTC."""
    hours = micros_to_units(f"unix_micros({timestamp})", MICROS_PER_HOUR)
    return f"timestamp_micros({hours} * {MICROS_PER_HOUR})"


def as_date(df: DataFrame, column: str) -> str:
    """Convert a timestamp column to its UTC date, or return a date column unchanged."""
    is_timestamp = isinstance(df.schema[column].dataType, TimestampType)
    return utc_date(column) if is_timestamp else column


def week_start(day: str) -> str:
    """Return the Monday on or before a date."""
    return f"trunc({day}, 'week')"
