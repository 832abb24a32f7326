"""UTC date/time helpers. They use epoch arithmetic so that results do not depend on the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    unix_micros,
    unix_millis,
    unix_seconds,
    weekday,
    when,
    year,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

TimestampLike = datetime | str


def instant(moment: TimestampLike) -> datetime:
    """Convert a datetime or ISO-8601 string to a timezone-aware UTC datetime. Naive inputs are treated as UTC."""
    parsed = datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    return (
        parsed.replace(tzinfo=UTC) if parsed.tzinfo is None else parsed.astimezone(UTC)
    )


def at(moment: TimestampLike) -> Column:
    return lit(instant(moment))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def floor_time(timestamp: Column | str, seconds: Column | int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window of length `seconds`."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


def floor_millis(timestamp: Column | str) -> Column:
    return timestamp_millis(unix_millis(timestamp))


def epoch_units(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of complete intervals of length `seconds` between the epoch and `timestamp`."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(epoch_units(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return pmod(epoch_units(timestamp, HOUR), lit(24)).cast("int")


def utc_weekday(timestamp: Column | str) -> Column:
    """Return the day of the week in UTC, where Monday is 0."""
    return weekday(utc_date(timestamp))


def year_month(date_col: Column | str) -> Column:
    """Return a date's year and month as a yyyyMM integer, such as 202401."""
    return year(date_col) * 100 + F.month(date_col)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of elapsed 24-hour periods, rounded down. An end one hour before the start gives -1."""
    return floor(
        (unix_micros(end) - unix_micros(start)) / (DAY * MICROS_PER_SECOND)
    ).cast("int")


def is_weekend(timestamp: Column | str) -> Column:
    return utc_weekday(timestamp) >= 5


def is_business_hours_event(timestamp: Column | str) -> Column:
    """Check for business hours as defined for the event stream: Monday to Friday, 08:00 to 18:59 UTC."""
    return utc_hour(timestamp).between(8, 18) & ~is_weekend(timestamp)


def is_business_hours_movement(timestamp: Column | str) -> Column:
    """Check for business hours as defined for the stock ledger: any day, 08:00 to 17:59 UTC."""
    return utc_hour(timestamp).between(8, 17)


def shift(timestamp: Column | str) -> Column:
    hour = utc_hour(timestamp)
    return (
        when(hour.between(6, 13), "morning")
        .when(hour.between(14, 21), "afternoon")
        .otherwise("night")
    )


def season(timestamp: Column | str) -> Column:
    month = F.month(utc_date(timestamp))
    return (
        when(month.between(3, 5), "spring")
        .when(month.between(6, 8), "summer")
        .when(month.between(9, 11), "fall")
        .otherwise("winter")
    )


def in_time_range(
    column: str, start: TimestampLike | None, end: TimestampLike | None
) -> Column:
    """Check whether a timestamp is within an inclusive range. A bound of None leaves that side unbounded."""
    start_filter = lit(True) if start is None else col(column) >= at(start)
    return start_filter if end is None else start_filter & (col(column) <= at(end))


def in_date_range(
    column: str, start_date: date | str | None, end_date: date | str | None
) -> Column:
    """Check whether a timestamp is within an inclusive UTC date range, in a form that allows predicate pushdown."""
    return in_time_range(
        column,
        start_date and f"{start_date}T00:00:00",
        end_date and f"{end_date}T23:59:59.999999",
    )
