"""Time buckets, capture phases and date parts. All timestamps are in UTC."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    expr,
    floor,
    lit,
    pmod,
    rpad,
    timestamp_micros,
    to_date,
    unix_micros,
    weekday,
)

FIVE_MINUTES = timedelta(minutes=5)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

STAMP_FORMAT = "%Y%m%d_%H%M%S"


class Phase(IntEnum):
    """A five-minute slot within a quarter hour, identifying which collector captured a tick."""

    REGULAR = 0
    SPECIAL = 1
    IDLE = 2


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive datetimes as already in UTC."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal that is independent of the system time zone."""
    return lit(to_utc(dt))


def format_run_stamp(dt: datetime) -> str:
    """Format a datetime for use in file and directory names."""
    return to_utc(dt).strftime(STAMP_FORMAT)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned bucket of length `interval`."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, to_micros(interval)))


def capture_phase(timestamp: Column | str = "dttm_price") -> Column:
    """Return the timestamp's `Phase` as an integer."""
    return floor(
        pmod(unix_micros(timestamp), to_micros(QUARTER_HOUR)) / to_micros(FIVE_MINUTES)
    )


def price_date(timestamp: Column | str = "dttm_price") -> Column:
    return to_date(timestamp).alias("price_date")


def is_on_days(days: Iterable[date], date_expr: str = "price_date") -> Column:
    """Check whether the SQL expression `date_expr` evaluates to one of `days`."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"{date_expr} IN ({date_literals})" if date_literals else "false")


def day_name(timestamp: Column | str, pad: bool = True) -> Column:
    """Return the English weekday name, right-padded to nine characters by default."""
    name = date_format(timestamp, "EEEE")
    return rpad(name, 9, " ") if pad else name


def is_weekend(timestamp: Column | str) -> Column:
    return weekday(timestamp) >= 5
