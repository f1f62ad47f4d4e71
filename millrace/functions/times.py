"""Date and time expressions. Timestamps are naive UTC, regardless of the session time zone."""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    dayofweek,
    lit,
    month,
    timestamp_add,
    timestamp_diff,
    weekday,
)

from millrace.functions import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of ``day``."""
    return datetime.combine(day, time.min)


def time_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; plain ``lit`` would apply the local time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def format_run_time(run_time: datetime) -> Column:
    """Format the run time as a ``yyyy-MM-dd HH:mm:ss`` string literal."""
    return lit(run_time.isoformat(sep=" ", timespec="seconds"))


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return seconds since the Unix epoch as a decimal, as a double could lose microseconds."""
    return (as_column(timestamp) - time_literal(EPOCH)).cast("decimal(20,6)")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return microseconds since the Unix epoch."""
    return timestamp_diff("MICROSECOND", time_literal(EPOCH), timestamp)


def from_epoch(offset: ColumnOrName, unit: str = "SECOND") -> Column:
    """Convert an integer offset from the Unix epoch, measured in ``unit``, to a timestamp."""
    return timestamp_add(unit, offset, time_literal(EPOCH))


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def calendar_features(day: ColumnOrName) -> tuple[Column, Column]:
    """Return the day of the week (Sunday is 1) and the month of a date."""
    return dayofweek(day), month(day)
