"""Calendar arithmetic on dates and local timestamps, independent of the session's time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    date_sub,
    expr,
    hour,
    lit,
    make_dt_interval,
    nullifzero,
    weekday,
)

MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def month_number(name: Column) -> Column:
    """Return 1 to 12 for an exact match of a full English month name, otherwise null."""
    return nullifzero(array_position(expr(f"array{MONTHS}"), name))


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    day = day.cast("date")
    return date_sub(day, weekday(day))


def monday_of(day: date) -> date:
    """Return the Monday on or before ``day``."""
    return day - timedelta(days=day.weekday())


def is_between_dates(timestamp: Column, start_date: date, end_date: date) -> Column:
    """Check whether a local timestamp is between 00:00 on ``start_date`` and 00:00 on ``end_date``, inclusive."""
    return timestamp.between(
        lit(start_date).cast("timestamp_ntz"), lit(end_date).cast("timestamp_ntz")
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate a local timestamp to the hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds as an exact decimal with microsecond precision."""
    return (end - start).cast("decimal(20, 6)")
