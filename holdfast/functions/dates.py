"""Date keys and durations. Timestamps are TIMESTAMP_NTZ, so the session time zone has no effect."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofmonth,
    dayofweek,
    lit,
    make_dt_interval,
    month,
    rint,
    year,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def timestamp_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is treated as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def interval_literal(value: timedelta) -> Column:
    """Return a day-time interval literal, comparable with the difference of two timestamps."""
    return make_dt_interval(
        lit(value.days), secs=lit(value.seconds + value.microseconds / 1e6)
    )


def is_on_or_before(timestamp: str, day: date) -> Column:
    """Check whether `timestamp` is on or before `day`. Supports Parquet predicate pushdown."""
    return col(timestamp) < timestamp_literal(day + timedelta(days=1))


def is_in_date_range(timestamp: str, start: date, end: date) -> Column:
    """Check whether a date or timestamp falls on a day from `start` to `end`, inclusive."""
    return (col(timestamp) >= timestamp_literal(start)) & is_on_or_before(
        timestamp, end
    )


def day_of(timestamp: str) -> Column:
    """Cast a date or timestamp column to a date."""
    return col(timestamp).cast("date")


def month_id(day: Column | str) -> Column:
    """Return the month as a yyyyMM integer."""
    return year(day) * 100 + month(day)


def date_id(day: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return month_id(day) * 100 + dayofmonth(day)


def month_index(day: Column | str) -> Column:
    """Return a month index that is consecutive across year boundaries."""
    return year(day) * 12 + month(day) - 1


def is_weekend(day: Column | str) -> Column:
    """Check whether the day is a Sunday (1) or a Saturday (7)."""
    return dayofweek(day).isin(1, 7)


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from `start` to `end`, truncated to an integer."""
    return (col(end) - col(start)).cast("bigint")


def minutes_between(start: str, end: str) -> Column:
    """Return the fractional minutes from `start` to `end`, negative if `end` is earlier."""
    seconds = (col(end) - col(start)).cast("decimal(18,6)").cast("double")
    return rint(seconds * MICROS_PER_SECOND) / MICROS_PER_MINUTE
