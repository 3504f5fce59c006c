"""UTC timestamps and calendar fields.

Timestamps are ``timestamp_ntz`` values in UTC. They are computed by arithmetic from the epoch
rather than by casting, so they are independent of the session time zone.
"""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    dayofmonth,
    dayofweek,
    expr,
    hour,
    lit,
    month,
    next_day,
    pmod,
    timestamp_add,
    weekday,
    weekofyear,
    when,
    year,
)

type WeekdayNumbering = Literal["monday0", "sunday0", "sunday1"]

MINUTE_MILLIS = 60_000
HOUR_MILLIS = 60 * MINUTE_MILLIS
DAY_MILLIS = 24 * HOUR_MILLIS
MAX_MILLIS = (2**63 - 1) // 1000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC timestamp, keeping fractional seconds. Return null if out of range."""
    timestamp = timestamp_add("MILLISECOND", millis, expr(_EPOCH))
    return when(millis.between(-MAX_MILLIS, MAX_MILLIS), timestamp)


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a UTC timestamp to epoch microseconds."""
    return ((timestamp - expr(_EPOCH)).cast("decimal(19,6)") * 1_000_000).cast("bigint")


def floor_millis(millis: Column, interval_millis: int) -> Column:
    """Round ``millis`` down to a multiple of ``interval_millis``."""
    return millis - pmod(millis, lit(interval_millis))


def utc_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return from_epoch_millis(millis).cast("date")


def week_start(millis: Column) -> Column:
    """Return the Monday of the UTC week containing the given epoch milliseconds."""
    return date_sub(next_day(utc_date(millis), "Mon"), 7)


def weekday_number(
    timestamp: Column, numbering: WeekdayNumbering = "monday0"
) -> Column:
    """Return the day of the week, numbered from Monday = 0, Sunday = 0 or Sunday = 1."""
    match numbering:
        case "monday0":
            return weekday(timestamp)
        case "sunday0":
            return dayofweek(timestamp) - 1
        case "sunday1":
            return dayofweek(timestamp)
    raise ValueError(f"unknown weekday numbering {numbering!r}")


def calendar_parts(
    timestamp: Column, numbering: WeekdayNumbering = "monday0"
) -> dict[str, Column]:
    """Extract the time dimension fields. ``week`` is the ISO week, but ``year`` is the calendar year."""
    return {
        "hour": hour(timestamp),
        "day": dayofmonth(timestamp),
        "week": weekofyear(timestamp),
        "month": month(timestamp),
        "year": year(timestamp),
        "weekday": weekday_number(timestamp, numbering),
    }
