"""Calendar helpers for hours, days and Monday-based weeks in the business time zone.

Spark's date functions use the session time zone. These take the zone as an argument, so reports
give the same results on any cluster.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_micros,
    weekday,
    when,
)

from hearthlog.functions.exact import DAY, HOUR, WEEK, as_column, floor_div, trunc_div

# 1970-01-01 was a Thursday, three days into week number 0.
_EPOCH_WEEKDAY = 3

# Inclusive ranges of start hours for day and evening shifts.
DAY_SHIFT_HOURS = (6, 17)
EVENING_SHIFT_HOURS = (18, 21)


def _wall_clock_micros(timestamp: Column | str, zone: str) -> Column:
    return unix_micros(
        timestamp if zone == "UTC" else from_utc_timestamp(timestamp, zone)
    )


def local_date(timestamp: Column | str, zone: str) -> Column:
    """Return the local date of a timestamp."""
    return date_from_unix_date(
        floor_div(_wall_clock_micros(timestamp, zone), DAY).cast("int")
    )


def local_hour(timestamp: Column | str, zone: str) -> Column:
    """Return the local hour of a timestamp, from 0 to 23."""
    return trunc_div(pmod(_wall_clock_micros(timestamp, zone), lit(DAY)), HOUR)


def local_month(timestamp: Column | str, zone: str) -> Column:
    """Return the first day of a timestamp's local month."""
    return trunc(local_date(timestamp, zone), "month")


def midnight(day: Column | date, zone: str) -> Column:
    """Return the timestamp of local midnight at the start of a date."""
    wall_clock = timestamp_micros(unix_date(lit(day)) * DAY)
    return wall_clock if zone == "UTC" else to_utc_timestamp(wall_clock, zone)


def week_number(timestamp: Column | str, zone: str) -> Column:
    """Return the week number of a timestamp, counted from the Unix epoch."""
    return floor_div(_wall_clock_micros(timestamp, zone) + _EPOCH_WEEKDAY * DAY, WEEK)


def monday_of(week_no: Column | str) -> Column:
    """Return the start date (Monday) of the given week."""
    return date_from_unix_date((as_column(week_no) * 7 - _EPOCH_WEEKDAY).cast("int"))


def week_start(week_no: Column | str, zone: str) -> Column:
    """Return the start timestamp of the given week."""
    return midnight(monday_of(week_no), zone)


def is_weekend(timestamp: Column | str, zone: str) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday."""
    return weekday(local_date(timestamp, zone)) >= 5


def shift_bucket(timestamp: Column | str, zone: str) -> Column:
    """Classify a shift as ``day``, ``evening`` or ``night`` by its start timestamp."""
    hour = local_hour(timestamp, zone)
    return (
        when(hour.between(*DAY_SHIFT_HOURS), "day")
        .when(hour.between(*EVENING_SHIFT_HOURS), "evening")
        .otherwise("night")
    )
