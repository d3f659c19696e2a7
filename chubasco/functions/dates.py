"""Calendar arithmetic on dates and wall-clock times. Nothing here depends on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    dayofweek,
    expr,
    hour,
    make_dt_interval,
    month,
    quarter,
    to_date,
    trunc,
    year,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

# Weekdays run from Sunday 1 to Saturday 7.
WEEKDAYS = range(1, 8)
WEEKEND = (1, 7)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def calendar_parts(day: Column | str) -> dict[str, Column]:
    """Year, month, day of the month, weekday and quarter, under the names of the date dimension."""
    return {
        "anio": year(day),
        "mes": month(day),
        "dia": dayofmonth(day),
        "dia_semana": dayofweek(day),
        "trimestre": quarter(day),
    }


def week_start(time: Column | str) -> Column:
    """The Monday on or before a date or time."""
    return trunc(to_date(time), "week")


def hour_start(time: Column | str) -> Column:
    """The time cut to its clock hour. `date_trunc` would pass through the session's zone."""
    return to_date(time).cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def seconds(count: int) -> Column:
    """An interval of `count` seconds."""
    return expr(f"INTERVAL {count} SECONDS")


def seconds_between(earlier: Column, later: Column) -> Column:
    """Whole seconds from one wall-clock time to another."""
    return (later - earlier).cast("bigint")


def epoch_seconds(time: Column) -> Column:
    """Whole seconds since the start of 1970 on the same clock."""
    return seconds_between(expr(_EPOCH), time)


def from_epoch_seconds(count: Column) -> Column:
    """The inverse of `epoch_seconds`."""
    return expr(_EPOCH) + count.cast("interval second")
