"""Durations and calendar periods for timestamps without a time zone.

``timestamp_diff``, ``date_trunc`` and ``unix_micros`` first convert to the session time zone, which
shifts timestamps in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelhouse.functions.columns import ColumnOrName, as_column, explode_rows

GRAINS = ("day", "week", "month", "year")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return signed fractional seconds from ``start`` to ``end``; null if either is null."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return signed fractional hours from ``start`` to ``end``; null if either is null."""
    return seconds_between(start, end) / 3600


def day_of(time: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(time).cast("date")


def start_of_day(day: date) -> Column:
    """Return the day's start as a timestamp literal, which allows Parquet predicate pushdown."""
    return F.lit(day).cast("timestamp_ntz")


def start_of_month(time: ColumnOrName) -> Column:
    """Return the first day of the calendar month."""
    return period_start(time, "month")


def period_start(time: ColumnOrName, grain: str) -> Column:
    """Truncate ``time`` to the first date of its day, week, month or year. Weeks start Monday."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
    return day_of(time) if grain == "day" else F.trunc(day_of(time), grain)


def explode_periods(time: ColumnOrName, grains: Sequence[str] = GRAINS) -> Column:
    """Explode into ``(grain, period_start)`` rows, for rolling daily data up to several grains."""
    return explode_rows(
        {"grain": grain, "period_start": period_start(time, grain)} for grain in grains
    )


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar months from date ``start`` to date ``end``, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(time).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(time))


def time_bucket(time: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing ``time``. Indices grow with time."""
    return F.floor(
        seconds_between(start_of_day(date(1970, 1, 1)), time) / width.total_seconds()
    )
