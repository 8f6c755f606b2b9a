"""UTC date and time period helpers, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    replace,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# ISO 8601 local timestamp and its optional UTC offset.
LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:[.,]\d+)?"
OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

DayMatch = Literal["day", "exact"]


def utc_datetime(year: int, month: int, day: int, *time_of_day: int) -> datetime:
    return datetime(year, month, day, *time_of_day, tzinfo=timezone.utc)


def utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time(), timezone.utc)


def date_range(first_day: date, last_day: date) -> list[date]:
    """Return all dates from ``first_day`` to ``last_day``, inclusive."""
    return [
        first_day + offset * DAY for offset in range((last_day - first_day).days + 1)
    ]


def floor_div(number: Column, divisor: int) -> Column:
    """Perform exact integer floor division; ``/`` would cast to double."""
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))


def shift_timestamp(moment: Column | str, delta: timedelta) -> Column:
    return timestamp_micros(unix_micros(moment) + delta // MICROSECOND)


def period_index(moment: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and ``moment``."""
    return floor_div(unix_micros(moment), period // MICROSECOND)


def period_start(moment: Column | str, period: timedelta) -> Column:
    """Round ``moment`` down to a period boundary. Periods are aligned to UTC midnight."""
    micros = unix_micros(moment)
    return timestamp_micros(micros - pmod(micros, lit(period // MICROSECOND)))


def period_end(moment: Column | str, period: timedelta) -> Column:
    """Round ``moment`` up to the first period boundary at or after it."""
    return period_start(shift_timestamp(moment, period - MICROSECOND), period)


def utc_day(moment: Column | str) -> Column:
    return date_from_unix_date(period_index(moment, DAY).cast("int"))


def day_start(day: Column | str) -> Column:
    return timestamp_micros(unix_date(day).cast("long") * (DAY // MICROSECOND))


def run_day_of(moment: Column | str) -> Column:
    """Return the run date covering ``moment``. Each daily window ends at 00:00 UTC on its run date, inclusive."""
    return utc_day(shift_timestamp(moment, DAY - MICROSECOND))


def within_days(
    moment: Column, first_day: date, last_day: date, match: DayMatch = "day"
) -> Column:
    """Check whether ``moment`` is in the inclusive date range, in a form that supports predicate pushdown.

    ``match="exact"`` matches only midnight timestamps, as SQL does when comparing a timestamp with a date.
    """
    in_range = (moment >= lit(utc_midnight(first_day))) & (
        moment < lit(utc_midnight(last_day + DAY))
    )
    return (
        in_range & (moment == period_start(moment, DAY))
        if match == "exact"
        else in_range
    )


def on_day(moment: Column, day: date, match: DayMatch = "day") -> Column:
    return within_days(moment, day, day, match)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / (SECOND // MICROSECOND)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Malformed or invalid values become null."""
    with_offset = when(
        text.rlike(rf"\A{LOCAL_TIME_PATTERN}\z"), concat(text, lit("Z"))
    ).when(text.rlike(rf"\A{LOCAL_TIME_PATTERN}{OFFSET_PATTERN}\z"), text)
    return replace(with_offset, lit(","), lit(".")).try_cast("timestamp")
