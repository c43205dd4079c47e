"""Calendar and duration expressions.

Trip times are zoneless wall-clock values (``timestamp_ntz``), so nothing here
depends on the session time zone for them.  Instants (``timestamp``) such as a
broker time are read in UTC through epoch arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000

# A trip time as archives write it: date, space, time, optional fraction.
TRIP_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def duration_min(start: str | Column = "started_at", end: str | Column = "ended_at") -> Column:
    """Exact duration in minutes: microseconds between the times / 60,000,000.

    Negative and zero durations are kept; NULL when either time is NULL.
    """
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(float(MICROS_PER_MINUTE))


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end, the fraction dropped toward zero."""
    return F.timestamp_diff("SECOND", start, end)


def _epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 of a zoneless time (its fraction cut off)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", epoch, ts)


def wall_clock_micros(ts: str | Column, zone: str = "UTC") -> Column:
    """Microseconds since 1970-01-01 UTC of a zoneless time that a clock in ``zone`` showed."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(ts)))


def whole_second_minutes(start: str | Column, end: str | Column) -> Column:
    """Minutes between the whole epoch seconds of both times (each cut to its second)."""
    return (_epoch_seconds(end) - _epoch_seconds(start)) / F.lit(60.0)


def weekday_name(ts: str | Column) -> Column:
    """Full English day name (Monday ... Sunday)."""
    return F.date_format(ts, "EEEE")


def month_start(ts: str | Column) -> Column:
    """The first day of the month at 00:00, as a zoneless timestamp."""
    return F.trunc(F.to_date(ts), "month").cast("timestamp_ntz")


def utc_hour(instant: str | Column) -> Column:
    """Hour 0-23 of an instant in UTC, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_seconds(_col(instant)) / F.lit(3600)), F.lit(24)).cast("int")


def minute_of(instant: str | Column) -> Column:
    """An instant truncated to its minute."""
    return F.date_trunc("minute", instant)


def epoch_seconds_to_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def parse_event_time(text: str | Column) -> Column:
    """The instant of zoneless ISO-8601 UTC text with date and time; anything else becomes NULL."""
    c = _col(text)
    known = F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"), c.try_cast("timestamp_ntz"))
    return F.timestamp_micros(wall_clock_micros(known))


def parse_trip_time(text: str | Column) -> Column:
    """Parses ``YYYY-MM-DD HH:MM:SS[.fraction]``; anything else becomes NULL."""
    c = _col(text)
    return F.when(c.rlike(TRIP_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
