"""Time-bucket expressions that do not depend on the session time zone.

Every bucket is computed from microseconds since the epoch, so an hour, day or
six-hour bucket is the same on a cluster configured for any zone and matches the
UTC calendar the monitor reports in.  Floors are true floors (a time before
1970 goes to the bucket that starts before it, not towards zero).
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 UTC."""
    return F.unix_micros(_col(ts))


def floor_to(ts: Column | str, width_micros: int, offset_micros: int = 0) -> Column:
    """Start of the bucket of width ``width_micros`` that holds ``ts`` (buckets aligned to the epoch)."""
    m = micros(ts) - F.lit(offset_micros)
    start = m - F.pmod(m, F.lit(width_micros)) + F.lit(offset_micros)
    return F.timestamp_micros(start)


def hour_start(ts: Column | str) -> Column:
    return floor_to(ts, MICROS_PER_HOUR)


def unix_day(ts: Column | str) -> Column:
    """Whole days since 1970-01-01 UTC (floor)."""
    return F.floor(micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(unix_day(ts))


def utc_hour_of_day(ts: Column | str) -> Column:
    return F.pmod(F.floor(micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def iso_weekday(ts: Column | str) -> Column:
    """ISO day of week in UTC: 1 = Monday .. 7 = Sunday (1970-01-01 was a Thursday)."""
    return (F.pmod(unix_day(ts) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def week_start(ts: Column | str) -> Column:
    """Date of the Monday on or before the UTC date of ``ts``."""
    d = unix_day(ts)
    return F.date_from_unix_date(d - F.pmod(d + F.lit(3), F.lit(7)))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference in seconds (double, microsecond precision)."""
    return (micros(later) - micros(earlier)).cast("double") / F.lit(float(MICROS_PER_SECOND))


def plus_seconds(ts: Column | str, seconds: Column | float | int) -> Column:
    if isinstance(seconds, Column):
        delta = (seconds.cast("double") * F.lit(float(MICROS_PER_SECOND))).cast("long")
    else:
        delta = F.lit(int(round(seconds * MICROS_PER_SECOND)))
    return F.timestamp_micros(micros(ts) + delta)


def plus_minutes(ts: Column | str, minutes: Column | int) -> Column:
    m = minutes if isinstance(minutes, Column) else F.lit(minutes)
    return F.timestamp_micros(micros(ts) + m.cast("long") * F.lit(MICROS_PER_MINUTE))


def utc_micros(text: str) -> int:
    """Microseconds since the epoch of a UTC wall-clock text such as ``'2026-03-30 00:00:00'``."""
    t = datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)
    delta = t - datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def utc_timestamp(text: str) -> Column:
    """A literal UTC instant, independent of the session time zone."""
    return F.timestamp_micros(F.lit(utc_micros(text)))


#: The last microsecond of the year 9999, the end of Spark's timestamps.
LAST_MICROS = 253_402_300_799_999_999


def timestamp_or_null(micros_: Column) -> Column:
    """The instant of a number of microseconds; null beyond the range of timestamps."""
    return F.when(F.abs(micros_) <= LAST_MICROS, F.timestamp_micros(micros_.try_cast("long")))
