"""UTC time arithmetic as native column expressions.

Spark's ``to_date`` and ``date_trunc`` follow the session time zone. The
snapshot tables define days and hours in UTC, so these helpers work on the
epoch microseconds of a timestamp instead: the results are the same whatever
zone the session uses, and they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def as_instant(value: dt.datetime | dt.date | str) -> dt.datetime:
    """A timezone-aware UTC datetime; naive values and dates are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            return value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc)
    return dt.datetime.combine(value, dt.time(0), tzinfo=dt.timezone.utc)


def utc_midnight(day: dt.date | str) -> Column:
    """Literal timestamp of ``day`` 00:00 UTC."""
    return F.lit(as_instant(as_date(day)))


def instant(value: dt.datetime | dt.date | str) -> Column:
    """Literal timestamp for a point in time given in UTC."""
    return F.lit(as_instant(value))


def truncate(ts: Column | str, unit_micros: int) -> Column:
    """Cut a timestamp down to a whole multiple of ``unit_micros`` in UTC."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_micros)))


def utc_second(ts: Column | str) -> Column:
    return truncate(ts, MICROS_PER_SECOND)


def utc_minute(ts: Column | str) -> Column:
    return truncate(ts, MICROS_PER_MINUTE)


def utc_hour(ts: Column | str) -> Column:
    return truncate(ts, MICROS_PER_HOUR)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, as ``DateType``."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def hour_minute_label(ts: Column | str) -> Column:
    """Zero-padded ``HH:mm`` of a timestamp in UTC."""
    micros = F.unix_micros(_col(ts))
    hours = F.pmod(F.floor(micros / F.lit(MICROS_PER_HOUR)), F.lit(24))
    minutes = F.pmod(F.floor(micros / F.lit(MICROS_PER_MINUTE)), F.lit(60))
    return F.format_string("%02d:%02d", hours.cast("int"), minutes.cast("int"))


def minus_hours(ts: Column | str, hours: float) -> Column:
    return F.timestamp_micros(F.unix_micros(_col(ts)) - F.lit(int(hours * MICROS_PER_HOUR)))
