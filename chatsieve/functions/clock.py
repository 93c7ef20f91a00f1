"""Arithmetic on ``TIMESTAMP_NTZ`` columns, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = date(1970, 1, 1)


def timestamp_ntz_lit(value: date | datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal. ``F.lit`` reads a ``datetime`` in the local time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_instant(ts: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to ``TIMESTAMP``, the type that watermarks require."""
    return F.timestamp_micros(micros_between(timestamp_ntz_lit(_EPOCH), ts))


def to_utc_ntz(instant: Column) -> Column:
    """Convert a ``TIMESTAMP`` to a UTC ``TIMESTAMP_NTZ``."""
    return timestamp_ntz_lit(_EPOCH) + F.lit(timedelta(microseconds=1)) * F.unix_micros(
        instant
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18, 6)") * 1_000_000).cast("bigint")


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from ``start`` to a later ``end``, truncated to an integer."""
    return F.call_function("div", micros_between(start, end), F.lit(1000))


def time_bucket(ts: Column, width: timedelta) -> Column:
    """Return the index of the time bucket containing ``ts``, with ``width`` in whole seconds."""
    seconds_since_year_one = (ts - timestamp_ntz_lit(date.min)).cast("bigint")
    return F.call_function(
        "div", seconds_since_year_one, F.lit(int(width.total_seconds()))
    )


def day_of(ts: Column) -> Column:
    """Return the calendar date of ``ts``."""
    return ts.cast("date")


def week_start(ts: Column) -> Column:
    """Return the Monday that starts the week containing ``ts``."""
    return F.trunc(day_of(ts), "week")
