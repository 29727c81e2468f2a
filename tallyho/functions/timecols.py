"""Time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def epoch_millis(ts: Column | str) -> Column:
    """Milliseconds from 1970-01-01 00:00:00 UTC to the instant."""
    return F.unix_millis(_c(ts))


def _truncating_div(value: Column, unit: int) -> Column:
    # The remainder takes the sign of the dividend, so this truncates toward zero (unlike floor).
    return ((value - value % unit) / unit).cast("bigint")


def whole_minutes_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole minutes, truncated toward zero: 59 s gives 0 and -90 s gives -1."""
    return _truncating_div(F.unix_micros(_c(end)) - F.unix_micros(_c(start)), 60_000_000)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole seconds, truncated toward zero."""
    return _truncating_div(F.unix_micros(_c(end)) - F.unix_micros(_c(start)), 1_000_000)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The instant truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_c(ts)) / 3600) * 3600)
