"""Time helpers: lookback cutoffs and fixed-width buckets, all in UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc

_MICROS_PER_MINUTE = 60_000_000


def as_utc(moment: dt.datetime | str) -> dt.datetime:
    """An aware UTC datetime from a datetime (naive means UTC) or ISO text."""
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        return moment.replace(tzinfo=UTC)
    return moment.astimezone(UTC)


def lookback_cutoff(as_of: dt.datetime | str, hours: float) -> dt.datetime:
    """Start of the lookback: ``as_of - hours``, included in the range."""
    return as_utc(as_of) - dt.timedelta(hours=hours)


def bucket_start(ts: Column, minutes: int) -> Column:
    """Start of the clock-aligned bucket of ``minutes`` holding ``ts``.

    Buckets are ``[start, start + minutes)`` with ``start`` a multiple of the
    width since 1970-01-01 00:00 UTC.
    """
    width = minutes * _MICROS_PER_MINUTE
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def hours_interval(hours: Column) -> Column:
    """A day-time interval of ``hours`` hours."""
    return F.make_dt_interval(hours=hours)
