"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Format of times inside feed bodies and of the ``since`` parameter.
FEED_TIME_FORMAT = "yyyyMMdd'T'HHmmss"
#: Format of the stamp in archive object names.
BATCH_STAMP_FORMAT = "yyyy-MM-dd-HHmmss"

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def feed_stamp(instant: dt.datetime) -> str:
    """An instant as the feed's ``since`` parameter, in UTC (a naive one is taken as UTC)."""
    utc = instant if instant.tzinfo is None else instant.astimezone(dt.timezone.utc)
    return utc.strftime("%Y%m%dT%H%M%S")


def parse_feed_time(c: Column) -> Column:
    """Parse a ``yyyyMMdd'T'HHmmss`` string as a UTC instant (NULL if malformed)."""
    return F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(FEED_TIME_FORMAT + "X"))


def parse_batch_stamp(c: Column) -> Column:
    """Parse a ``yyyy-MM-dd-HHmmss`` archive stamp as a UTC instant."""
    return F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(BATCH_STAMP_FORMAT + "X"))


def utc_day(c: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / (_MICROS_PER_SECOND * _SECONDS_PER_DAY)).cast("int"))


def day_start(day: Column) -> Column:
    """Instant of UTC midnight starting a date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * _SECONDS_PER_DAY)


def floor_to(c: Column, seconds: int) -> Column:
    """Start of the UTC-aligned window of ``seconds`` holding an instant."""
    step = seconds * _MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(c) / step) * step)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(_MICROS_PER_SECOND))


def hours_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in hours."""
    return seconds_between(later, earlier) / F.lit(3600.0)
