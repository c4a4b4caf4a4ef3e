"""Arithmetic on ``TIMESTAMP_NTZ`` values. Results are independent of the session time zone."""

import math
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Windows cover one time bucket of a series at a time: 2,160 hourly or 129,600 per-minute rows.
BUCKET_DURATION = timedelta(days=90)

_EPOCH = date(1970, 1, 1)
_TICK = timedelta(microseconds=1)


def timestamp_literal(value: date) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. A date without a time is interpreted as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal from a duration."""
    return F.expr(f"INTERVAL {duration_to_ticks(duration)} MICROSECONDS")


def ticks(ts: Column) -> Column:
    """Convert a timestamp to wall-clock microseconds since 1970-01-01."""
    return F.call_function(
        "div", ts - timestamp_literal(_EPOCH), interval_literal(_TICK)
    )


def duration_to_ticks(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of :func:`ticks`."""
    return duration // _TICK


def time_bucket_index(tick: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing ``tick``.

    The result is non-nullable, so using it as a join key adds no null filter that would prevent
    the two sides from reusing a shuffle.
    """
    return F.coalesce(F.floor(tick / duration_to_ticks(duration)), F.lit(0))


def at_hour(day: Column, hour: Column) -> Column:
    """Return the timestamp ``hour`` hours after midnight on ``day``."""
    return day.cast("timestamp_ntz") + hour * interval_literal(HOUR)


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return at_hour(ts.cast("date"), F.hour(ts))


def month_start(ts: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(ts.cast("date"), "month")


def in_hours(ts: Column, start_hour: int, end_hour: int) -> Column:
    """Check whether the timestamp's hour of day is in the given range, inclusive."""
    return F.hour(ts).between(start_hour, end_hour)


def in_dates(ts: Column, start_date: date, end_date: date) -> Column:
    """Check whether the timestamp's date is in the given range, inclusive."""
    return (ts >= timestamp_literal(start_date)) & (
        ts < timestamp_literal(end_date + DAY)
    )


def cyclic_encode(value: Column, period: float) -> tuple[Column, Column]:
    """Encode a cyclical feature as sine and cosine, so it is continuous across cycle boundaries."""
    angle = 2 * math.pi * value / period
    return F.sin(angle), F.cos(angle)
