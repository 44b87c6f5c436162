"""Epoch and timestamp conversions that do not depend on the session time zone.

Vendor bars carry their time as epoch nanoseconds (flat files) or epoch
milliseconds (REST pages); the trading date is the UTC calendar date of that
instant. Integer floor division keeps the result independent of
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NANOS_PER_DAY = 86_400_000_000_000
MILLIS_PER_DAY = 86_400_000
MICROS_PER_DAY = 86_400_000_000


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _floor_days(col: Column, unit_per_day: int) -> Column:
    value = col.cast("long")
    unit = F.lit(unit_per_day).cast("long")
    # The numerator is an exact multiple of the unit, so rounding the quotient
    # recovers the whole number of days despite double division.
    days = F.round((value - F.pmod(value, unit)) / unit)
    return F.date_from_unix_date(days.cast("int"))


def epoch_ns_to_date(col: Column | str) -> Column:
    """UTC calendar date of an epoch-nanosecond instant."""
    return _floor_days(_as_col(col), NANOS_PER_DAY)


def epoch_ms_to_date(col: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return _floor_days(_as_col(col), MILLIS_PER_DAY)


def parse_utc_timestamp(col: Column | str) -> Column:
    """Parse ISO-8601 text such as ``2021-01-16T15:47:30Z``,
    ``2021-01-16T15:47:30.000Z`` or ``2021-01-16 15:47:30+00:00`` into a
    timestamp; NULL when the text is empty or does not parse."""
    text = F.trim(_as_col(col))
    return F.when(text == "", F.lit(None).cast("timestamp")).otherwise(text.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return _floor_days(F.unix_micros(_as_col(ts)), MICROS_PER_DAY)
