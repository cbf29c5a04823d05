"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and casts to ``timestamp`` all convert through the session time
zone, which shifts times that fall in a daylight-saving gap. Interval arithmetic avoids this.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def moment(value: date) -> Column:
    """Convert a date (at midnight) or a naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of whole microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.expr(_MICROSECOND))


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return micros_between(F.expr(_EPOCH), timestamp)


def to_instant(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to the ``timestamp`` type that watermarks require."""
    return F.timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC; the inverse of :func:`to_instant`."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * F.unix_micros(instant)


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.expr("INTERVAL 1 HOUR") * F.hour(timestamp)


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday on or before a timestamp or date."""
    day = timestamp.cast("date")
    return F.date_sub(day, F.weekday(day))
