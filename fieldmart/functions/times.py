"""Arithmetic on ``timestamp_ntz`` columns. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit, make_dt_interval, trunc, window

from fieldmart.functions.exact import ColumnOrName, as_column

MICROS_PER_HOUR = 3_600_000_000


def calendar_day(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def month_start(date: ColumnOrName) -> Column:
    return trunc(date, "month")


def hours_interval(hours: int | Column) -> Column:
    return make_dt_interval(hours=lit(hours))


def time_bucket_start(timestamp: ColumnOrName, hours: int) -> Column:
    """Return the start of the ``hours``-hour tumbling window containing the timestamp."""
    return window(timestamp, f"{hours} hours")["start"]


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return wall-clock microseconds since 1970-01-01."""
    return ((as_column(timestamp) - _epoch()).cast("decimal(18,6)") * 1_000_000).cast(
        "long"
    )


def from_epoch_micros(micros: int) -> Column:
    """Convert ``micros`` to a constant timestamp. Inverse of :func:`epoch_micros`."""
    return _epoch() + lit(timedelta(microseconds=micros))


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from ``start`` to ``end``, without rounding."""
    return (epoch_micros(end) - epoch_micros(start)) / MICROS_PER_HOUR
