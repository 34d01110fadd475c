"""Time arithmetic in integer microseconds, so that results are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)


def micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a datetime to microseconds since the epoch."""
    return (value - EPOCH if isinstance(value, datetime) else value) // MICROSECOND


def from_micros(value: int) -> datetime:
    return EPOCH + value * MICROSECOND


def instant(value: datetime | int) -> Column:
    """Build a timestamp literal from a timezone-aware datetime or microseconds since the epoch."""
    return F.expr(
        f"timestamp_micros({value if isinstance(value, int) else micros(value)})"
    )


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division by a positive divisor, rounding towards negative infinity."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def add_micros(time_col: Column | str, amount: Column | int) -> Column:
    return F.timestamp_micros(F.unix_micros(time_col) + amount)


def slot(time_col: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size ``width`` that contains ``time_col``."""
    return floor_div(F.unix_micros(time_col), micros(width))


def floor_to(time_col: Column | str, unit: timedelta) -> Column:
    return F.timestamp_micros(slot(time_col, unit) * micros(unit))


def within(time_col: str, start: datetime | int, end: datetime | int | None) -> Column:
    """Build a ``start <= time_col < end`` filter that supports Parquet predicate pushdown."""
    start_filter = F.col(time_col) >= instant(start)
    return (
        start_filter if end is None else start_filter & (F.col(time_col) < instant(end))
    )


def ntz_to_utc(time_col: Column) -> Column:
    """Interpret a ``TIMESTAMP_NTZ`` as UTC. A cast would use the session time zone instead."""
    since_epoch = time_col - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_seconds(since_epoch.cast("decimal(20, 6)"))
