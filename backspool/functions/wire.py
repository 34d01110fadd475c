"""Decoders for the search feed's wire format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from backspool.functions.time import floor_div

# Valid wire timestamps range from the epoch to the last second of the year 9999.
MAX_SECONDS = 253_402_300_799
MAX_NANOS = 999_999_999


def wire_nanos(time_struct: Column) -> Column:
    """Return ``nanos`` from a ``(seconds, nanos)`` struct, defaulting to 0, which the wire format omits."""
    return F.coalesce(time_struct["nanos"], F.lit(0))


def wire_timestamp(time_struct: Column) -> Column:
    """Convert a ``(seconds, nanos)`` struct to a timestamp floored to microseconds, or null if out of range."""
    seconds = time_struct["seconds"]
    nanos = wire_nanos(time_struct)
    is_valid = seconds.between(0, MAX_SECONDS) & nanos.between(0, MAX_NANOS)
    return F.timestamp_micros(
        F.when(is_valid, seconds) * 1_000_000 + floor_div(nanos, 1000)
    )
