"""Strict parsers for the timestamps, durations and time units in job settings.

Each returns null for invalid input, so that one misconfigured job cannot fail the others.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from backspool.functions.time import floor_div

_INSTANT_PATTERN = r"\A\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z\z"
_DURATION_PATTERN = (
    r"(?i)\AP(?=.)(?:(\d+)D)?(?:T(?=\d)(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?\z"
)
_SECONDS_PER_COMPONENT = (86_400, 3_600, 60, 1)

# Time units supported in settings, mapped to their length in nanoseconds.
NANOS_PER_UNIT = {
    "NANOS": 1,
    "MICROS": 1_000,
    "MILLIS": 1_000_000,
    "SECONDS": 1_000_000_000,
    "MINUTES": 60_000_000_000,
    "HOURS": 3_600_000_000_000,
    "HALF_DAYS": 43_200_000_000_000,
    "DAYS": 86_400_000_000_000,
}


def parse_instant(text: Column) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss[.fraction]Z``, floored to microseconds. The date must be valid."""
    return F.when(text.rlike(_INSTANT_PATTERN), text).try_cast("timestamp")


def parse_duration_seconds(text: Column) -> Column:
    """Parse ``PnDTnHnMnS`` into seconds. Case-insensitive; components must be unsigned integers."""
    total = F.lit(0)
    for group, unit_seconds in enumerate(_SECONDS_PER_COMPONENT, start=1):
        amount = F.concat(
            F.lit("0"), F.regexp_extract(text, _DURATION_PATTERN, group)
        ).try_cast("bigint")
        total = F.try_add(total, F.try_multiply(amount, F.lit(unit_seconds)))
    return F.when(text.rlike(_DURATION_PATTERN), total)


def amount_in_millis(amount: Column, unit: Column) -> Column:
    """Convert ``amount`` from ``unit`` to milliseconds, rounding down."""
    nanos_by_unit = F.create_map(
        *(F.lit(value) for entry in NANOS_PER_UNIT.items() for value in entry)
    )
    return floor_div(
        amount.cast("decimal(10, 0)") * F.try_element_at(nanos_by_unit, unit), 1_000_000
    )
