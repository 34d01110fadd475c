"""Column expressions for a regular grid of half-open time intervals."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from backspool.functions.time import floor_div, instant, micros, within


@dataclass(frozen=True)
class IntervalGrid:
    """Consecutive intervals of ``length`` from ``start``. If ``end`` is set, the last is truncated to it."""

    start: datetime
    end: datetime | None
    length: timedelta

    def __post_init__(self) -> None:
        if self.length <= timedelta(0):
            raise ValueError(f"length must be positive, not {self.length}")
        if self.end is not None and self.end <= self.start:
            raise ValueError(f"the range {self.start} to {self.end} is empty")

    @property
    def n_intervals(self) -> int:
        if self.end is None:
            raise ValueError("an open-ended grid has no last interval")
        return -((self.start - self.end) // self.length)

    def covers(self, time_col: str) -> Column:
        return within(time_col, self.start, self.end)

    def number_of(self, time_col: Column | str) -> Column:
        """Return the zero-based interval index of ``time_col``. A boundary belongs to the later interval."""
        return floor_div(
            F.unix_micros(time_col) - micros(self.start), micros(self.length)
        )

    def start_of(self, index: Column) -> Column:
        return F.timestamp_micros(index * micros(self.length) + micros(self.start))

    def end_of(self, index: Column) -> Column:
        next_start = self.start_of(index + 1)
        return (
            next_start if self.end is None else F.least(next_start, instant(self.end))
        )

    def bounds_of(self, index: Column) -> dict[str, Column]:
        return {
            "interval_start": self.start_of(index),
            "interval_end": self.end_of(index),
        }
