"""Replay job settings and their validation."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from backspool.functions.grid import IntervalGrid
from backspool.model import KINDS


class SettingsError(ValueError):
    """Raised when replay settings are invalid."""


@dataclass(frozen=True)
class ReplaySettings:
    """Time range, batching and scheduling settings for a replay, validated on construction.

    Attributes:
        job_name: The sender's name, attached to every batch.
        start: Inclusive lower bound of record time and origin of the interval grid.
        end: Exclusive upper bound; ``None`` makes the replay unbounded.
        data_type: ``EVENTS`` or ``MESSAGES``.
        length: Length of new intervals.
        batch_size: Records per call to the processor.
        lag: Minimum time after an interval's end before the interval is created.
        stale_after: Age at which a bounded replay reprocesses a completed interval.
        delay: Pause between the triggers of a live replay.
    """

    job_name: str
    start: datetime
    end: datetime | None = None
    data_type: str = "EVENTS"
    length: timedelta = timedelta(hours=1)
    batch_size: int = 300
    lag: timedelta = timedelta(hours=1)
    stale_after: timedelta = timedelta(hours=1)
    delay: timedelta = timedelta(seconds=10)

    def __post_init__(self) -> None:
        if self.job_name is None or self.start is None:
            raise SettingsError("job_name and start are required")
        if any(
            bound is not None and bound.utcoffset() is None
            for bound in (self.start, self.end)
        ):
            raise SettingsError("start and end must carry a time zone")
        if self.data_type not in KINDS:
            raise SettingsError(
                f"data_type must be one of {list(KINDS)}, not {self.data_type!r}"
            )
        if self.length <= timedelta(0):
            raise SettingsError(f"length must be positive, not {self.length}")
        if self.batch_size <= 0:
            raise SettingsError(f"batch_size must be positive, not {self.batch_size}")
        if self.bounded and self.end - self.start < self.length:
            raise SettingsError(
                f"the range {self.start} to {self.end} is reversed or shorter than {self.length}"
            )

    @property
    def bounded(self) -> bool:
        return self.end is not None

    @property
    def grid(self) -> IntervalGrid:
        return IntervalGrid(self.start, self.end, self.length)
