"""The replay data model: record kinds, consumers and ledger keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

PROCESSOR_KEY = ["processor_name", "processor_version"]
CONSUMER_KEY = [*PROCESSOR_KEY, "data_type"]
LEDGER_KEY = [*CONSUMER_KEY, "interval_start"]
# A delivery log holds one data type, so the key for a pass over an interval omits data_type.
PASS_KEY = [*PROCESSOR_KEY, "interval_start"]
# Several jobs may serve one consumer, so in-flight work is keyed by job.
WORK_KEY = ["interval_start", "job_id"]
BOUNDS = ["interval_start", "interval_end"]


class Consumer(NamedTuple):
    """One processor version reading one data type, with its own sequence of ledger rows."""

    processor_name: str
    processor_version: str
    data_type: str


@dataclass(frozen=True)
class RecordKind:
    """The ordering and key columns of a record; all other columns are payload.

    Rows with equal ``ids`` are duplicates. ``fine_time`` columns break ties within a microsecond
    and take precedence over the ids. ``arrival`` is the optional ingestion time column; if it is
    set, an interval includes only the records stored by its ``deadline``.
    """

    data_type: str
    time: str
    ids: tuple[str, ...]
    fine_time: tuple[str, ...] = ()
    arrival: str | None = None

    @property
    def tie_breakers(self) -> tuple[str, ...]:
        return tuple(name for name in (*self.fine_time, *self.ids) if name != self.time)

    @property
    def order(self) -> tuple[str, ...]:
        return (self.time, *self.tie_breakers)

    @property
    def resumable(self) -> bool:
        """Whether replay can resume from a cursor. Only events can; session checkpoints are too coarse."""
        return self.data_type == "EVENTS"

    def renamed(self, column_map: Mapping[str, str]) -> RecordKind:
        return RecordKind(
            self.data_type,
            column_map[self.time],
            tuple(column_map[name] for name in self.ids),
            tuple(column_map[name] for name in self.fine_time),
            self.arrival and column_map[self.arrival],
        )


EVENTS = RecordKind("EVENTS", "start_ts", ("event_id",))
MESSAGES = RecordKind("MESSAGES", "ts", ("session_alias", "direction", "sequence"))
KINDS = {kind.data_type: kind for kind in (EVENTS, MESSAGES)}
