"""An unbounded replay that tails a stream of records."""

from __future__ import annotations

import functools
import threading
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backspool.functions.time import (
    MINUTE,
    add_micros,
    from_micros,
    instant,
    micros,
    slot,
)
from backspool.model import KINDS, RecordKind
from backspool.plans.replay import Replay, ReplayFailed, with_call_totals
from backspool.plans.session_order import SessionReplay
from backspool.processors import Identity, Processor
from backspool.settings import ReplaySettings, SettingsError
from backspool.sources.files import encode_folder_name
from backspool.streaming.holding import BufferTable
from backspool.streaming.runner import StreamJob
from backspool.streaming.slices import SLICE_RECORDS, StreamSource, Slicer, as_stream

# Buffered records are partitioned by event time, with one folder per slot of this duration.
_SLOT_DURATION = 10 * MINUTE


class Tail:
    """Delivers each interval of a stream once, at its deadline (the interval end plus the lag).

    The stream must arrive in ``stored_at`` order. Records are staged in a buffer table, and an interval
    includes those stored by its deadline, so the output does not depend on micro-batch boundaries or
    restarts. Time advances with ``stored_at`` while records arrive, and with ``clock`` once the stream is
    drained. A backlog is ingested in slices of ``slice_records`` rows, and the intervals that a slice
    completes are delivered before the next is read, which limits the buffer to about one slice.

    The tail resumes from the ledger in ``folder`` if there is one, or else seeds it from ``ledger``. Unfinished
    intervals resume with their original bounds, and new ones start at the latest interval end. No deadline
    is earlier than ``since``, the cutover time from a backfill to this tail.

    If ``session`` names a session key column, ordering and state are maintained per session instead of per
    interval, as in :class:`SessionReplay`. A record that misses its deadline is excluded from its session.

    Each processor identity has its own stream checkpoint, so a tail recreated after the processor
    has changed reads the stream from the beginning. Additional ``options`` are passed to
    :class:`Replay`.
    """

    def __init__(
        self,
        stream: StreamSource,
        settings: ReplaySettings,
        processor: Processor,
        folder: str,
        *,
        kind: RecordKind | None = None,
        session: str | None = None,
        ledger: DataFrame | None = None,
        since: datetime | None = None,
        clock: Callable[[], datetime] = lambda: datetime.now(UTC),
        slice_records: int = SLICE_RECORDS,
        **options: Any,
    ) -> None:
        if settings.bounded:
            raise SettingsError("a tail is open-ended; use Replay for a bounded range")
        spark = as_stream(stream).sparkSession
        kind = replace(kind or KINDS[settings.data_type], arrival="stored_at")
        self._since = since or settings.start + settings.lag
        self.deadline = F.greatest(
            add_micros("interval_end", micros(settings.lag)), instant(self._since)
        )
        replay_factory = (
            functools.partial(SessionReplay, session=session) if session else Replay
        )
        self.replay = replay_factory(
            spark,
            settings,
            processor,
            folder,
            kind=kind,
            deadline=self.deadline,
            **options,
        )
        if ledger is not None:
            self.replay.ledger.seed(ledger)
        self.identity = self.replay.connect().identity
        self.new_identity: Identity | None = None
        self._clock = clock
        self._failure: Exception | None = None
        self._owed_from, self._next_deadline = self._outlook()

        stream_folder = f"{folder}/streams/{encode_folder_name(*self.identity)}"
        self._held = BufferTable(
            spark, as_stream(stream).schema, f"{stream_folder}/held"
        )
        writer = Slicer(stream, "stored_at", stream_folder, slice_records).writer(
            self._take
        )
        self._job = StreamJob(spark, writer, stream_folder, self.replay.ledger.read)

    def catch_up(self) -> None:
        """Read all available input, deliver every interval that is due, and stop."""
        now, self._failure = self._clock(), None
        try:
            self._job.start().awaitTermination()
        except StreamingQueryException as query_error:
            # Spark preserves only the text of an exception raised in a micro-batch, so prefer the original.
            raise self._failure or query_error from None
        self._deliver(now)

    def follow(self, stop_event: threading.Event | None = None) -> None:
        """Poll the stream every ``delay`` until ``stop_event`` is set or the processor identity changes."""
        stop_event = stop_event or threading.Event()
        while not stop_event.is_set():
            self.catch_up()
            if self.new_identity is not None:
                return
            stop_event.wait(self.replay.settings.delay.total_seconds())

    def summary(self, **aggregates: str) -> DataFrame:
        """Return the ledger rows with totals over all their calls; see :func:`with_call_totals`."""
        intervals_df = self.replay.intervals_of(self.identity)
        return with_call_totals(
            intervals_df, self.replay.responses(self._held.schema), **aggregates
        )

    def spent_folders(self) -> list[str]:
        """List folders of delivered records buffered by an earlier process. They are unused and safe to delete."""
        return self._held.left_behind(_slot_index(self._owed_from))

    def _outlook(self) -> tuple[datetime, datetime]:
        """Return the earliest event time pending delivery and the next deadline, according to the ledger."""
        settings = self.replay.settings
        agg_exprs = "max(interval_end)", *(
            f"min(if(processed, NULL, interval_{bound}))" for bound in ("start", "end")
        )
        row = (
            self.replay.intervals_of(self.identity)
            .selectExpr(*(f"unix_micros({expr})" for expr in agg_exprs))
            .first()
        )
        latest_end, pending_start, pending_end = (
            None if ts is None else from_micros(ts) for ts in row
        )
        latest_end = latest_end or settings.start
        return pending_start or latest_end, max(
            (pending_end or latest_end + settings.length) + settings.lag, self._since
        )

    def _take(self, slice_df: DataFrame, end_offset: int) -> None:
        settings = self.replay.settings
        time_col = self.replay.kind.time
        # The next micro-batch may contain more records with stored_at equal to end_offset.
        as_of = min(from_micros(end_offset - 1), self._clock())
        # Overdue records are delivered together, so they share one buffer slot.
        overdue_slot = _slot_index(as_of - settings.lag - settings.length) - 1
        pending_df = slice_df.filter(F.col(time_col) >= instant(self._owed_from))
        if overdue_slot >= _slot_index(self._owed_from):
            is_overdue = F.col(time_col) < instant(
                (overdue_slot + 1) * micros(_SLOT_DURATION)
            )
            self._held.add_to(pending_df.filter(is_overdue), overdue_slot)
            pending_df = pending_df.filter(~is_overdue)
        self._held.add(pending_df, slot(time_col, _SLOT_DURATION))
        try:
            self._deliver(as_of)
        except ReplayFailed as failure:
            self._failure = failure
            raise

    def _deliver(self, as_of: datetime) -> None:
        if as_of < self._next_deadline or self.new_identity is not None:
            return
        route = self.replay.connect()
        if route.identity != self.identity:
            # The buffer no longer has the history needed to backfill a new identity.
            self.new_identity = route.identity
            return
        buffered_df = self._held.read(_slot_index(self._owed_from))
        self.new_identity = self.replay.run(
            buffered_df, as_of, route=route
        ).new_identity
        self._owed_from, self._next_deadline = self._outlook()
        self._held.release(_slot_index(self._owed_from))


def _slot_index(ts: datetime) -> int:
    return micros(ts) // micros(_SLOT_DURATION)
