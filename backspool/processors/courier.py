"""The task side of a delivery: call the processor batch by batch, and log its answers."""

from __future__ import annotations

import contextlib
import functools
import itertools
import json
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from backspool.processors.cutting import (
    PROCESSOR_STATE_COLUMN,
    SplitHeader,
    PendingBatch,
    rebatch_records,
    read_splits,
)
from backspool.processors.entries import LogEntry, entries_to_record_batch
from backspool.processors.journal import JournalWriter
from backspool.processors.protocol import Batch, Identity, Processor, Response
from backspool.processors.shared_folder import SharedFolder
from backspool.processors.state import load_state, save_state

_LOG_ROWS_PER_CHUNK = 256


class Route(NamedTuple):
    """Where one job's batches go."""

    job_name: str
    batch_size: int
    identity: Identity
    processor: Processor


class DispatchOptions(NamedTuple):
    """What a courier does besides calling and logging.

    Attributes:
        journal: Save each batch's progress in this folder, where it outlives the task and the run.
        log_is_journal: Also log a mark for each interval without records, which needs no call.
        isolate: Send a failed batch again in halves, and reject the records that fail alone.
        outages: The errors that say nothing about the records, and so stop an interval even then.
        keep_state: Take the processor's state after the last leg too.
    """

    journal: SharedFolder | None = None
    log_is_journal: bool = False
    isolate: bool = False
    outages: tuple[type[Exception], ...] = ()
    keep_state: bool = False


class BatchDispatcher:
    """A ``mapInArrow`` function from sorted legs to one log row per call.

    It holds one Arrow chunk and a batch or two at a time, never a whole leg. An error of the processor is
    logged rather than raised: a failed task would be run again and repeat every other leg in it.
    """

    def __init__(
        self,
        routes: Mapping[int, Route],
        columns: Sequence[str],
        ids: Sequence[str],
        order: Sequence[str],
        log_schema: pa.Schema,
        duties: DispatchOptions = DispatchOptions(),
    ) -> None:
        self.routes = {
            job_id: route._replace(processor=None) for job_id, route in routes.items()
        }
        self.originals = {
            job_id: cloudpickle.dumps(route.processor)
            for job_id, route in routes.items()
        }
        self.columns = list(columns)
        self.ids = tuple(ids)
        self.order = tuple(order)
        self.log_schema = log_schema
        self.duties = duties

    def __call__(self, chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log = self._deliver(chunks)
        while entries := list(itertools.islice(log, _LOG_ROWS_PER_CHUNK)):
            yield entries_to_record_batch(entries, self.log_schema)

    def _deliver(self, chunks: Iterable[pa.RecordBatch]) -> Iterator[LogEntry]:
        journal = self.duties.journal and JournalWriter(
            self.duties.journal, self.log_schema
        )
        for leg, pieces in read_splits(chunks, self.columns, self.ids):
            if leg.leg and leg.handover is None:
                # It was prepared before its predecessor turned out to be interrupted.
                continue
            portions = rebatch_records(
                pieces, self.routes[leg.job_id].batch_size, leg.n_earlier
            )
            for entries in self._send_leg(leg, portions):
                if journal:
                    journal.save(entries)
                yield from (
                    entry
                    for entry in entries
                    if entry["n_records"] or self.duties.log_is_journal
                )

    def _send_leg(
        self, leg: SplitHeader, portions: Iterator[PendingBatch]
    ) -> Iterator[list[LogEntry]]:
        """Serve one leg with one copy of the processor, and yield each batch's entries before the next is sent."""
        route = self.routes[leg.job_id]
        first = next(portions, None)
        if first is None:
            yield [
                self._place(leg, leg.interval_start, leg.n_earlier)
                | {"n_records": 0, "finished": True}
            ]
            return
        with contextlib.ExitStack() as opened:
            processor = opened.enter_context(
                contextlib.closing(cloudpickle.loads(self.originals[leg.job_id]))
            )
            refusal = _connect(processor, route, leg.handover)
            for (start, n_sent, records), following in itertools.pairwise(
                itertools.chain([first], portions, [None])
            ):
                batch = Batch(
                    route.job_name,
                    start,
                    n_sent // route.batch_size,
                    leg.redelivery,
                    records,
                    self.ids,
                )
                entries = []
                for part, outcome in (
                    [(batch, refusal)]
                    if refusal
                    else self._send_batch(processor, batch)
                ):
                    n_sent += part.records.num_rows
                    entries.append(
                        self._place(leg, start, n_sent)
                        | _describe_batch(part)
                        | outcome
                    )
                if following is None and not _is_interruption(entries[-1]):
                    entries[-1] |= self._conclude(leg, processor, opened, batch)
                yield entries
                if _is_interruption(entries[-1]):
                    return

    def _send_batch(
        self, processor: Processor, batch: Batch
    ) -> Iterator[tuple[Batch, LogEntry]]:
        """The calls that settle the batch's records, in order: one, unless failures are isolated."""
        pending = [batch]
        while pending:
            part = pending.pop()
            outcome, suspect = self._call(processor, part)
            if suspect and (half := part.records.num_rows // 2):
                pending += [
                    part._replace(records=some)
                    for some in (part.records[half:], part.records[:half])
                ]
                continue
            if suspect:
                outcome["rejected"] = {
                    "error": outcome.pop("error"),
                    "record": part.records.to_pylist()[0],
                }
            yield part, outcome
            if _is_interruption(outcome):
                return

    def _call(self, processor: Processor, batch: Batch) -> tuple[LogEntry, bool]:
        """The outcome of one call, and whether it is a failure to be laid on the records."""
        outcome = {"sent_at": _now_micros()}
        try:
            response = processor.process(batch)
            outcome["responded_at"] = _now_micros()
            outcome |= self._read_response(processor, batch, response)
        except Exception as error:
            suspect = "responded_at" not in outcome and not isinstance(
                error, self.duties.outages
            )
            return outcome | _failure(error), suspect and self.duties.isolate
        return outcome, False

    def _read_response(
        self, processor: Processor, batch: Batch, response: Response
    ) -> LogEntry:
        position = None if response.ack is None else _position_of(batch, response.ack)
        outcome = {"ack_id": response.ack}
        if response.report is not None:
            outcome["report"] = json.dumps(response.report)
        if response.findings:
            outcome["findings"] = _as_structs(
                response.findings, self.log_schema.field("findings").type.value_type
            )
        if response.handshake_required:
            outcome |= _build_handshake_entry(
                Identity(*processor.connect(batch.job_name))
            )
        elif position is not None:
            outcome["acked"] = self._order_key(batch, position)
        return outcome

    def _conclude(
        self,
        leg: SplitHeader,
        processor: Processor,
        opened: contextlib.ExitStack,
        last: Batch,
    ) -> LogEntry:
        """Take the processor's state if a successor needs it. Only a copy that has closed well ends its leg."""
        try:
            state = (
                save_state(processor)
                if leg.more_legs or self.duties.keep_state
                else None
            )
            opened.close()
        except Exception as error:
            return _failure(error)
        return {
            PROCESSOR_STATE_COLUMN: state,
            "finished": not leg.more_legs,
            "last_key": self._order_key(last, -1),
        }

    def _place(
        self, leg: SplitHeader, interval_start: datetime, n_sent: int
    ) -> LogEntry:
        name, version = self.routes[leg.job_id].identity
        return {
            "job_id": leg.job_id,
            "processor_name": name,
            "processor_version": version,
            "interval_start": interval_start,
            "session": leg.session,
            "running_count": n_sent,
            "n_counted": leg.n_before + n_sent,
            "handshake_required": False,
            "finished": False,
        }

    def _order_key(self, batch: Batch, position: int) -> dict[str, Any]:
        return {name: batch.records[name][position].as_py() for name in self.order}


def _connect(
    processor: Processor, route: Route, state: bytes | None
) -> LogEntry | None:
    """Make a fresh copy ready. If it cannot be, the outcome to log for the batch that is withheld from it."""
    try:
        if (found := Identity(*processor.connect(route.job_name))) != route.identity:
            return {"sent_at": _now_micros()} | _build_handshake_entry(found)
        if state is not None:
            load_state(processor, state)
    except Exception as error:
        return {"sent_at": _now_micros()} | _failure(error)
    return None


def _now_micros() -> int:
    return time.time_ns() // 1000


def _describe_batch(batch: Batch) -> LogEntry:
    ends = {"first_id": batch.id_at(0), "last_id": batch.id_at(-1)}
    return {"batch_no": batch.batch_no, "n_records": batch.records.num_rows, **ends}


def _build_handshake_entry(identity: Identity) -> LogEntry:
    return {
        "handshake_required": True,
        "new_name": identity.name,
        "new_version": identity.version,
    }


def _failure(error: Exception) -> LogEntry:
    return {"error": f"{type(error).__name__}: {error}"}


def _is_interruption(entry: LogEntry) -> bool:
    return entry.get("handshake_required", False) or "error" in entry


def _as_structs(
    findings: Sequence | pa.Table, row_type: pa.StructType
) -> pa.StructArray:
    if not isinstance(findings, pa.Table):
        return pa.scalar(findings, pa.list_(row_type)).values
    fields = list(row_type)
    columns = (findings.column(field.name).combine_chunks() for field in fields)
    typed = [
        column if column.type == field.type else column.cast(field.type)
        for column, field in zip(columns, fields)
    ]
    return pa.StructArray.from_arrays(typed, fields=fields)


def _position_of(batch: Batch, record_id: Any) -> int | None:
    if record_id == batch.id_at(-1):
        return batch.records.num_rows - 1
    pieces = (
        record_id if len(batch.id_columns) > 1 else {batch.id_columns[0]: record_id}
    )
    matches = (pc.equal(batch.records[name], pieces[name]) for name in batch.id_columns)
    position = pc.index(functools.reduce(pc.and_, matches), True).as_py()
    return None if position < 0 else position
