"""The processor interface and its input and response types."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import Any, ClassVar, NamedTuple

import pyarrow as pa


class Identity(NamedTuple):
    """A processor's name and version. Progress is tracked per identity."""

    name: str
    version: str

    def __str__(self) -> str:
        return f"{self.name} {self.version}"


class Batch(NamedTuple):
    """A non-empty, ordered batch of consecutive, complete records from one interval.

    ``batch_no`` starts at 0 for each attempt at the interval. ``redelivery`` indicates that the
    interval was in the ledger before this pass, so the processor may have seen its records already.
    """

    job_name: str
    interval_start: datetime
    batch_no: int
    redelivery: bool
    records: pa.Table
    id_columns: tuple[str, ...]

    def id_at(self, index: int) -> Any:
        """Return a record's id: a scalar for a single id column, or a dict for a composite key."""
        if len(self.id_columns) == 1:
            return self.records[self.id_columns[0]][index].as_py()
        return {name: self.records[name][index].as_py() for name in self.id_columns}


class Response(NamedTuple):
    """A processor's response to one batch.

    Attributes:
        ack: The id of the last safely processed record. An id from outside the batch
            is ignored.
        handshake_required: The processor has lost its position. The ack is discarded, the rest of
            the interval is not sent, and the processor's identity is requested again.
        report: Arbitrary metadata, stored as JSON with the response in the delivery log.
        findings: Any number of rows for the replay's findings table, if it has one: dicts, tuples or a table.
    """

    ack: Any = None
    handshake_required: bool = False
    report: Mapping[str, Any] | None = None
    findings: Sequence[Mapping[str, Any] | tuple] | pa.Table = ()


class StateError(RuntimeError):
    """Raised when a processor's state cannot be transferred to the next instance."""


class Processor(ABC):
    """Consumes replayed records. Each attempt at an interval unpickles and connects a new instance.

    That instance receives all the attempt's batches, one at a time and in order, so it may be
    stateful; different intervals run in parallel. Delivery is at least once, so processing must be
    idempotent per record id.

    A very large interval is processed by several tasks in sequence. The old instance is closed after
    :meth:`snapshot`; a new one is connected and receives the snapshot in :meth:`restore`. The default snapshot
    covers all attributes, so ``connect`` and ``close`` may reset them freely. If it cannot be pickled, the interval
    fails with a :class:`StateError`.

    Attributes:
        resources: Names of stateless attributes that ``connect`` recreates, such as a connection.
            They are excluded from the default snapshot. Locks need not be listed.
    """

    resources: ClassVar[tuple[str, ...]] = ()

    @abstractmethod
    def connect(self, job_name: str) -> Identity:
        """Return the name and version. Called before a run, on each new instance and after a handshake request."""

    @abstractmethod
    def process(self, batch: Batch) -> Response:
        """Process one batch. An exception stops the interval and fails the run, unless quarantine is enabled."""

    def close(self) -> None:
        """Release this instance's resources. The instance may be reused afterwards."""

    def snapshot(self) -> Any:
        """Return this instance's full state as a picklable value. Called between batches."""
        state = object.__getstate__(self)
        dict_state, slot_state = state if isinstance(state, tuple) else (state, {})
        return {
            name: value
            for name, value in {**(dict_state or {}), **slot_state}.items()
            if name not in self.resources
        }

    def restore(self, state: Any) -> None:
        """Restore state from another instance's :meth:`snapshot`. Called after ``connect``, before any batch."""
        for name in vars(self).keys() - {*state, *self.resources}:
            delattr(self, name)
        for name, value in state.items():
            object.__setattr__(self, name, value)


class FunctionProcessor(Processor):
    """Wraps a batch handler function as a processor with a fixed identity."""

    def __init__(
        self, name: str, version: str, handler: Callable[[Batch], Response]
    ) -> None:
        self.identity = Identity(name, version)
        self.answer = handler

    def connect(self, job_name: str) -> Identity:
        return self.identity

    def process(self, batch: Batch) -> Response:
        return self.answer(batch)
