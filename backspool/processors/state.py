"""Serialize processor state for transfer from one instance to the next."""

from __future__ import annotations

import io
import pickle
import threading
from typing import Any

from pyspark import cloudpickle

from backspool.processors.protocol import Processor, StateError

# Pickle persistent ID for references to the processor itself. Its resources use their attribute names.
_SELF_PERSISTENT_ID = "."


def save_state(processor: Processor) -> bytes:
    """Serialize the snapshot of a connected processor.

    Raises:
        StateError: Part of the state cannot be serialized. Omitting it would silently change the results.
    """
    buffer = io.BytesIO()
    try:
        _StatePickler(buffer, processor).dump(processor.snapshot())
    except (TypeError, pickle.PicklingError) as error:
        raise StateError(
            f"the state of {type(processor).__name__} cannot be carried ({error}); name what connect opens "
            "in its resources, or give it a snapshot and a restore of its own"
        ) from error
    return buffer.getvalue()


def load_state(processor: Processor, serialized_state: bytes) -> None:
    """Restore a connected processor from another instance's :func:`save_state` output."""
    processor.restore(_StateUnpickler(io.BytesIO(serialized_state), processor).load())


class _StatePickler(cloudpickle.Pickler):
    def __init__(self, buffer: io.BytesIO, processor: Processor) -> None:
        super().__init__(buffer)
        references = {
            name: getattr(processor, name, None) for name in processor.resources
        } | {_SELF_PERSISTENT_ID: processor}
        # Values such as None or small integers can be shared by unrelated state, so don't match them by identity.
        primitive_types = (type(None), int, str, bytes, tuple)
        self._names = {
            id(value): name
            for name, value in references.items()
            if not isinstance(value, primitive_types)
        }

    def persistent_id(self, value: Any) -> str | None:
        return self._names.get(id(value))

    def reducer_override(self, value: Any) -> Any:
        # Snapshots are taken between calls, so it is safe to replace each lock with a new one.
        for lock_factory in (threading.Lock, threading.RLock):
            if type(value) is type(lock_factory()):
                return lock_factory, ()
        return super().reducer_override(value)


class _StateUnpickler(pickle.Unpickler):
    def __init__(self, buffer: io.BytesIO, processor: Processor) -> None:
        super().__init__(buffer)
        self._processor = processor

    def persistent_load(self, name: str) -> Any:
        return (
            self._processor
            if name == _SELF_PERSISTENT_ID
            else getattr(self._processor, name)
        )
