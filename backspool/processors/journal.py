"""Executor-side journaling for a pass: checkpoint each batch's results before the next batch is sent."""

from __future__ import annotations

import uuid
from collections.abc import Hashable, Iterable

import pyarrow as pa

from backspool.processors.entries import entries_to_record_batch
from backspool.processors.shared_folder import SharedFolder

# The delivery log columns needed to recover after a restart. The last two are present only when enabled.
JOURNAL_COLUMNS = [
    "job_id",
    "processor_name",
    "processor_version",
    "interval_start",
    "batch_no",
    "n_counted",
    "acked",
    "finished",
    "findings",
    "rejected",
]

# The current file is rewritten for every batch, so roll over to a new one at either limit.
_PAGE_ENTRIES = 64
_PAGE_BYTES = 1 << 16


class JournalWriter:
    """Writes a task attempt's entries to its own files, so that a retry never moves an ack backwards.

    An entry holds a call's ack, findings and interval completion flag. They are committed in one
    atomic rename, so a crash cannot persist one without the others.
    """

    def __init__(self, folder: SharedFolder, log_schema: pa.Schema) -> None:
        self._folder = folder
        self._schema = pa.schema(
            field for field in log_schema if field.name in JOURNAL_COLUMNS
        )
        self._turn_page()

    def save(self, entries: Iterable[dict]) -> None:
        """Persist the entries synchronously, skipping those with no progress or results."""
        updates = {key: entry for entry in entries if (key := _compaction_key(entry))}
        if updates:
            self._page.update(updates)
            table = pa.Table.from_batches(
                [entries_to_record_batch(list(self._page.values()), self._schema)]
            )
            self._folder.put(self._name, table)
            if (
                table.num_rows >= _PAGE_ENTRIES
                or table.get_total_buffer_size() >= _PAGE_BYTES
            ):
                self._turn_page()

    def _turn_page(self) -> None:
        self._name, self._page = uuid.uuid4().hex, {}


def _compaction_key(entry: dict) -> Hashable | None:
    """Return the entry's upsert key, or None to skip it. Ack-only entries share a key per interval and session."""
    interval_key = entry["job_id"], entry["interval_start"]
    if entry.get("finished") or "findings" in entry or "rejected" in entry:
        return interval_key, "call", entry["n_counted"]
    return (
        (interval_key, "ack", entry["acked"].get("session_alias"))
        if "acked" in entry
        else None
    )
