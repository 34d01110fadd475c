"""Group a task's sorted Arrow chunks into splits and batches.

A **split** is a contiguous range of records that one processor instance receives in order. It starts
with a **header** row, which holds the split's metadata and no record.
"""

from __future__ import annotations

import functools
import itertools
import operator
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPLIT_HEADER_COLUMN = "opener"
PROCESSOR_STATE_COLUMN = "handover"
# These precede the record columns. The last two are null except in header rows.
CONTROL_COLUMNS = ["interval_start", SPLIT_HEADER_COLUMN, PROCESSOR_STATE_COLUMN]


class SplitHeader(NamedTuple):
    """The metadata in a split's header row.

    Attributes:
        handover: Serialized processor state at the start of the split, if any.
        n_before: Number of the interval's records that this attempt skips because its cursor is past them.
        n_earlier: Number of the interval's records sent by earlier splits of this attempt.
        more_legs: Whether another split follows this one.
        session: The session that the records belong to, when delivering by session.
    """

    interval_start: datetime | None
    handover: bytes | None
    job_id: int
    redelivery: bool
    leg: int
    n_before: int
    n_earlier: int
    more_legs: bool
    session: str | None = None


class PendingBatch(NamedTuple):
    """The records of one batch and the number of records sent before them in the same interval."""

    interval_start: datetime
    n_earlier: int
    records: pa.Table


IntervalChunk = tuple[datetime, pa.RecordBatch]


def read_splits(
    chunks: Iterable[pa.RecordBatch], columns: Sequence[str], id_columns: Sequence[str]
) -> Iterator[tuple[SplitHeader, Iterator[IntervalChunk]]]:
    """Yield each split's header and deduplicated records, in single-interval chunks with the given column names."""
    id_indices = [len(CONTROL_COLUMNS) + columns.index(name) for name in id_columns]
    numbered_items = _split_chunks(_deduplicate_sorted(chunks, id_indices), columns)
    for _, group in itertools.groupby(numbered_items, key=operator.itemgetter(0)):
        split_items = map(operator.itemgetter(1), group)
        yield next(split_items), split_items


def rebatch_records(
    interval_chunks: Iterable[IntervalChunk], batch_size: int, offset: int
) -> Iterator[PendingBatch]:
    """Yield batches of ``batch_size`` records. Only the last batch of an interval may be smaller."""
    for start, group in itertools.groupby(interval_chunks, key=operator.itemgetter(0)):
        buffer, n_needed = [], batch_size
        for _, chunk in group:
            while chunk.num_rows >= n_needed:
                yield PendingBatch(
                    start,
                    offset,
                    pa.Table.from_batches([*buffer, chunk.slice(0, n_needed)]),
                )
                chunk = chunk.slice(n_needed)
                buffer = []
                n_needed = batch_size
                offset = offset + batch_size
            if chunk.num_rows:
                buffer.append(chunk)
                n_needed -= chunk.num_rows
        if buffer:
            yield PendingBatch(start, offset, pa.Table.from_batches(buffer))
        offset = 0


def _split_chunks(
    chunks: Iterable[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[tuple[int, SplitHeader | IntervalChunk]]:
    """Slice chunks at header rows and interval boundaries, and tag each item with its split number."""
    split_no = 0
    for chunk in chunks:
        is_header = _split_header_mask(chunk)
        interval_starts = chunk["interval_start"].cast(pa.timestamp("us", "UTC"))
        records = chunk.drop_columns(CONTROL_COLUMNS).rename_columns(list(columns))
        boundaries = np.flatnonzero(
            differs_from_previous([interval_starts]) | is_header | np.roll(is_header, 1)
        )
        for offset, end in itertools.pairwise([*boundaries, chunk.num_rows]):
            start = interval_starts[offset].as_py()
            start = start and start.replace(tzinfo=UTC)
            if is_header[offset]:
                split_no += 1
                yield split_no, SplitHeader(
                    start,
                    chunk[PROCESSOR_STATE_COLUMN][offset].as_py(),
                    **chunk[SPLIT_HEADER_COLUMN][offset].as_py(),
                )
            else:
                yield split_no, (start, records.slice(offset, end - offset))


def _deduplicate_sorted(
    chunks: Iterable[pa.RecordBatch], id_indices: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate records by id. Duplicates are adjacent in the sorted input, so no extra shuffle is needed."""
    last_id = None
    for chunk in chunks:
        keys = chunk.select(id_indices)
        keep_mask = differs_from_previous(keys.columns)
        keep_mask[0] = last_id is None or not keys.slice(0, 1).equals(last_id)
        keep_mask |= _split_header_mask(chunk)
        last_id = keys.slice(keys.num_rows - 1)
        if keep_mask.any():
            yield chunk if keep_mask.all() else chunk.filter(keep_mask)


def _split_header_mask(chunk: pa.RecordBatch) -> np.ndarray:
    return chunk[SPLIT_HEADER_COLUMN].is_valid().to_numpy(zero_copy_only=False)


def differs_from_previous(columns: Sequence[pa.Array]) -> np.ndarray:
    changes = (pc.not_equal(column[1:], column[:-1]) for column in columns)
    differs = np.ones(len(columns[0]), dtype=bool)
    differs[1:] = (
        functools.reduce(pc.or_, changes).fill_null(True).to_numpy(zero_copy_only=False)
    )
    return differs
