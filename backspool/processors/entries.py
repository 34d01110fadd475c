"""Delivery log entries and their conversion to Arrow."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import Any

import pyarrow as pa

# One row of the delivery log. ``findings``, if present, is already an Arrow struct array.
LogEntry = dict[str, Any]


def entries_to_record_batch(
    entries: Sequence[LogEntry], schema: pa.Schema
) -> pa.RecordBatch:
    """Convert log entries to a record batch with the given schema, filling missing fields with null."""
    columns = [
        (_build_list_array if field.name == "findings" else pa.array)(
            [entry.get(field.name) for entry in entries], field.type
        )
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def _build_list_array(
    arrays: Sequence[pa.Array | None], list_type: pa.ListType
) -> pa.Array:
    """Build a list array by concatenating buffers, avoiding the per-value copy in ``pyarrow.array``."""
    non_null = [array for array in arrays if array is not None]
    if not non_null:
        return pa.nulls(len(arrays), list_type)
    offsets = itertools.accumulate(
        (0 if array is None else len(array) for array in arrays), initial=0
    )
    null_mask = pa.array([array is None for array in arrays], pa.bool_())
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()),
        pa.concat_arrays(non_null),
        list_type,
        mask=null_mask,
    )
