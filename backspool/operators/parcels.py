"""Sort a large delivery across the whole cluster instead of in the few tasks that send it.

Records are range-partitioned by delivery order. Each partition is sorted and packed into **blocks**:
consecutive records of one run, serialized as a compressed Arrow batch. The task that sends a run then
only has to fetch and sort its blocks, and deserializes them one at a time.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backspool.operators.rows import n_tasks_for
from backspool.processors.cutting import differs_from_previous

BLOCK_COLUMN = "parcel"
BLOCK_NO_COLUMN = "parcel_no"


def pack_blocks(
    records: DataFrame, key: Sequence[str], order: Sequence[str], n_records: int
) -> DataFrame:
    """Return one row per block, with its run's ``key`` and a block number that increases with ``order``.

    The other columns of ``records`` are kept as nulls. ``n_records`` only determines the partition count.
    """
    partitioned = records.repartitionByRange(
        n_tasks_for(records.sparkSession, n_records), *key, *order
    )
    schema = StructType([records.schema[name] for name in key]).add(
        BLOCK_COLUMN, "binary"
    )
    blocks = partitioned.sortWithinPartitions(*key, *order).mapInArrow(
        functools.partial(_pack_partition, list(key)), schema
    )
    null_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in records.schema
        if field.name not in key
    }
    return blocks.withColumns(
        {BLOCK_NO_COLUMN: F.monotonically_increasing_id(), **null_cols}
    )


def unpack_blocks(chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand each block into its records and drop the block column. Rows without a block pass through."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for chunk in chunks:
        rows = chunk.drop_columns(BLOCK_COLUMN)
        for i, block in enumerate(chunk[BLOCK_COLUMN]):
            if block.is_valid:
                yield _pad_to_schema(
                    pa.ipc.open_stream(
                        block.as_buffer(), options=options
                    ).read_next_batch(),
                    rows.schema,
                )
            else:
                yield rows.slice(i, 1)


def _pack_partition(
    key: list[str], chunks: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        starts = np.flatnonzero(differs_from_previous(chunk.select(key).columns))
        blocks = [
            _serialize_batch(chunk[start:end])
            for start, end in itertools.pairwise([*starts, chunk.num_rows])
        ]
        yield chunk.select(key).take(starts).append_column(
            BLOCK_COLUMN, pa.array(blocks, pa.binary())
        )


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _pad_to_schema(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    arrays = dict(zip(batch.column_names, batch.columns))
    columns = [
        (
            arrays[field.name]
            if field.name in arrays
            else pa.nulls(batch.num_rows, field.type)
        )
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)
