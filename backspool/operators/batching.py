"""Split each interval's ordered records into fixed-size batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backspool.functions.grid import IntervalGrid
from backspool.model import BOUNDS, RecordKind
from backspool.operators.ranking import number_rows
from backspool.operators.running import with_preceding_aggregates
from backspool.operators.scans import scan_records

_POSITION_COLUMNS = [*BOUNDS, "row_no", "batch_no"]


def number_batches(
    records: DataFrame, kind: RecordKind, grid: IntervalGrid, batch_size: int
) -> DataFrame:
    """Return the deduplicated records within the grid, with interval bounds, ``row_no`` and ``batch_no``.

    In each interval, ``row_no`` starts at 1 and ``batch_no`` at 0. Only an interval's last batch may
    be smaller than ``batch_size``.
    """
    if batch_size <= 0:
        raise ValueError(f"batch_size must be positive, not {batch_size}")
    interval_records = scan_records(records, kind, grid.start, grid.end).withColumn(
        "interval_no", grid.number_of(kind.time)
    )
    return (
        number_rows(interval_records, ["interval_no"], kind.order)
        .withColumns(grid.bounds_of(F.col("interval_no")))
        .withColumn("batch_no", F.expr(f"(row_no - 1) div {batch_size}"))
        .drop("interval_no")
    )


def batch_manifest(batched: DataFrame, kind: RecordKind, batch_size: int) -> DataFrame:
    """Return each batch's size, last id (the cursor for the next page) and running record count."""
    record_id = F.col(kind.ids[0]) if len(kind.ids) == 1 else F.struct(*kind.ids)
    return batched.groupBy(*BOUNDS, "batch_no").agg(
        F.count("*").alias("n_records"),
        F.max_by(record_id, "row_no").alias("last_id"),
        (F.count("*") == batch_size).alias("is_full"),
        F.max("row_no").alias("running_count"),
    )


def pack_batches(batched: DataFrame, job_name: str) -> DataFrame:
    """Build one request per batch, with the job name and an ordered array of full ``records``."""
    record = F.struct(
        *(name for name in batched.columns if name not in _POSITION_COLUMNS)
    )
    return (
        batched.groupBy(*BOUNDS, "batch_no")
        .agg(F.collect_list(F.struct("row_no", record.alias("record"))).alias("items"))
        .select(
            F.lit(job_name).alias("job_name"),
            *BOUNDS,
            "batch_no",
            F.expr(
                "array_sort(items, (a, b) -> int(a.row_no - b.row_no)).record AS records"
            ),
        )
    )


def running_counts(
    batches: DataFrame, key_cols: Sequence[str], sized_like: DataFrame | None = None
) -> DataFrame:
    """Add ``running_count``, the cumulative sum of ``n_records`` per key, ordered by ``batch_no``."""
    with_offsets = with_preceding_aggregates(
        batches,
        key_cols,
        "batch_no",
        F.shiftright("batch_no", 12),
        sums={"n_earlier": "n_records"},
        sized_like=sized_like,
    )
    return with_offsets.withColumn(
        "running_count", F.expr("n_earlier + n_records")
    ).drop("n_earlier")
