"""Process a stream's backlog in bounded slices, in arrival order.

A table's files are only roughly in arrival order, so a job that needs that order must take all available
files as one micro-batch. To avoid reading them in full at once, only the arrival column is scanned, and
its quantiles become the slice boundaries. Each slice then reads only the files that overlap its range, and
is fully processed before the next one starts. The end offsets of completed slices are checkpointed, so a
restart resumes from the last one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import TimestampType

from backspool.functions.time import instant
from backspool.settings import SettingsError
from backspool.sources.files import list_partitions, make_folder
from backspool.sources.scratch import scratch_scope
from backspool.sources.store import FileFeed

SLICE_RECORDS = 100_000_000

# Maximum error of a slice boundary, as a fraction of the slice size.
_QUANTILE_RELATIVE_ERROR = 0.01

# A source other than a FileFeed is rescanned for every slice, so it should limit its own micro-batch size.
StreamSource = FileFeed | DataFrame


def as_stream(source: StreamSource) -> DataFrame:
    return source.stream if isinstance(source, FileFeed) else source


@dataclass(frozen=True)
class Slicer:
    """Splits ``source`` by a timestamp or integer ``column`` into slices of up to about ``slice_records`` rows.

    Rows with the same value stay in the same slice, and rows with a null value are dropped.
    """

    source: StreamSource
    column: str
    folder: str
    slice_records: int = SLICE_RECORDS

    def __post_init__(self) -> None:
        if self.slice_records <= 0:
            raise SettingsError(
                f"slice_records must be positive, not {self.slice_records}"
            )

    def writer(
        self, process_slice: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Return a writer that calls ``process_slice(slice_df, end_offset)`` for each slice in order.

        ``end_offset`` is the maximum value of ``column`` in the slice, in microseconds for timestamps.
        After a crash, the rows of the in-progress slice are reprocessed.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            for slice_df, end_offset in self._slices(
                batch_df, f"{self.folder}/slices/batch={batch_id}"
            ):
                with scratch_scope(batch_df.sparkSession):
                    process_slice(slice_df, end_offset)

        stream = as_stream(self.source)
        if isinstance(self.source, FileFeed):
            stream = stream.select(
                self.column, F.col("_metadata.file_path").alias("_file")
            )
        return stream.writeStream.foreachBatch(process_batch)

    def _slices(
        self, batch_df: DataFrame, offsets_path: str
    ) -> Iterator[tuple[DataFrame, int]]:
        spark = batch_df.sparkSession
        is_file_feed = isinstance(self.source, FileFeed)
        offset_col = F.unix_micros(self.column) if self._is_time else F.col(self.column)
        last_offset = max(list_partitions(spark, offsets_path, "through"), default=None)
        pending_df = batch_df.filter(self._between(last_offset, None))
        agg_exprs = (
            F.count("*").alias("n_rows"),
            F.min(offset_col).alias("first"),
            F.max(offset_col).alias("last"),
        )
        # Safe to collect: one row per file, and the driver already holds the micro-batch's file list.
        file_stats = (
            pending_df.groupBy(
                F.col("_file") if is_file_feed else F.lit("").alias("_file")
            )
            .agg(*agg_exprs)
            .collect()
        )
        if not file_stats:
            return
        max_offset = max(f.last for f in file_stats)
        n_slices = math.ceil(sum(f.n_rows for f in file_stats) / self.slice_records)
        boundaries = []
        if n_slices > 1:
            quantiles = [i / n_slices for i in range(1, n_slices)]
            boundaries = pending_df.select(
                F.percentile_approx(
                    offset_col, quantiles, round(n_slices / _QUANTILE_RELATIVE_ERROR)
                )
            ).first()[0]
        for end in sorted({*boundaries, max_offset}):
            overlapping_files = [
                f["_file"]
                for f in file_stats
                if f.first <= end and (last_offset is None or f.last > last_offset)
            ]
            yield (
                self.source.read(spark, overlapping_files) if is_file_feed else batch_df
            ).filter(self._between(last_offset, end)), end
            last_offset = end
            if end < max_offset:
                make_folder(spark, f"{offsets_path}/through={end}")

    @property
    def _is_time(self) -> bool:
        return isinstance(
            as_stream(self.source).schema[self.column].dataType, TimestampType
        )

    def _between(self, after: int | None, through: int | None) -> Column:
        """Build a filter for the range ``(after, through]`` that supports predicate pushdown."""
        column = F.col(self.column)
        to_literal = instant if self._is_time else F.lit
        lower_bound_filter = (
            column.isNotNull() if after is None else column > to_literal(after)
        )
        return (
            lower_bound_filter
            if through is None
            else lower_bound_filter & (column <= to_literal(through))
        )
