"""Helpers for starting streaming queries and upserting their results into tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from backspool.functions.time import micros
from backspool.sources.parquet import MAX_PUSHDOWN_VALUES
from backspool.sources.revisions import KeyedTable
from backspool.sources.scratch import scratch_scope

_STREAM_CONF = {
    # IN lists above this threshold are pushed down to Parquet only as a min/max range.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_PUSHDOWN_VALUES),
    # Deduplication state outgrows the heap, so store it in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that a query inherits them at startup."""
    defaults = dict(_STREAM_CONF)
    if spark.sparkContext.master.startswith("local"):
        # Stateful queries never coalesce partitions, and 200 state stores only add overhead on one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query, with a ``read`` callable that returns its output.

    A job recreated with the same ``folder`` resumes from the previous job's checkpoint.
    """

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    read: Callable[[], DataFrame]

    def start(self, every: timedelta | None = None) -> StreamingQuery:
        """Start the query with ``every`` as its trigger interval, or with ``availableNow`` if omitted."""
        if every is None:
            writer = self.writer.trigger(availableNow=True)
        else:
            writer = self.writer.trigger(
                processingTime=f"{micros(every) // 1000} milliseconds"
            )
        with _query_start_lock, _stream_defaults(self.spark):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def drain(self) -> DataFrame:
        """Process all available input, stop, and return the output so far."""
        self.start().awaitTermination()
        return self.read()


def upsert_job(
    stream: DataFrame,
    table: KeyedTable,
    folder: str,
    transform: Callable[[DataFrame, int], DataFrame],
) -> StreamJob:
    """Build a job that upserts ``transform(batch_df, batch_id)`` into ``table``.

    The upsert must be idempotent, because a micro-batch may be retried after a crash.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Micro-batches run in a separate thread, which does not inherit the caller's scratch scope.
        with scratch_scope(batch_df.sparkSession):
            table.commit(transform(batch_df, batch_id))
        table.compact_if_long()

    writer = stream.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob(stream.sparkSession, writer, folder, table.read)
