"""Windowed aggregations over an unbounded stream of records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backspool.functions import sequences
from backspool.functions.grid import IntervalGrid
from backspool.functions.time import add_micros, micros
from backspool.model import BOUNDS, PROCESSOR_KEY, RecordKind
from backspool.operators.intervals import assign_interval
from backspool.operators.owed import STORED_LATE
from backspool.operators.range_join import join_intervals
from backspool.operators.rows import union_all
from backspool.sources.files import OwnedFolder, list_partitions
from backspool.sources.parquet import empty_table, read_if_present
from backspool.sources.revisions import KeyedTable
from backspool.sources.scratch import broadcast_if_small, materialize
from backspool.streaming.holding import BufferTable
from backspool.streaming.runner import StreamJob, upsert_job
from backspool.streaming.slices import SLICE_RECORDS, StreamSource, Slicer, as_stream


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    Every row is a state store key, so a micro-batch costs one point lookup per row regardless of state size.
    Unlike ``dropDuplicates``, an aggregation collapses large groups of duplicates before the shuffle.
    """
    # In a stream, current_timestamp() is the micro-batch timestamp, which is stable across retries.
    timestamped_df = stream.withColumn("_sighted", F.current_timestamp())
    is_new = (F.min("_sighted") == F.max("_sighted")).alias("_new")
    return (
        timestamped_df.groupBy(*stream.columns).agg(is_new).filter("_new").drop("_new")
    )


def distinct_totals(
    stream: DataFrame,
    key_cols: Sequence[str],
    aggregates: Mapping[str, tuple[str, str]],
    folder: str,
) -> StreamJob:
    """Build a job that aggregates distinct rows by ``key_cols``, with no time limit on deduplication.

    ``aggregates`` maps each output column to an aggregate function (sum, min or max) and its input SQL expression.
    """
    batch_aggs = [
        F.expr(f"{func}({expr}) AS {name}") for name, (func, expr) in aggregates.items()
    ]
    merge_aggs = [
        F.expr(f"{func}({name}) AS {name}") for name, (func, _) in aggregates.items()
    ]
    schema = (
        f"{stream.groupBy(*key_cols).agg(*batch_aggs).schema.toDDL()}, batch_id BIGINT"
    )
    table = KeyedTable(stream.sparkSession, f"{folder}/table", schema, key_cols)

    def merge_totals(batch_df: DataFrame, batch_id: int) -> DataFrame:
        batch_totals = materialize(
            batch_df.groupBy(*key_cols).agg(*batch_aggs), "added"
        )
        batch_keys_df = broadcast_if_small(
            batch_totals.read().select(*key_cols), batch_totals.n_rows
        )
        return (
            union_all(
                [
                    batch_totals.read(),
                    table.read().join(batch_keys_df, list(key_cols), "left_semi"),
                ]
            )
            .groupBy(*key_cols)
            .agg(*merge_aggs, F.max("batch_id").alias("batch_id"))
            # Skip keys this micro-batch has already updated, so that a retry does not double count.
            .filter(f"batch_id IS NULL OR batch_id < {batch_id}")
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        )

    job = upsert_job(deduplicate_stream(stream), table, folder, merge_totals)
    return replace(job, read=lambda: table.read().drop("batch_id"))


def live_windows(
    stream: DataFrame, kind: RecordKind, grid: IntervalGrid, folder: str
) -> StreamJob:
    """Build a job that maintains ``n_records`` and the ``last`` sort key per interval, including all late records."""
    windowed_df = assign_interval(stream.select(*kind.order), kind.time, grid).select(
        *BOUNDS, *kind.order
    )
    aggregates = {
        "n_records": ("sum", "1L"),
        "last": ("max", f"struct({', '.join(kind.order)})"),
    }
    return distinct_totals(windowed_df, BOUNDS, aggregates, folder)


def closed_windows(
    messages: StreamSource,
    grid: IntervalGrid,
    lag: timedelta,
    folder: str,
    slice_records: int = SLICE_RECORDS,
) -> StreamJob:
    """Build a job that appends the final ``n_messages`` and ``last_ts`` per session as each interval closes.

    An interval's deadline is its end plus ``lag``. It counts the messages stored by then, and closes once any
    row stored later is seen. A backlog is processed in slices of ``stored_at``, so only a few intervals are open
    at a time. Their state is stored as sequence number bitmaps, so duplicates and retried slices have no effect.

    Totals are published as partition ``closed=N`` with a single rename. N, the number of closed intervals, is
    also the only progress marker needed on restart.
    """
    stream = as_stream(messages)
    table_path = f"{folder}/table"
    interval_no = F.col("interval_no")
    spark = stream.sparkSession
    group_cols = ["interval_no", "session_alias"]

    def build_bitmaps(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("interval_no", grid.number_of("ts"))
            .filter(
                F.col("stored_at")
                <= add_micros(grid.start_of(interval_no + 1), micros(lag))
            )
            .groupBy(*group_cols, "direction", F.expr(sequences.BITMAP_WORD_EXPR))
            .agg(F.expr(sequences.BITMAP_BITS_EXPR), F.expr("max(ts) AS last_ts"))
        )

    def aggregate_bitmaps(bitmaps_df: DataFrame) -> DataFrame:
        return (
            bitmaps_df.groupBy(*group_cols, "direction", "word")
            .agg(F.expr("bit_or(bits) AS bits"), F.expr("max(last_ts) AS last_ts"))
            .groupBy(*group_cols)
            .agg(
                F.expr("sum(bit_count(bits)) AS n_messages"),
                F.expr("max(last_ts) AS last_ts"),
            )
            .withColumns(grid.bounds_of(interval_no))
            .select(*BOUNDS, "session_alias", "n_messages", "last_ts")
        )

    empty_bitmaps_df = build_bitmaps(empty_table(spark, stream.schema))
    buffer = BufferTable(spark, empty_bitmaps_df.schema, f"{folder}/open")

    def process_slice(slice_df: DataFrame, end_offset: int) -> None:
        n_published = max(list_partitions(spark, table_path, "closed"), default=0)
        n_closed = max(
            n_published,
            (end_offset - 1 - micros(lag) - micros(grid.start)) // micros(grid.length),
        )
        # Intervals that close together share one buffer slot.
        buffer.add(
            build_bitmaps(slice_df).filter(interval_no >= n_published),
            F.greatest(interval_no, F.lit(n_closed - 1)),
        )
        if n_closed > n_published:
            with OwnedFolder(spark, f"{folder}/staging") as staging:
                aggregate_bitmaps(
                    buffer.read(n_published).filter(
                        interval_no.between(n_published, n_closed - 1)
                    )
                ).write.parquet(staging.path)
                staging.publish(f"{table_path}/closed={n_closed}")
            buffer.release(n_closed)

    writer = Slicer(messages, "stored_at", folder, slice_records).writer(process_slice)
    schema = aggregate_bitmaps(empty_bitmaps_df).schema
    return StreamJob(
        spark,
        writer,
        folder,
        lambda: read_if_present(spark, table_path, schema).drop("closed"),
    )


def late_records(
    stream: DataFrame, kind: RecordKind, completed_df: DataFrame, folder: str
) -> StreamJob:
    """Build a job that aggregates records stored after their ledger interval in ``completed_df`` was completed.

    Only late records are kept in state.
    """
    key_cols = [*PROCESSOR_KEY, *BOUNDS]
    late_df = join_intervals(
        stream, kind, completed_df.select(*key_cols, "last_update")
    ).filter(STORED_LATE)
    aggregates = {
        "n_late": ("sum", "1L"),
        "first_late_ts": ("min", kind.time),
        "last_stored_at": ("max", "stored_at"),
    }
    return distinct_totals(
        late_df.select(*key_cols, *kind.order, "stored_at"),
        key_cols,
        aggregates,
        folder,
    )
