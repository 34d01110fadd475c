"""Jobs that split intervals into ordered batches and deliver them to a processor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backspool.functions.grid import IntervalGrid
from backspool.jobs.defaults import (
    BATCH_SIZE,
    EVENT_BACKFILL,
    HOURS,
    MESSAGE_BACKFILL,
    output_folder,
)
from backspool.model import EVENTS, MESSAGES
from backspool.operators import batching, delivery
from backspool.operators.intervals import interval_grid
from backspool.processors import FunctionProcessor, Processor, samples
from backspool.settings import ReplaySettings
from backspool.sources.parquet import write_table
from backspool.sources.store import Store


def number_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    grid: IntervalGrid = HOURS,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Assign each message a row number and batch number within its interval."""
    keys = Store(spark, data_dir).records(MESSAGES).select(*MESSAGES.order)
    batched = batching.number_batches(keys, MESSAGES, grid, batch_size)
    return batched.select(*MESSAGES.ids, "interval_start", "row_no", "batch_no")


def batch_manifest(
    spark: SparkSession,
    data_dir: str,
    *,
    grid: IntervalGrid = HOURS,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """List the batches of an event replay, with the pagination cursor and running count after each."""
    keys = Store(spark, data_dir).records(EVENTS).select(*EVENTS.order)
    batched = batching.number_batches(keys, EVENTS, grid, batch_size)
    return batching.batch_manifest(batched, EVENTS, batch_size)


def pack_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReplaySettings = EVENT_BACKFILL,
    output: str | None = None,
) -> DataFrame:
    """Write event batches to ``requests`` for a processor to consume, and return a summary of each."""
    events = Store(spark, data_dir).records(EVENTS)
    batched = batching.number_batches(
        events, EVENTS, settings.grid, settings.batch_size
    )
    requests = batching.pack_batches(batched, settings.job_name)
    return write_table(requests, f"{output_folder(spark, output)}/requests").selectExpr(
        "job_name",
        "interval_start",
        "batch_no",
        "bigint(size(records.event_id)) AS n_records",
        "array_join(records.event_id, ',') AS event_ids",
        "aggregate(records.body, 0L, (n, body) -> n + coalesce(octet_length(body), 0)) AS body_bytes",
    )


def process_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReplaySettings = MESSAGE_BACKFILL,
    processor: Processor = FunctionProcessor(
        "recon", "1.0", samples.profile_until_restart
    ),
    output: str | None = None,
) -> DataFrame:
    """Run a processor once over ordered message batches, then write and return its ``responses``.

    Delivery for an interval stops at its first handshake request; other intervals continue.
    """
    responses = delivery.process_batches(
        Store(spark, data_dir).records(MESSAGES),
        MESSAGES,
        interval_grid(spark, settings.grid),
        delivery.resolve_route(processor, settings.job_name, settings.batch_size),
        f"{output_folder(spark, output)}/responses",
    )
    return delivery.with_report_columns(
        responses, "n_sessions BIGINT, body_bytes BIGINT"
    ).selectExpr(
        "interval_start",
        "batch_no",
        "bigint(n_records) AS n_records",
        "n_sessions",
        "body_bytes",
        *(f"ack_id.{name} AS ack_{name}" for name in MESSAGES.ids),
        "handshake_required",
    )
