"""Streaming jobs that process all available input and then stop.

Each job reads a table as a file stream and stores its state under ``output``. Rerunning with the same
output processes only the files added since the last run. Jobs that require ordered input process a
backlog in slices of ``slice_records`` records.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backspool.functions.grid import IntervalGrid
from backspool.functions.sessions import count_aliases
from backspool.functions.time import HOUR, MINUTE
from backspool.jobs.defaults import AS_OF, UNBOUNDED_HOURLY_GRID, START, output_folder
from backspool.model import BOUNDS, EVENTS, LEDGER_KEY, MESSAGES, PASS_KEY
from backspool.operators.ledger import deployed_intervals
from backspool.operators.updates import consumer_progress
from backspool.plans.findings import FindingsTable
from backspool.processors import FunctionProcessor, Processor, samples
from backspool.settings import ReplaySettings
from backspool.sources.store import Store
from backspool.streaming.feed import live_landing
from backspool.streaming.progress import live_checkpoints, live_ledger
from backspool.streaming.slices import SLICE_RECORDS
from backspool.streaming.tail import Tail
from backspool.streaming.windows import closed_windows, late_records, live_windows

# Micro-batch size limit for jobs that do not require ordered input.
MAX_BYTES_PER_TRIGGER = 256 * 2**30


def tail_events(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReplaySettings = ReplaySettings("audit-tail", START),
    processor: Processor = FunctionProcessor("audit", "1.0", samples.ack_last),
    as_of: datetime = AS_OF,
    slice_records: int = SLICE_RECORDS,
    output: str | None = None,
) -> DataFrame:
    """Tail the event store up to ``as_of``, delivering each interval once its lag has elapsed."""
    events = Store(spark, data_dir).feed("stored_events")
    output_dir = output_folder(spark, output)
    tail = Tail(
        events,
        settings,
        processor,
        output_dir,
        clock=lambda: as_of,
        slice_records=slice_records,
    )
    tail.catch_up()
    return tail.summary(
        last_sent_id="max_by(last_id, struct(revision, batch_no))"
    ).select(*BOUNDS, "processed", "n_events", "n_batches", "last_sent_id")


def tail_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReplaySettings = ReplaySettings(
        "recon-tail",
        START,
        data_type="MESSAGES",
        length=10 * MINUTE,
        batch_size=500,
        lag=5 * MINUTE,
    ),
    processor: Processor = FunctionProcessor("recon", "1.0", samples.ack_last),
    as_of: datetime = AS_OF,
    slice_records: int = SLICE_RECORDS,
    output: str | None = None,
) -> DataFrame:
    """Tail the message store up to ``as_of``, maintaining a checkpoint per session and interval."""
    messages = Store(spark, data_dir).feed("stored_messages")
    output_dir = output_folder(spark, output)
    tail = Tail(
        messages,
        settings,
        processor,
        output_dir,
        clock=lambda: as_of,
        slice_records=slice_records,
    )
    tail.catch_up()
    return tail.summary().select(
        *BOUNDS,
        "n_messages",
        "n_batches",
        count_aliases("last_messages").alias("n_sessions"),
        F.array_max("last_messages.ts").alias("checkpoint_ts"),
    )


def tail_in_session_order(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReplaySettings = ReplaySettings(
        "session-tail", START, data_type="MESSAGES"
    ),
    as_of: datetime = AS_OF,
    slice_records: int = SLICE_RECORDS,
    output: str | None = None,
) -> DataFrame:
    """Tail the message store up to ``as_of``, delivering to a processor with per-session state.

    Returns the processor's output for each message stored by its interval's deadline: the session's running
    message count, the previous message's timestamp, and the last outbound sequence number.
    """
    messages = Store(spark, data_dir).feed("stored_messages")
    output_dir = output_folder(spark, output)
    history = FindingsTable(
        f"{output_dir}/history", samples.SessionHistoryProcessor.FINDINGS, MESSAGES.ids
    )
    Tail(
        messages,
        settings,
        samples.SessionHistoryProcessor("session-history", "1.0", 1),
        output_dir,
        session="session_alias",
        clock=lambda: as_of,
        slice_records=slice_records,
        findings=history,
    ).catch_up()
    return history.read(spark).select(
        *MESSAGES.ids, "interval_start", "n_seen", "previous_ts", "last_out_sequence"
    )


def tail_from_stored_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReplaySettings = ReplaySettings(
        "audit-tail", START, length=45 * MINUTE, lag=5 * MINUTE
    ),
    processor: Processor = FunctionProcessor("audit", "2.0", samples.ack_last),
    since: datetime = datetime(2024, 3, 4, 18, tzinfo=UTC),
    as_of: datetime = AS_OF,
    slice_records: int = SLICE_RECORDS,
    output: str | None = None,
) -> DataFrame:
    """Switch a partially completed backfill to streaming at ``since``, and list the intervals delivered.

    Unfinished intervals in the stored ledger are ``RESUMED``, and ``NEW`` ones start where its last interval ends.
    """
    store = Store(spark, data_dir)
    output_dir = output_folder(spark, output)
    tail = Tail(
        store.feed("stored_events"),
        settings,
        processor,
        output_dir,
        ledger=store.ledger(),
        since=since,
        clock=lambda: as_of,
        slice_records=slice_records,
    )
    tail.catch_up()
    prior_df = store.ledger().select(
        *LEDGER_KEY, F.col("processed").alias("was_processed")
    )
    df = tail.summary(
        first_sent_id="min_by(first_id, struct(revision, batch_no))"
    ).join(prior_df, LEDGER_KEY, "left")
    return df.filter("processed AND was_processed IS NOT TRUE").select(
        *BOUNDS,
        F.expr("if(was_processed IS NULL, 'NEW', 'RESUMED') AS action"),
        tail.deadline.alias("deadline"),
        "n_sent",
        "n_batches",
        "first_sent_id",
    )


def stream_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    grid: IntervalGrid = UNBOUNDED_HOURLY_GRID,
    output: str | None = None,
) -> DataFrame:
    """Maintain a running count and the latest event per interval, with no cutoff for late data."""
    events = Store(spark, data_dir).stream("stored_events", MAX_BYTES_PER_TRIGGER)
    windows = live_windows(events, EVENTS, grid, output_folder(spark, output)).drain()
    return windows.selectExpr(
        *BOUNDS,
        "n_records AS n_events",
        "last.event_id AS last_id",
        "last.start_ts AS last_ts",
    )


def stream_closed_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    grid: IntervalGrid = UNBOUNDED_HOURLY_GRID,
    lag: timedelta = HOUR,
    slice_records: int = SLICE_RECORDS,
    output: str | None = None,
) -> DataFrame:
    """Emit each interval's per-session totals once, after its lag has elapsed."""
    messages = Store(spark, data_dir).feed("stored_messages")
    return closed_windows(
        messages, grid, lag, output_folder(spark, output), slice_records
    ).drain()


def stream_late_records(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Flag deployed processors' completed intervals that receive late-arriving messages."""
    store = Store(spark, data_dir)
    deployed = deployed_intervals(store.ledger(), store.table("job_settings"))
    completed_intervals = deployed.filter("processed AND data_type = 'MESSAGES'")
    messages = store.stream("stored_messages", MAX_BYTES_PER_TRIGGER)
    return late_records(
        messages, MESSAGES, completed_intervals, output_folder(spark, output)
    ).drain()


def stream_event_checkpoints(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Update each pass's event cursor from the stream of processor responses."""
    store = Store(spark, data_dir)
    responses = store.stream("event_responses", MAX_BYTES_PER_TRIGGER)
    job = live_checkpoints(
        responses, store.records(EVENTS), EVENTS, output_folder(spark, output)
    )
    return job.drain().selectExpr(
        *PASS_KEY,
        "batch_no",
        "cursor.start_ts AS cursor_ts",
        "cursor.event_id AS cursor_event_id",
    )


def stream_session_checkpoints(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Update each pass's per-session checkpoints from the stream of message responses."""
    store = Store(spark, data_dir)
    responses = store.stream("message_responses", MAX_BYTES_PER_TRIGGER)
    output_dir = output_folder(spark, output)
    return live_checkpoints(
        responses, store.records(MESSAGES), MESSAGES, output_dir
    ).drain()


def stream_feed_records(
    spark: SparkSession,
    data_dir: str,
    *,
    slice_records: int = SLICE_RECORDS,
    output: str | None = None,
) -> DataFrame:
    """Ingest the live feed into ``events``, ``messages`` and ``quarantine``, deduplicating records."""
    envelopes = Store(spark, data_dir).feed("feed_envelopes")
    return live_landing(envelopes, output_folder(spark, output), slice_records).drain()


def stream_ledger_upserts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert ledger updates as they arrive, and aggregate progress per consumer."""
    store = Store(spark, data_dir)
    updates = store.stream("ledger_updates", MAX_BYTES_PER_TRIGGER)
    return consumer_progress(
        live_ledger(updates, store.ledger(), output_folder(spark, output)).drain()
    )
