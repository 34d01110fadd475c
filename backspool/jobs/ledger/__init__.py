"""Jobs that read and maintain the interval ledger.

Jobs that modify the ledger write a full copy to ``interval_ledger.parquet`` under ``output`` and
read their result back from it. This lets one job's output directory be the next job's input.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backspool.functions.sessions import count_entries, merge_sessions
from backspool.functions.time import HOUR
from backspool.jobs.defaults import AS_OF, AUDIT_CONSUMER, END, START, write_ledger
from backspool.model import (
    BOUNDS,
    CONSUMER_KEY,
    EVENTS,
    LEDGER_KEY,
    MESSAGES,
    PASS_KEY,
    Consumer,
)
from backspool.operators import checkpoints, coverage, ledger, updates
from backspool.operators.acks import resolve_delivery_log
from backspool.operators.responses import union_call_logs, finished_intervals
from backspool.operators.rows import union_all
from backspool.sources.scratch import materialize
from backspool.sources.store import Store

_CURSOR_TS = "last_event.start_ts AS cursor_ts"
_CURSOR_ID = "last_event.event_id AS cursor_event_id"
_STATUS_COLUMNS = [
    *LEDGER_KEY,
    "processed",
    "last_update",
    _CURSOR_ID,
    "n_events",
    "n_messages",
]


def scan_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    consumer: Consumer = AUDIT_CONSUMER,
    start: datetime = START,
    end: datetime = END,
) -> DataFrame:
    """Load a consumer's intervals that start within a time range, with their event cursors."""
    ledger_df = ledger.scan_ledger(
        Store(spark, data_dir).ledger(), consumer, start, end
    )
    return ledger_df.selectExpr(
        *BOUNDS, "processed", "last_update", "n_events", _CURSOR_TS, _CURSOR_ID
    )


def due_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    stale_after: timedelta = HOUR,
) -> DataFrame:
    """List the intervals that a bounded run would process for each consumer, and why they are due."""
    due_df = ledger.due_intervals(Store(spark, data_dir).ledger(), as_of, stale_after)
    return due_df.selectExpr(
        *CONSUMER_KEY,
        *BOUNDS,
        "last_update",
        "reason",
        "NOT processed AS due_if_open_ended",
    )


def first_due_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    stale_after: timedelta = HOUR,
) -> DataFrame:
    """Return the earliest due interval for each consumer, for bounded and open-ended runs."""
    ledger_df = Store(spark, data_dir).ledger()
    due_df = union_all(
        ledger.due_intervals(ledger_df, as_of, stale_after, bounded).withColumn(
            "run_mode", F.lit(mode)
        )
        for mode, bounded in (("BOUNDED", True), ("OPEN", False))
    )
    group_cols = [*CONSUMER_KEY, "run_mode"]
    return ledger.first_due_intervals(
        due_df.select(*group_cols, *BOUNDS, "reason"), group=group_cols
    )


def ledger_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each consumer's ledger ends and the watermark up to which it is fully processed."""
    return coverage.ledger_frontier(Store(spark, data_dir).ledger())


def register_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Insert the new intervals requested by pending updates, silently skipping existing ones."""
    store = Store(spark, data_dir)
    insert_requests = store.table("ledger_updates").filter("previous_update IS NULL")
    updated_ledger = write_ledger(
        ledger.register_intervals(store.ledger(), insert_requests, as_of), output
    )
    return updated_ledger.drop("last_event", "last_messages")


def save_event_checkpoints(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Aggregate the logged event acks into one cursor per interval and save the cursors to the ledger."""
    store = Store(spark, data_dir)
    batches = resolve_delivery_log(
        store.responses(EVENTS), store.records(EVENTS), EVENTS
    )
    updated_ledger = checkpoints.save_event_checkpoints(
        store.ledger(), batches, LEDGER_KEY, as_of
    )
    return (
        write_ledger(updated_ledger, output)
        .filter("data_type = 'EVENTS'")
        .selectExpr(
            *PASS_KEY,
            "processed",
            _CURSOR_TS,
            _CURSOR_ID,
            "n_events",
            "last_update",
            "saved",
        )
    )


def save_session_checkpoints(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Merge the logged message acks into each interval's session checkpoints and return all checkpoints."""
    store = Store(spark, data_dir)
    batches = resolve_delivery_log(
        store.responses(MESSAGES), store.records(MESSAGES), MESSAGES
    )
    updated_ledger = checkpoints.save_session_checkpoints(
        store.ledger(), batches, LEDGER_KEY, as_of
    )
    return (
        write_ledger(updated_ledger, output)
        .filter("data_type = 'MESSAGES'")
        .withColumn("entries", merge_sessions("last_messages"))
        .selectExpr(
            *PASS_KEY, "n_messages", "entries", "size(entries) - n_saved AS n_kept"
        )
        .selectExpr("*", "posexplode(entries) AS (place, entry)")
        .filter("entry.session_alias IS NOT NULL")
        .selectExpr(*PASS_KEY, "entry.*", "n_messages", "place >= n_kept AS saved")
    )


def complete_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Mark intervals as processed, with final counts, if their logged delivery ran uninterrupted."""
    store = Store(spark, data_dir)
    ledger_df = store.ledger()
    finished = finished_intervals(
        ledger_df, union_call_logs(store.all_responses()), store.all_records()
    )
    updated_ledger = ledger.complete_intervals(
        ledger_df.join(finished, LEDGER_KEY, "left"), "n_records", as_of
    )
    return write_ledger(updated_ledger, output).selectExpr(
        *_STATUS_COLUMNS, "completed"
    )


def reopen_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    stale_after: timedelta = HOUR,
    output: str | None = None,
) -> DataFrame:
    """Reset stale completed intervals to unprocessed, so that bounded runs reprocess them."""
    updated_ledger = ledger.reopen_intervals(
        Store(spark, data_dir).ledger(), as_of, stale_after
    )
    return write_ledger(updated_ledger, output).selectExpr(*_STATUS_COLUMNS, "reopened")


def merge_ledger_updates(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge pending updates into the ledger, keeping the latest state of each interval."""
    store = Store(spark, data_dir)
    updated_ledger = updates.merge_updates(
        store.ledger(), store.table("ledger_updates")
    )
    return write_ledger(updated_ledger, output).select(
        *LEDGER_KEY,
        "interval_end",
        "processed",
        "last_update",
        F.expr(_CURSOR_ID),
        count_entries("last_messages").alias("n_sessions"),
        "n_events",
        "n_messages",
        "update_id",
    )


def reject_conflicting_updates(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Apply pending updates in order, rejecting those based on a stale read, and return each outcome."""
    store = Store(spark, data_dir)
    ledger_df = store.ledger()
    pending_updates = store.table("ledger_updates")
    outcomes = materialize(
        updates.compare_and_set_updates(ledger_df, pending_updates), "verdicts"
    ).read()
    write_ledger(
        updates.apply_accepted_updates(ledger_df, pending_updates, outcomes), output
    )
    return outcomes
