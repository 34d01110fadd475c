"""Delivery log analysis: acks, checkpoints, outcomes and response times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backspool.functions.ordering import format_record_id
from backspool.jobs.defaults import BATCH_SIZE
from backspool.model import EVENTS, LEDGER_KEY, MESSAGES, PASS_KEY
from backspool.operators import batching, checkpoints, responses
from backspool.operators.acks import resolve_delivery_log, resolve_acks
from backspool.sources.store import Store


def resolve_event_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each event ack against its batch, and convert valid acks to cursors."""
    store = Store(spark, data_dir)
    return resolve_acks(
        store.responses(EVENTS), store.records(EVENTS), EVENTS
    ).selectExpr(
        *PASS_KEY,
        "batch_no",
        "status",
        "acked.start_ts AS cursor_ts",
        "acked.event_id AS cursor_event_id",
    )


def resolve_message_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ack to a message in its batch on the full composite ID, dropping unmatched acks."""
    store = Store(spark, data_dir)
    return (
        resolve_acks(store.responses(MESSAGES), store.records(MESSAGES), MESSAGES)
        .filter("acked IS NOT NULL")
        .select(
            *PASS_KEY, "batch_no", *(f"acked.{name}" for name in (*MESSAGES.ids, "ts"))
        )
        .withColumn("message_id", format_record_id(MESSAGES))
    )


def running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of records sent after each batch of each logged pass."""
    calls = responses.union_call_logs(Store(spark, data_dir).all_responses())
    return batching.running_counts(
        calls.select(*LEDGER_KEY, "batch_no", "n_records"), LEDGER_KEY
    )


def event_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged event pass's checkpoint and the number of events sent up to it."""
    store = Store(spark, data_dir)
    batches = resolve_delivery_log(
        store.responses(EVENTS), store.records(EVENTS), EVENTS
    )
    return checkpoints.event_checkpoints(batches, PASS_KEY, "running_count").selectExpr(
        *PASS_KEY,
        "batch_no",
        "cursor.start_ts AS cursor_ts",
        "cursor.event_id AS cursor_event_id",
        "running_count",
    )


def session_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged message pass's last ack per session and the number of messages sent by then."""
    store = Store(spark, data_dir)
    batches = resolve_delivery_log(
        store.responses(MESSAGES), store.records(MESSAGES), MESSAGES
    )
    return checkpoints.session_checkpoints(batches, PASS_KEY, "running_count")


def pass_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each logged pass completed, must be retried or must stop."""
    store = Store(spark, data_dir)
    calls = responses.union_call_logs(store.all_responses())
    return responses.pass_outcomes(calls, store.table("processor_identities"))


def processor_response_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare processor versions by volume, acks, handshakes, missing responses and response time."""
    return responses.response_profile(
        responses.union_call_logs(Store(spark, data_dir).all_responses())
    )


def learn_delivery_time(
    spark: SparkSession, data_dir: str, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Fit each processor's per-call and per-record latency, and predict the delivery time of one batch."""
    calls = responses.union_call_logs(Store(spark, data_dir).all_responses())
    return responses.fit_delivery_time(calls, batch_size)
