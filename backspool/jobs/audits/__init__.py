"""Audits that reconcile the ledger with the store to find missed, duplicate or pending deliveries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from backspool.jobs.defaults import HORIZON
from backspool.model import EVENTS, MESSAGES, PASS_KEY
from backspool.operators import backlog, coverage
from backspool.operators.arrivals import sequence_gaps
from backspool.operators.ledger import deployed_intervals
from backspool.operators.owed import STORED_LATE, count_stored, records_behind_cursor
from backspool.sources.scratch import materialize
from backspool.sources.store import Store


def consumer_backlog(
    spark: SparkSession, data_dir: str, *, horizon: datetime = HORIZON
) -> DataFrame:
    """Count the undelivered records for each consumer."""
    store = Store(spark, data_dir)
    return backlog.consumer_backlog(store.ledger(), store.all_records(), horizon)


def version_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each version of a processor covers the others' time ranges, before retiring one."""
    return coverage.version_coverage(Store(spark, data_dir).ledger())


def ledger_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed intervals whose count differs from the store, indicating late data or redelivery."""
    store = Store(spark, data_dir)
    return backlog.find_count_mismatches(store.ledger(), store.all_records())


def ledger_gaps_and_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps in each consumer's ledger and count the records in them."""
    store = Store(spark, data_dir)
    spans = materialize(coverage.gaps_and_overlaps(store.ledger()), "spans").read()
    return count_stored(spans, store.all_records(), "span_start", "span_end")


def late_events_behind_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving events behind a deployed processor's cursor, which a resumed run would skip."""
    store = Store(spark, data_dir)
    deployed = deployed_intervals(store.ledger(), store.table("job_settings"))
    return (
        records_behind_cursor(
            store.records(EVENTS), EVENTS, deployed.filter("data_type = 'EVENTS'")
        )
        .filter(STORED_LATE)
        .select(*PASS_KEY, "event_id", "start_ts", "stored_at")
        .distinct()
    )


def session_checkpoint_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each message processor's lag per session, based on the session checkpoints."""
    store = Store(spark, data_dir)
    return backlog.session_lag(store.ledger(), store.records(MESSAGES))


def session_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing messages by finding gaps in each session's sequence numbers."""
    return sequence_gaps(Store(spark, data_dir).records(MESSAGES))
