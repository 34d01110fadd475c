"""Recovery jobs: find records pending after an interruption and simulate each recovery scenario."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.errors import PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backspool.functions.time import HOUR, MINUTE, instant
from backspool.jobs.defaults import (
    AS_OF,
    AUDIT_CONSUMER,
    EVENT_BACKFILL,
    MESSAGE_BACKFILL,
    RECON_CONSUMER,
    START,
    output_folder,
    write_ledger,
)
from backspool.model import BOUNDS, EVENTS, MESSAGES, WORK_KEY, Consumer
from backspool.operators import ledger, owed
from backspool.operators.delivery import with_report_columns
from backspool.operators.range_join import join_intervals
from backspool.operators.rows import union_all
from backspool.plans.deployment import DeploymentReport, run_deployment
from backspool.plans.findings import FindingsTable, Quarantine
from backspool.plans.replay import Replay, ReplayFailed, RunReport
from backspool.plans.retries import QuarantineRetries
from backspool.plans.work import JobScope, plan_work
from backspool.processors import Batch, FunctionProcessor, Processor, Response, samples
from backspool.processors.shared_folder import SharedFolder
from backspool.settings import ReplaySettings
from backspool.sources.files import full_uri
from backspool.sources.parquet import read_if_present
from backspool.sources.store import Store

logger = logging.getLogger(__name__)


def resume_events(
    spark: SparkSession, data_dir: str, *, consumer: Consumer = AUDIT_CONSUMER
) -> DataFrame:
    """Return the pending events after each unfinished interval's stored cursor."""
    store = Store(spark, data_dir)
    unfinished = (
        store.ledger().filter(ledger.consumer_filter(consumer)).filter("NOT processed")
    )
    pending_events = owed.get_events_to_resume(store.records(EVENTS), unfinished)
    return pending_events.select("interval_start", "event_id", "start_ts", "n_before")


def resweep_late(
    spark: SparkSession,
    data_dir: str,
    *,
    consumer: Consumer = RECON_CONSUMER,
    as_of: datetime = AS_OF,
    stale_after: timedelta = HOUR,
    output: str | None = None,
) -> DataFrame:
    """Reopen and re-read a consumer's stale intervals, flagging late-arriving messages."""
    store = Store(spark, data_dir)
    ledger_df = store.ledger()
    write_ledger(
        ledger.reopen_intervals(ledger_df, as_of, stale_after, consumer), output
    )
    due = ledger.due_intervals(
        ledger_df.filter(ledger.consumer_filter(consumer)), as_of, stale_after
    )
    return (
        join_intervals(
            store.records(MESSAGES), MESSAGES, due.filter("reason = 'STALE'")
        )
        .selectExpr(
            "interval_start", *MESSAGES.ids, "ts", f"{owed.STORED_LATE} AS is_late"
        )
        .distinct()
    )


def redeliver(spark: SparkSession, data_dir: str) -> DataFrame:
    """List, in order, the records to redeliver to deployed processors after an interruption."""
    store = Store(spark, data_dir)
    deployed = ledger.deployed_intervals(store.ledger(), store.table("job_settings"))
    return owed.get_records_to_redeliver(
        store.all_records(), deployed, store.table("processor_identities")
    )


def replay_for_version(
    spark: SparkSession,
    data_dir: str,
    *,
    processor_name: str = "audit",
    versions: Sequence[str] = ("2.0", "3.0"),
    settings: ReplaySettings = EVENT_BACKFILL,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """List the undelivered events for each processor version. A new version needs a full backfill."""
    store = Store(spark, data_dir)
    scopes = [
        JobScope.of(
            Consumer(processor_name, version, "EVENTS"),
            settings,
            as_of,
            job_id,
            sweep=False,
        )
        for job_id, version in enumerate(versions)
    ]
    work_plan = plan_work(store.ledger(), scopes, as_of)
    return (
        owed.pending_records(store.records(EVENTS), EVENTS, work_plan)
        .selectExpr(
            "processor_version",
            *BOUNDS,
            "event_id",
            "start_ts",
            "if(action = 'NEW', 'NEW', 'UNFINISHED') AS reason",
        )
        .distinct()
    )


def retry_events_after_handshake(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReplaySettings = replace(EVENT_BACKFILL, delay=timedelta(0)),
    processor: Processor = FunctionProcessor(
        "audit", "1.0", samples.ack_half_and_restart_once
    ),
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Replay events to a processor that restarts mid-run, and list the batches of every attempt.

    Each interrupted interval resumes after its last checkpointed ack.
    """
    replay = Replay(
        spark, settings, processor, output_folder(spark, output), kind=EVENTS
    )
    report = replay.run(Store(spark, data_dir).records(EVENTS), as_of)
    return report.responses().selectExpr(
        "interval_start",
        "pass_no AS attempt",
        "batch_no",
        "bigint(n_records) AS n_records",
        "first_id",
        "last_id",
        "ack_id",
        "handshake_required",
    )


def retry_messages_after_handshake(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReplaySettings = replace(MESSAGE_BACKFILL, delay=timedelta(0)),
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Replay messages to a processor that restarts mid-run, and count duplicate deliveries per session.

    An interrupted interval is resent from the start, so its last attempt contains each message exactly once.
    """
    processor = FunctionProcessor(
        "recon", "1.0", samples.tally_sessions_and_restart_once
    )
    replay = Replay(
        spark, settings, processor, output_folder(spark, output), kind=MESSAGES
    )
    report = replay.run(Store(spark, data_dir).records(MESSAGES), as_of)
    return (
        with_report_columns(
            report.responses(), "aliases ARRAY<STRING>, counts ARRAY<BIGINT>"
        )
        .selectExpr(
            "interval_start",
            "pass_no",
            "inline(arrays_zip(aliases, counts)) AS (session_alias, n)",
        )
        .groupBy("interval_start", "session_alias", "pass_no")
        .agg(F.sum("n").alias("n"))
        .groupBy("interval_start", "session_alias")
        .agg(
            F.max("pass_no").alias("attempts"),
            F.max_by("n", "pass_no").alias("n_messages"),
            F.sum("n").alias("n_deliveries"),
        )
    )


def restart_on_version_change(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReplaySettings = EVENT_BACKFILL,
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Stop a replay when its processor restarts with a new version, then fully backfill that version."""
    events = Store(spark, data_dir).records(EVENTS)
    output_dir = output_folder(spark, output)
    replay = Replay(
        spark,
        settings,
        samples.UpgradeOnRestartProcessor("audit", "1.0", "2.0"),
        output_dir,
    )
    new_identity = replay.run(events, as_of).new_identity
    if new_identity is not None:
        upgraded = FunctionProcessor(*new_identity, samples.ack_last)
        Replay(spark, settings, upgraded, output_dir).run(events, as_of)
    return replay.ledger.read().selectExpr(
        "processor_version",
        *BOUNDS,
        "processed",
        "last_event.event_id AS cursor_event_id",
        "n_events",
    )


def recover_after_failure(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReplaySettings = EVENT_BACKFILL,
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Simulate a processor error, restart the replay, and reconcile the ledger with the processor's receipts."""
    events = Store(spark, data_dir).records(EVENTS)
    output_dir = output_folder(spark, output)
    faulty = FunctionProcessor("audit", "1.0", samples.issue_receipts_or_crash)
    repaired = FunctionProcessor("audit", "1.0", samples.issue_receipts)
    try:
        first = Replay(spark, settings, faulty, output_dir).run(events, as_of)
    except ReplayFailed as exc:
        logger.warning("the first run failed and is restarted: %s", exc)
        first = exc.report
    second = Replay(spark, settings, repaired, output_dir).run(events, as_of)
    accepted_totals = (
        with_report_columns(
            first.responses().union(second.responses()),
            "event_ids ARRAY<STRING>, sizes ARRAY<BIGINT>",
        )
        .selectExpr(
            "interval_start",
            "inline(arrays_zip(event_ids, sizes)) AS (event_id, body_bytes)",
        )
        .distinct()
        .groupBy("interval_start")
        .agg(
            F.count("*").alias("n_accepted"),
            F.sum("body_bytes").alias("accepted_bytes"),
        )
    )
    ledger_df = second.ledger().select(*BOUNDS, "processed", "n_events")
    return ledger_df.join(accepted_totals, "interval_start", "left").fillna(0)


def replay_with_durable_acks(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReplaySettings = EVENT_BACKFILL,
    crash_before: datetime = START + 13 * HOUR + 45 * MINUTE,
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Crash a replay before its final commit, restart it, and count duplicate deliveries.

    The first run crashes on receiving the last event before ``crash_before``. The second recovers using
    only the acks persisted by tasks, and ``resumed_at_id`` is where it resumed that event's interval.
    """
    events = Store(spark, data_dir).records(EVENTS)
    output_dir = output_folder(spark, output)
    pre_crash_events = events.filter(
        settings.grid.covers("start_ts") & (F.col("start_ts") < instant(crash_before))
    )
    crash_event_id = pre_crash_events.selectExpr(
        "max_by(event_id, struct(start_ts, event_id))"
    ).first()[0]

    def run_attempt(run_no: int, crash_at_id: str | None) -> RunReport:
        receipts = SharedFolder(full_uri(spark, f"{output_dir}/receipts/run={run_no}"))
        processor = samples.ReceiptRecorder("audit", "1.0", receipts, crash_at_id)
        return Replay(spark, settings, processor, output_dir).run(events, as_of)

    try:
        run_attempt(1, crash_event_id)
    except PythonException:
        logger.warning("the first run died and is restarted")
    ledger_df = run_attempt(2, None).ledger().select(*BOUNDS, "processed", "n_events")
    schema = "interval_start TIMESTAMP, event_id STRING, start_ts TIMESTAMP, run INT"
    first_resumed_id = F.min_by(
        "event_id", F.when(F.col("again"), F.struct(*EVENTS.order))
    )
    receipt_stats = (
        read_if_present(spark, f"{output_dir}/receipts", schema)
        .groupBy("interval_start", *EVENTS.order)
        .agg(F.expr("bool_or(run = 1) AS before"), F.expr("bool_or(run = 2) AS again"))
        .groupBy("interval_start")
        .agg(
            F.count("*").alias("n_received"),
            F.when(
                F.bool_or(F.col("event_id") == crash_event_id), first_resumed_id
            ).alias("resumed_at_id"),
            F.expr("count_if(before AND again) AS n_repeated"),
        )
    )
    return ledger_df.join(receipt_stats, "interval_start", "left").fillna(0)


class _SimulatedCrash(Exception):
    """Raised to abort the first run of a crash recovery simulation."""


def _crash_when_idle(n_running: int) -> None:
    if not n_running:
        raise _SimulatedCrash


def recover_deployment_after_crash(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Crash a deployment before its final commit, restart it, and report recovery metrics per interval.

    In the first run, ``halted`` intervals stall on a batch that gets no response, and the run crashes once all
    others have finished. ``n_saved`` is the record count recovered from the journal, ``n_run1`` and ``n_run2``
    count the records delivered in each run, and ``n_findings`` counts the records reported as missing a body.
    """
    store = Store(spark, data_dir)
    output_dir = output_folder(spark, output)
    findings = FindingsTable(
        f"{output_dir}/findings", "record_id STRING", ["record_id"]
    )

    def run_attempt(
        handler: Callable[[Batch], Response], crash_hook: Callable[[int], None] | None
    ) -> DeploymentReport:
        return run_deployment(
            store.table("job_settings"),
            store.ledger(),
            store.all_records(),
            lambda identity: FunctionProcessor(*identity, handler),
            output_dir,
            as_of,
            findings=findings,
            before_settling=crash_hook,
        )

    with suppress(_SimulatedCrash):
        run_attempt(samples.find_missing_bodies_or_stall, _crash_when_idle)
    report = run_attempt(samples.find_missing_bodies, None)
    is_second_run = (
        f"revision = {report.delivery.revision}"
        if report.delivery.n_intervals
        else "false"
    )
    metric_dfs = [
        report.ledger.read().select(*WORK_KEY),
        report.recovered().selectExpr(
            *WORK_KEY,
            "processed",
            "if(data_type = 'EVENTS', n_events, n_messages) AS n",
        ),
        report.calls().selectExpr(*WORK_KEY, "n_records", f"{is_second_run} AS again"),
        findings.read(spark).select(*WORK_KEY, "record_id"),
    ]
    return (
        union_all(metric_dfs)
        .groupBy("job_id", "interval_start")
        .agg(
            F.expr("count_if(processed) = 0 AS halted"),
            F.expr("max(n) AS n_saved"),
            F.expr("sum(if(NOT again, n_records, 0)) AS n_run1"),
            F.expr("sum(if(again, n_records, 0)) AS n_run2"),
            F.expr("count(record_id) AS n_findings"),
        )
    )


def quarantine_poison_records(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReplaySettings = MESSAGE_BACKFILL,
    processor: Processor = samples.StrictReader("strict-reader", "1.0"),
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Run a replay that quarantines poison messages, and list the outcome of each message.

    Failed batches are bisected to isolate the poison messages, which are written in full to ``quarantine``.
    The processor must emit a receipt for each ``accepted`` message, using the default processor's schema.
    """
    messages = Store(spark, data_dir).records(MESSAGES)
    output_dir = output_folder(spark, output)
    receipts = FindingsTable(
        f"{output_dir}/accepted", samples.StrictReader.FINDINGS, MESSAGES.ids
    )
    quarantine = Quarantine(f"{output_dir}/quarantine")
    replay = Replay(
        spark,
        settings,
        processor,
        output_dir,
        kind=MESSAGES,
        findings=receipts,
        quarantine=quarantine,
    )
    replay.run(messages, as_of)
    batch_key = "interval_start", "batch_no"
    return union_all(
        [
            receipts.read(spark).selectExpr(
                *MESSAGES.ids, *batch_key, "'ACCEPTED' AS outcome", "accepted_no"
            ),
            quarantine.read(messages, MESSAGES).selectExpr(
                "record_id.*", *batch_key, "'QUARANTINED' AS outcome"
            ),
        ]
    )


def retry_quarantined_records(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReplaySettings = MESSAGE_BACKFILL,
    processor: Processor = samples.StrictReader("strict-reader", "1.0"),
    repaired: Processor = samples.LenientReader("strict-reader", "1.1"),
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Replay with a quarantine, then retry only the quarantined messages with the ``repaired`` processor.

    Returns each of them with the version that released it (``released_by``) or the ``error`` it still causes.
    """
    messages = Store(spark, data_dir).records(MESSAGES)
    output_dir = output_folder(spark, output)
    receipts = FindingsTable(
        f"{output_dir}/accepted", samples.StrictReader.FINDINGS, MESSAGES.ids
    )
    options = {
        "findings": receipts,
        "quarantine": Quarantine(f"{output_dir}/quarantine"),
    }
    Replay(spark, settings, processor, output_dir, **options).run(messages, as_of)
    retries = QuarantineRetries(
        Replay(spark, settings, repaired, output_dir, **options), messages.schema
    )
    retries.run(as_of)
    return retries.status().select(
        "record_id.*", "record.ts", "n_retries", "released_by", "error"
    )
