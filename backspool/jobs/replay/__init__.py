"""End-to-end replay jobs: deliver records to a processor and write the ``ledger`` and ``responses`` tables.

The default processors make each job a dry run that measures what would be delivered.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backspool.functions.sessions import count_aliases
from backspool.functions.time import HOUR, instant
from backspool.jobs.defaults import (
    AS_OF,
    EVENT_BACKFILL,
    MESSAGE_BACKFILL,
    START,
    output_folder,
)
from backspool.model import BOUNDS, EVENTS, KINDS, LEDGER_KEY, MESSAGES, PROCESSOR_KEY
from backspool.operators import job_settings
from backspool.operators.delivery import with_report_columns
from backspool.operators.feed import WIRE_EVENTS, first_valid_records
from backspool.operators.rows import union_all
from backspool.operators.sizing import split_heavy_intervals
from backspool.operators.waves import SplitSize
from backspool.plans.any_table import replay_table
from backspool.plans.deployment import run_deployment
from backspool.plans.findings import FindingsTable
from backspool.plans.replay import Replay
from backspool.plans.session_order import SessionReplay
from backspool.plans.sync import Destination, sync_table
from backspool.processors import (
    FunctionProcessor,
    Identity,
    Processor,
    sample_program,
    samples,
)
from backspool.processors.external import PYTHON_PLACEHOLDER, ExternalProcessor
from backspool.session import map_concurrently
from backspool.settings import ReplaySettings
from backspool.sources.revisions import KeyedTable
from backspool.sources.schemas import LEDGER
from backspool.sources.scratch import materialize
from backspool.sources.store import Store

_BODY_BYTES = "bigint(get_json_object(report, '$.body_bytes'))"


def _make_ack_processor(identity: Identity) -> Processor:
    return FunctionProcessor(*identity, samples.ack_last)


def _resume_replay(
    store: Store,
    settings: ReplaySettings,
    processor: Processor,
    as_of: datetime,
    output: str | None,
) -> DataFrame:
    """Resume from a copy of the stored ledger and return the job's intervals with the ``action`` taken on each."""
    replay = Replay(
        store.spark, settings, processor, output_folder(store.spark, output)
    )
    replay.ledger.seed(store.ledger())
    report = replay.run(store.records(replay.kind), as_of)
    actions = report.passes[0].intervals().select("interval_start", "action")
    summary = report.summary(first_sent_id="min_by(first_id, batch_no)")
    return summary.join(actions, "interval_start", "left").fillna({"action": "KEPT"})


def replay_events_bounded(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReplaySettings = EVENT_BACKFILL,
    processor: Processor = FunctionProcessor("audit", "1.0", samples.weigh_bodies),
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Backfill a range of events to a processor and return the ledger with batch metrics per interval."""
    replay = Replay(
        spark, settings, processor, output_folder(spark, output), kind=EVENTS
    )
    report = replay.run(Store(spark, data_dir).records(EVENTS), as_of)
    return report.summary(heaviest=f"max({_BODY_BYTES})").selectExpr(
        *BOUNDS,
        "processed",
        "last_update",
        "last_event.event_id AS cursor_event_id",
        "n_events",
        "n_batches",
        "coalesce(heaviest, 0) AS max_batch_bytes",
    )


def replay_messages_bounded(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReplaySettings = MESSAGE_BACKFILL,
    processor: Processor = FunctionProcessor("recon", "1.0", samples.ack_last_traffic),
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Backfill a range of messages to a processor and return the ledger's per-session checkpoints."""
    replay = Replay(
        spark, settings, processor, output_folder(spark, output), kind=MESSAGES
    )
    report = replay.run(Store(spark, data_dir).records(MESSAGES), as_of)
    return report.ledger().selectExpr(
        *BOUNDS, "processed", "n_messages", "inline(last_messages)"
    )


def resume_event_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReplaySettings = EVENT_BACKFILL,
    processor: Processor = _make_ack_processor(Identity("audit", "1.0")),
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Resume an event replay from the stored ledger, processing unfinished, stale and new intervals."""
    return _resume_replay(
        Store(spark, data_dir), settings, processor, as_of, output
    ).select(
        *BOUNDS,
        "action",
        "n_sent",
        "n_batches",
        "first_sent_id",
        "n_events",
        "last_update",
    )


def resume_message_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReplaySettings = replace(MESSAGE_BACKFILL, end=AS_OF + 12 * HOUR),
    processor: Processor = _make_ack_processor(Identity("recon", "1.0")),
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Resume a message replay from the stored ledger, deferring intervals whose lag has not elapsed."""
    return _resume_replay(
        Store(spark, data_dir), settings, processor, as_of, output
    ).select(
        *BOUNDS,
        "action",
        "n_sent",
        "n_batches",
        "n_messages",
        count_aliases("last_messages").alias("n_sessions"),
    )


def catch_up_in_passes(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReplaySettings = ReplaySettings("audit-next", START),
    processor: Processor = _make_ack_processor(Identity("audit", "2.0")),
    max_intervals: int = 8,
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Process a processor version's backlog in passes of up to ``max_intervals``, committing after each."""
    store = Store(spark, data_dir)
    replay = Replay(spark, settings, processor, output_folder(spark, output))
    replay.ledger.seed(store.ledger())
    report = replay.run(store.records(replay.kind), as_of, max_intervals=max_intervals)
    # The run ends with an empty backlog, so the backlog after a pass equals the total completed by later passes.
    completed_counts = [pass_report.n_completed for pass_report in report.passes]
    backlog_after_pass = [
        sum(completed_counts[i:]) for i in range(len(completed_counts) + 1)
    ]
    return report.intervals().select(
        *BOUNDS,
        "pass_no",
        "n_sent",
        "n_batches",
        F.lit(backlog_after_pass)[F.col("pass_no")].cast("long").alias("n_owed_after"),
    )


def replay_split_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReplaySettings = MESSAGE_BACKFILL,
    processor: Processor = _make_ack_processor(Identity("recon", "1.0")),
    n_shares: int = 1000,
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Backfill after bisecting skewed intervals, so that traffic bursts are delivered in parallel."""
    replay = Replay(spark, settings, processor, output_folder(spark, output))
    records = Store(spark, data_dir).records(replay.kind)
    intervals = split_heavy_intervals(
        records,
        replay.kind,
        settings.grid,
        min_limit=settings.batch_size,
        n_shares=n_shares,
    )
    replay.register(intervals, as_of)
    return (
        replay.run(records, as_of)
        .summary()
        .select(*BOUNDS, "processed", "n_sent", "n_batches")
    )


def validate_job_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults to the deployed jobs' settings and validate them before any data is delivered."""
    validated = job_settings.validate_job_settings(
        Store(spark, data_dir).table("job_settings")
    )
    return validated.select("job_id", "error", *job_settings.RESOLVED_COLUMNS)


def run_configured_jobs(
    spark: SparkSession,
    data_dir: str,
    *,
    processor_for: Callable[[Identity], Processor] = _make_ack_processor,
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Run one pass of every valid deployed job with its own settings, and return delivery totals per job.

    A processor failure does not stop the other jobs; ``DeploymentFailed`` is raised once they have finished.
    """
    store = Store(spark, data_dir)
    return run_deployment(
        store.table("job_settings"),
        store.ledger(),
        store.all_records(),
        processor_for,
        output_folder(spark, output),
        as_of,
    ).totals()


def replay_any_table(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "events",
    time_column: str = "ts",
    id_columns: Sequence[str] = ("event_id",),
    settings: ReplaySettings = ReplaySettings(
        "table-backfill",
        datetime(2024, 1, 2, 0, 30, tzinfo=UTC),
        datetime(2024, 1, 28, 17, tzinfo=UTC),
        length=6 * HOUR,
        batch_size=25,
    ),
    processor: Processor = _make_ack_processor(Identity("audit", "1.0")),
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Replay any timestamped table, ordered by its time and ID columns, and list the batches sent.

    Rows that cannot be ordered or acked are written to ``quarantine`` instead.
    """
    df = Store(spark, data_dir).table(table)
    report = replay_table(
        df,
        time_column,
        id_columns,
        settings,
        processor,
        output_folder(spark, output),
        as_of,
    )
    batches = report.responses().join(report.ledger().select(*BOUNDS), "interval_start")
    return batches.selectExpr(
        *BOUNDS,
        "batch_no",
        "bigint(n_records) AS n_records",
        "last_id",
        f"n_records = {settings.batch_size} AS is_full",
        "running_count",
    )


def replay_from_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReplaySettings = EVENT_BACKFILL,
    processor: Processor = FunctionProcessor("audit", "1.0", samples.count_failures),
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Replay events directly from the raw feed, ordered by nanosecond timestamp, and list the batches sent."""
    events = first_valid_records(Store(spark, data_dir).table("feed_envelopes"), EVENTS)
    replay = Replay(
        spark, settings, processor, output_folder(spark, output), kind=WIRE_EVENTS
    )
    report = replay.run(materialize(events, "events").read(), as_of)
    return with_report_columns(report.responses(), "n_failed BIGINT").selectExpr(
        "interval_start",
        "batch_no",
        "bigint(n_records) AS n_records",
        "first_id",
        "last_id",
        "n_failed",
    )


def collect_processor_findings(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReplaySettings = MESSAGE_BACKFILL,
    processor: Processor = samples.SequenceChecker("sequence-check", "1.0"),
    columns: str = samples.SequenceChecker.FINDINGS,
    key: Sequence[str] = MESSAGES.ids,
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Run a validation processor with per-interval state, and return the ``findings`` it wrote.

    The default processor detects out-of-sequence messages. For a custom processor, ``columns`` is the
    schema of its findings and ``key`` is their deduplication key.
    """
    output_dir = output_folder(spark, output)
    findings = FindingsTable(f"{output_dir}/findings", columns, key)
    replay = Replay(spark, settings, processor, output_dir, findings=findings)
    replay.run(Store(spark, data_dir).records(replay.kind), as_of)
    findings_df = findings.read(spark).drop("job_id", *PROCESSOR_KEY)
    record_columns = [
        name
        for name in (*replay.kind.ids, replay.kind.time)
        if name in findings_df.columns
    ]
    return findings_df.select(
        *record_columns, *findings_df.drop(*record_columns).columns
    )


def replay_in_session_order(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReplaySettings = replace(MESSAGE_BACKFILL, job_name="session-history"),
    restart_at: datetime = START + 14 * HOUR,
    leg_records: int = SplitSize().records,
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Replay each session's full history in order to a processor whose state persists across a restart.

    The first run delivers the intervals that end by ``restart_at``. The second resumes using only the persisted
    ledger and ``states``. Returns the processor's output for each message: the session's running message count,
    the previous message's timestamp, and the last outbound sequence number.
    """
    messages = Store(spark, data_dir).records(MESSAGES)
    output_dir = output_folder(spark, output)
    history = FindingsTable(
        f"{output_dir}/history", samples.SessionHistoryProcessor.FINDINGS, MESSAGES.ids
    )
    for run_no, run_time in enumerate(
        [min(restart_at + settings.lag, as_of), as_of], start=1
    ):
        processor = samples.SessionHistoryProcessor("session-history", "1.0", run_no)
        replay = SessionReplay(
            spark,
            settings,
            processor,
            output_dir,
            findings=history,
            leg_records=leg_records,
        )
        replay.run(messages, run_time)
    return history.read(spark).select(
        *MESSAGES.ids,
        "interval_start",
        "run_no",
        "n_seen",
        "previous_ts",
        "last_out_sequence",
    )


def sync_table_on_schedule(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReplaySettings = replace(MESSAGE_BACKFILL, job_name="message-sync"),
    run_times: Sequence[datetime] = (
        START + 15 * HOUR,
        START + 16 * HOUR,
        START + 34 * HOUR,
        AS_OF,
    ),
    output: str | None = None,
) -> DataFrame:
    """Sync the store to ``destination`` at each of ``run_times``, reading only the records stored by then.

    Returns the synced records with the run that first delivered each one and its delivery count.
    """
    records = Store(spark, data_dir).records(KINDS[settings.data_type])
    output_dir = output_folder(spark, output)
    ledger = KeyedTable(spark, f"{output_dir}/ledger", LEDGER, LEDGER_KEY)
    destination = Destination(f"{output_dir}/destination")
    for run_time in run_times:
        sync_table(
            records.filter(F.col("stored_at") <= instant(run_time)),
            settings,
            run_time,
            ledger,
            destination,
        )
    first_run = F.array_position(
        F.array(*map(instant, run_times)), F.col("synced_at")
    ).cast("int")
    columns = records.drop("stored_at").columns
    return destination.read(records).select(
        *columns, "interval_start", first_run.alias("first_run"), "n_deliveries"
    )


def replay_to_remote_processor(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ReplaySettings = EVENT_BACKFILL,
    command: Sequence[str] | None = None,
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Resume the event and message replays for an external processor, and checkpoint its responses.

    ``command`` starts the program (see :mod:`backspool.processors.external`); the default is the
    sample program running as audit 1.0.
    """
    command = command or [
        PYTHON_PLACEHOLDER,
        "-c",
        inspect.getsource(sample_program),
        "audit",
        "1.0",
    ]
    store = Store(spark, data_dir)
    output_dir = output_folder(spark, output)
    replays = [
        Replay(
            spark,
            replace(settings, data_type=k),
            ExternalProcessor(command),
            output_dir,
        )
        for k in KINDS
    ]
    replays[0].ledger.seed(store.ledger())
    reports = map_concurrently(
        spark, lambda replay: replay.run(store.records(replay.kind), as_of), replays
    )
    return (
        union_all(
            report.summary(n_acked="count(acked)", body_bytes=f"sum({_BODY_BYTES})")
            for report in reports
        )
        .fillna(0, ["n_acked", "body_bytes"])
        .withColumn("n_sessions", count_aliases("last_messages"))
        .select(
            "data_type",
            *BOUNDS,
            "processed",
            "n_sent",
            "n_batches",
            "n_acked",
            "body_bytes",
            "n_sessions",
        )
    )
