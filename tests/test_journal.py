"""Recovery from a crashed pass, on a local directory and on storage that only Spark can access."""

import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from backspool import (
    EVENTS,
    MESSAGES,
    FindingsTable,
    FunctionProcessor,
    Replay,
    Response,
    Tail,
)
from backspool.functions.time import HOUR, MINUTE
from backspool.jobs import recovery
from backspool.jobs.catalog import expected_sql
from backspool.plans import journal
from backspool.plans.deployment import run_deployment
from backspool.processors import samples
from backspool.sources.schemas import JOB_SETTINGS, LEDGER
from tests.builders import (
    EVENING,
    MESSAGE_SETTINGS,
    SETTINGS,
    acknowledging,
    at,
    events,
    numbered_messages,
    table,
    values,
)
from tests.expected import assert_matches_sql


def make_emitting_processor(column: str, dies_at=None) -> FunctionProcessor:
    """Build a processor that acks whole batches and emits their ``column`` values as findings.

    It crashes the task when those values include ``dies_at``.
    """

    def process_batch(batch):
        column_values = batch.records[column].to_pylist()
        if dies_at in column_values:
            raise SystemExit
        return Response(
            batch.id_at(-1), findings=[{"seen": str(value)} for value in column_values]
        )

    return FunctionProcessor("audit", "1.0", process_batch)


def crash(n_running: int) -> None:
    raise ConnectionError("cluster lost")


def test_detects_whether_tasks_have_write_access(spark, folder, spark_only_folder):
    assert journal.tasks_can_write(spark, folder)
    assert not journal.tasks_can_write(spark, spark_only_folder)


def test_completed_message_intervals_are_not_resent_after_mid_wave_crash(spark, folder):
    messages_df = numbered_messages(spark, range(14))
    findings = FindingsTable(f"{folder}/found", "seen STRING", ["seen"])
    with pytest.raises(PythonException):
        Replay(
            spark,
            MESSAGE_SETTINGS,
            make_emitting_processor("sequence", dies_at=10),
            folder,
            findings=findings,
        ).run(messages_df, EVENING)
    assert findings.read(spark).isEmpty()

    replay = Replay(
        spark,
        MESSAGE_SETTINGS,
        make_emitting_processor("sequence"),
        folder,
        findings=findings,
    )
    restart_report = replay.run(messages_df, EVENING + MINUTE)
    recovered_df = replay.ledger.read(restart_report.passes[0].revision - 1)
    assert values(
        recovered_df,
        "interval_start",
        "processed",
        "n_messages",
        "last_messages[0].sequence",
    ) == [
        (at("12:00"), True, 6, 5),
        (at("13:00"), False, 4, 9),
        (at("14:00"), False, 0, None),
    ]
    assert values(
        restart_report.summary(),
        "interval_start",
        "n_sent",
        "n_messages",
        "last_update",
    ) == [
        (at("12:00"), 0, 6, EVENING),
        (at("13:00"), 6, 6, EVENING + MINUTE),
        (at("14:00"), 2, 2, EVENING + MINUTE),
    ]
    assert values(findings.read(spark), "int(seen)") == list(range(14))


def test_findings_are_saved_with_each_event_ack_even_if_recovery_crashes(
    spark, folder, monkeypatch
):
    findings = FindingsTable(f"{folder}/found", "seen STRING", ["seen"])
    with pytest.raises(PythonException):
        Replay(
            spark,
            SETTINGS,
            make_emitting_processor("event_id", dies_at="e05"),
            folder,
            findings=findings,
        ).run(events(spark), EVENING)
    replay = Replay(
        spark, SETTINGS, make_emitting_processor("event_id"), folder, findings=findings
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(journal, "make_folder", lambda spark, path: crash(0))
        replay.run(events(spark), EVENING)

    restart_report = replay.run(events(spark), EVENING)
    assert values(restart_report.responses(), "first_id") == ["e05", "e06"]
    assert values(restart_report.ledger(), "processed", "n_events") == [
        (True, 0),
        (True, 2),
        (True, 5),
    ]
    assert values(findings.read(spark), "seen") == [f"e0{n}" for n in range(1, 8)]


def test_completed_pass_cleans_up_its_journal(spark, folder):
    Replay(spark, SETTINGS, acknowledging(), folder).run(events(spark), EVENING)
    assert not list(Path(folder, "journal").glob("*/*"))


def test_spark_saves_completed_intervals_and_splits_when_tasks_cannot_write(
    spark, spark_only_folder
):
    findings = FindingsTable(f"{spark_only_folder}/found", "seen STRING", ["seen"])

    def run_replay(processor):
        replay = Replay(
            spark,
            SETTINGS,
            processor,
            spark_only_folder,
            findings=findings,
            save_every=2,
        )
        return replay.run(events(spark), EVENING)

    with pytest.raises(PythonException):
        run_replay(make_emitting_processor("event_id", dies_at="e05"))
    restart_report = run_replay(make_emitting_processor("event_id"))
    assert values(restart_report.responses(), "first_id") == ["e05"]
    assert values(restart_report.ledger(), "processed", "n_events") == [
        (True, 0),
        (True, 2),
        (True, 5),
    ]
    assert values(findings.read(spark), "seen") == [f"e0{n}" for n in range(1, 8)]


def test_interval_saved_by_spark_is_recovered_after_wave_failure(
    spark, tmp_path, spark_only_folder
):
    def crash_after_other_interval_saved(batch):
        if batch.interval_start.hour == 13:
            deadline = time.monotonic() + 60
            while (
                not any(tmp_path.glob("state/responses/*/*/*/*.parquet"))
                and time.monotonic() < deadline
            ):
                time.sleep(0.05)
            raise SystemExit
        return samples.ack_last(batch)

    messages_df = numbered_messages(spark, range(8))
    failing_processor = FunctionProcessor(
        "audit", "1.0", crash_after_other_interval_saved
    )
    with pytest.raises(PythonException):
        Replay(spark, MESSAGE_SETTINGS, failing_processor, spark_only_folder).run(
            messages_df, EVENING
        )
    restart_report = Replay(
        spark, MESSAGE_SETTINGS, acknowledging(), spark_only_folder
    ).run(messages_df, EVENING)
    assert values(
        restart_report.summary().filter("processed"), "n_messages", "n_sent"
    ) == [(0, 0), (2, 2), (6, 0)]


def test_tail_runs_on_spark_only_storage(spark, spark_only_folder):
    stored_df = events(spark).selectExpr("*", "start_ts AS stored_at")
    stored_df.write.parquet(f"{spark_only_folder}/store")
    stream_df = spark.readStream.schema(stored_df.schema).parquet(
        f"{spark_only_folder}/store"
    )
    tail = Tail(
        stream_df,
        replace(SETTINGS, end=None),
        acknowledging(),
        spark_only_folder,
        clock=lambda: at("16:00"),
    )
    tail.catch_up()
    assert values(tail.summary(), "processed", "n_events", "n_batches") == [
        (True, 0, 0),
        (True, 3, 2),
        (True, 5, 3),
    ]


def test_deployment_recovers_on_spark_only_storage(
    spark, awkward_dir, spark_only_folder
):
    result_df = recovery.recover_deployment_after_crash(
        spark, awkward_dir, output=spark_only_folder
    )
    assert_matches_sql(
        result_df, expected_sql(recovery.recover_deployment_after_crash), awkward_dir
    )


def test_jobs_sharing_a_processor_recover_independently(spark, folder):
    time_fields = "2021-06-16T12:00:00Z", "2021-06-16T14:30:00Z", "PT1H"
    # The last job treats every completed interval as immediately stale.
    jobs = [
        (1, "twin", "audit", "1", "EVENTS", *time_fields, 2),
        (2, "twin", "audit", "1", "EVENTS", *time_fields, 3),
        (3, "twin", "audit", "1", "MESSAGES", *time_fields, 2, None, None, -5),
    ]
    tables = {EVENTS: events(spark), MESSAGES: numbered_messages(spark, range(3))}

    def time_out_at_e05(batch):
        if batch.id_at(-1) == "e05":
            raise TimeoutError
        return samples.ack_last(batch)

    def run_jobs(process_batch, as_of=EVENING, **options):
        settings_df = table(spark, JOB_SETTINGS, jobs)
        ledger_df = table(spark, LEDGER, [])
        processor = FunctionProcessor("audit", "1", process_batch)
        return run_deployment(
            settings_df,
            ledger_df,
            tables,
            lambda identity: processor,
            folder,
            as_of,
            **options,
        )

    with pytest.raises(ConnectionError):
        run_jobs(time_out_at_e05, before_settling=crash)
    restart_report = run_jobs(samples.ack_last)
    incomplete_df = restart_report.recovered().filter("NOT processed")
    assert values(incomplete_df, "job_id", "last_event.event_id", "n_events") == [
        (1, "e04", 4),
        (2, "e03", 3),
    ]
    assert values(restart_report.totals(), "job_id", "n_due", "n_new", "n_sent") == [
        (1, 1, 0, 1),
        (2, 1, 0, 2),
        (3, 0, 0, 0),
    ]
    completed_by_job = (
        restart_report.ledger.read()
        .filter("processed AND last_event IS NULL")
        .groupBy("job_id")
    )
    assert values(completed_by_job.sum("n_events", "n_messages")) == [
        (1, 7, 0),
        (2, 7, 0),
        (3, 0, 3),
    ]
    assert values(
        run_jobs(samples.ack_last, EVENING + 2 * HOUR).totals(), "n_sent"
    ) == [3, 7, 7]
