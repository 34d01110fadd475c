"""Failure isolation and idempotency of jobs that write to external systems."""

from dataclasses import replace

import pytest

from backspool import FindingsTable, FunctionProcessor, Replay, Response, replay_table
from backspool.functions.time import HOUR
from backspool.jobs import recovery
from backspool.model import EVENTS, LEDGER_KEY, MESSAGES
from backspool.operators.delivery import with_report_columns
from backspool.plans import sync
from backspool.plans.deployment import DeploymentFailed, run_deployment
from backspool.processors import samples
from backspool.sources.revisions import KeyedTable
from backspool.sources.schemas import JOB_SETTINGS, LEDGER
from tests.builders import EVENING, SETTINGS, at, events, table, values
from tests.expected import connect


def test_processor_errors_fail_the_deployment_without_stopping_other_jobs(
    spark, folder
):
    def create_processor(identity):
        if identity.name == "unreachable":
            raise ConnectionError("no route")
        return FunctionProcessor(
            *identity,
            samples.ack_last if identity.name == "sound" else lambda batch: 1 / 0,
        )

    common_fields = "EVENTS", "2021-06-16T12:00:00Z", "2021-06-16T14:30:00Z"
    jobs = [
        (job_id, name, name, "1", *common_fields)
        for job_id, name in enumerate(["unreachable", "sound", "raising"])
    ]
    with pytest.raises(
        DeploymentFailed, match="job 0: ConnectionError.*job 2: ZeroDivisionError"
    ) as exc_info:
        settings_df = table(spark, JOB_SETTINGS, jobs)
        ledger_df = table(spark, LEDGER, [])
        run_deployment(
            settings_df,
            ledger_df,
            {EVENTS: events(spark)},
            create_processor,
            folder,
            EVENING,
        )
    final_ledger_df = exc_info.value.report.ledger.read()
    assert values(final_ledger_df.filter("job_id = 1"), "processed", "n_events") == [
        (True, 0),
        (True, 2),
        (True, 5),
    ]
    assert values(final_ledger_df.filter("job_id = 2"), "processed") == [
        False,
        False,
        True,
    ]


def test_arbitrary_payload_reaches_processor_and_quarantine_unchanged(spark, folder):
    df = table(
        spark,
        "id INT, ts TIMESTAMP, flip BOOLEAN",
        [(1, at("12:10"), False), (1, at("12:10"), True), (2, None, True)],
    )
    df = df.selectExpr(
        "id",
        "ts",
        "if(flip, map('b', 2, 'a', 1), map('a', 1, 'b', 2)) AS tags",
        """array(struct(parse_json('{"deep": [1]}') AS extra)) AS extras""",
        "'my own' AS rejection_reason",
    )

    def report_payload(batch):
        (row,) = batch.records.to_pylist()
        is_intact = b"deep" in row["extras"][0]["extra"]["metadata"]
        return Response(
            report={
                "tags": dict(row["tags"]),
                "own": row["rejection_reason"],
                "intact": is_intact,
            }
        )

    for as_of in (EVENING, EVENING + 2 * HOUR):
        report = replay_table(
            df,
            "ts",
            ["id"],
            SETTINGS,
            FunctionProcessor("audit", "1.0", report_payload),
            folder,
            as_of,
        )
    calls_df = with_report_columns(
        report.responses(), "tags MAP<STRING, INT>, own STRING, intact BOOLEAN"
    )
    assert values(calls_df, "tags.a", "tags.b", "own", "intact") == [
        (1, 2, "my own", True)
    ]
    quarantine_df = spark.read.parquet(f"{folder}/quarantine")
    assert values(quarantine_df, "id", "rejection_reason", "_rejection_reason") == [
        (2, "my own", "NO_TIME")
    ]


def test_findings_are_deduplicated_and_independent_of_split_size(spark, folder):
    rows = [
        ("A", "IN", sequence, at(f"12:0{minute}"))
        for minute, sequence in enumerate([5, 6, 4, 7, 1])
    ]
    messages_df = table(
        spark,
        "session_alias STRING, direction STRING, sequence BIGINT, ts TIMESTAMP",
        rows * 2,
    )
    findings = FindingsTable(
        f"{folder}/findings", samples.SequenceChecker.FINDINGS, MESSAGES.ids
    )
    settings = replace(SETTINGS, data_type="MESSAGES")
    checker = samples.SequenceChecker("check", "1")
    for leg_records, as_of in [(2, EVENING), (100, EVENING + 2 * HOUR)]:
        report = Replay(
            spark, settings, checker, folder, findings=findings, leg_records=leg_records
        ).run(messages_df, as_of)
        assert report.passes[0].n_completed == 3
        assert values(
            findings.read(spark), "batch_no", "sequence", "previous_sequence", "n_seen"
        ) == [(1, 4, 6, 3), (2, 1, 7, 5)]


def test_sync_is_idempotent_across_failures_and_reruns(spark, folder, monkeypatch):
    ledger = KeyedTable(spark, f"{folder}/ledger", LEDGER, LEDGER_KEY)
    destination = sync.Destination(f"{folder}/copy")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(sync, "complete_intervals", lambda *args: 1 / 0)
        sync.sync_table(events(spark), SETTINGS, EVENING, ledger, destination)
    assert values(ledger.read(), "processed") == [False] * 3

    assert [
        sync.sync_table(events(spark), SETTINGS, EVENING, ledger, destination)
        for _ in range(2)
    ] == [3, 0]
    sync.sync_table(
        events(spark, e09="12:20"), SETTINGS, EVENING + 2 * HOUR, ledger, destination
    )
    synced_rows = values(destination.read(events(spark)), "event_id", "n_deliveries")
    assert synced_rows == [*((f"e0{n}", 2) for n in range(1, 8)), ("e09", 1)]
    assert values(ledger.read(), "processed", "n_events") == [
        (True, 0),
        (True, 2),
        (True, 6),
    ]


def test_crashed_replay_redelivers_at_most_one_batch_per_interval(spark, sample_dir):
    burst_events = (
        connect(sample_dir)
        .sql(
            """SELECT DISTINCT epoch_us(start_ts) AS micros, event_id, micros < epoch_us(TIMESTAMP '2024-03-04 14:15:00')
        FROM stored_events
        WHERE micros >= epoch_us(TIMESTAMP '2024-03-04 13:30:00') AND micros < epoch_us(TIMESTAMP '2024-03-04 14:30:00')
        ORDER BY ALL"""
        )
        .fetchall()
    )
    failed_batch = burst_events[
        (sum(before_cutoff for _, _, before_cutoff in burst_events) - 1) // 300 * 300 :
    ][:300]

    result_df = recovery.replay_with_durable_acks(spark, sample_dir)
    assert (
        values(result_df, "processed AND n_events = n_received AND n_repeated <= 300")
        == [True] * 47
    )
    assert values(result_df.dropna(), "resumed_at_id", "n_repeated") == [
        (failed_batch[0][1], len(failed_batch))
    ]
