"""Tests for job output tables and the idempotency of reruns."""

import shutil
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest

from backspool import FunctionProcessor, RecordKind, Replay
from backspool.jobs import batches, feed, intervals, ledger, recovery, replay
from backspool.jobs.defaults import (
    AS_OF,
    AUDIT_CONSUMER,
    MESSAGE_BACKFILL,
    RECON_CONSUMER,
)
from backspool.model import EVENTS, LEDGER_KEY, MESSAGES
from backspool.operators.acks import resolve_acks
from backspool.operators.admission import validate_rows
from backspool.operators.ledger import consumer_filter
from backspool.operators.responses import union_call_logs, response_profile
from backspool.plans.deployment import run_deployment
from backspool.plans.landing import LandingZone
from backspool.processors import samples
from backspool.sources.revisions import KeyedTable
from backspool.sources.schemas import LEDGER
from backspool.sources.store import Store
from tests.builders import table, values


def assert_same_rows(left, right, columns=None):
    left, right = (df.select(*columns or left.columns) for df in (left, right))
    assert sorted(map(repr, left.toArrow().to_pylist())) == sorted(
        map(repr, right.toArrow().to_pylist())
    )


def add_missing_input_tables(
    output_dir: str, data_dir: str, written_table: str
) -> None:
    """Copy the tables the job did not write into its output directory so it can be used as job input."""
    shutil.copytree(
        data_dir,
        output_dir,
        ignore=shutil.ignore_patterns(f"{written_table}.*"),
        dirs_exist_ok=True,
    )


@pytest.mark.parametrize(
    "job",
    [
        ledger.register_intervals,
        ledger.reopen_intervals,
        ledger.merge_ledger_updates,
        ledger.complete_intervals,
    ],
)
def test_ledger_jobs_are_idempotent(spark, awkward_dir, tmp_path, job):
    first_output = str(tmp_path / "once")
    second_output = str(tmp_path / "twice")
    job(spark, awkward_dir, output=first_output)
    add_missing_input_tables(first_output, awkward_dir, "interval_ledger")
    job(spark, first_output, output=second_output)
    assert_same_rows(
        Store(spark, first_output).ledger(), Store(spark, second_output).ledger()
    )


@pytest.mark.parametrize(
    ("job", "kept_columns", "kept_rows"),
    [
        (
            ledger.save_event_checkpoints,
            ["processed", "last_messages", "n_messages"],
            "data_type != 'EVENTS'",
        ),
        (
            ledger.save_session_checkpoints,
            ["processed", "last_event", "n_events"],
            "data_type != 'MESSAGES'",
        ),
        (
            ledger.complete_intervals,
            ["interval_end", "last_messages"],
            "data_type = 'events'",
        ),
        (
            recovery.resweep_late,
            ["last_event", "last_messages", "n_messages"],
            "processor_name != 'recon'",
        ),
    ],
)
def test_ledger_jobs_preserve_unrelated_rows_and_columns(
    spark, awkward_dir, folder, job, kept_columns, kept_rows
):
    job(spark, awkward_dir, output=folder)
    before = Store(spark, awkward_dir).ledger()
    after = Store(spark, folder).ledger()
    assert not after.exceptAll(before).isEmpty()
    assert_same_rows(before, after, [*LEDGER_KEY, *kept_columns])
    assert_same_rows(before.filter(kept_rows), after.filter(kept_rows))


@pytest.mark.parametrize(
    ("job", "consumer"),
    [
        (replay.resume_event_replay, AUDIT_CONSUMER),
        (replay.resume_message_replay, RECON_CONSUMER),
    ],
)
def test_resume_completes_only_its_consumer_rows_and_is_idempotent(
    spark, awkward_dir, folder, job, consumer
):
    job(spark, awkward_dir, output=folder)
    after = KeyedTable(spark, f"{folder}/ledger", LEDGER, LEDGER_KEY).read()
    is_consumer = consumer_filter(consumer)
    assert_same_rows(
        Store(spark, awkward_dir).ledger().filter(~is_consumer),
        after.filter(~is_consumer),
    )
    assert all(values(after.filter(is_consumer), "processed"))
    assert set(values(job(spark, awkward_dir, output=folder), "action", "n_sent")) == {
        ("KEPT", 0)
    }


def test_landing_is_idempotent(spark, awkward_dir, folder):
    for _ in range(2):
        outcomes = feed.land_feed(spark, awkward_dir, output=folder)
    zone = LandingZone(spark, folder)
    for kind, name in [(EVENTS, "EVENT"), (MESSAGES, "MESSAGE")]:
        landed_df = outcomes.filter(f"outcome = 'LANDED' AND kind = '{name}'")
        assert_same_rows(zone.records(kind), landed_df, ["envelope_id"])
        assert (
            zone.records(kind).select(*kind.ids).distinct().count() == landed_df.count()
        )
    invalid_df = outcomes.filter("outcome IN ('NO_ID', 'BAD_TIME')")
    assert values(zone.quarantine(), "envelope_id", "reason") == values(
        invalid_df, "envelope_id", "outcome"
    )


def test_feed_merge_is_idempotent(spark, awkward_dir, folder):
    first_result = feed.merge_feed_into_store(spark, awkward_dir, output=folder)
    add_missing_input_tables(folder, awkward_dir, "stored_messages")
    second_result = feed.merge_feed_into_store(spark, folder)
    assert set(values(second_result, "origin")) == {"STORE"}
    assert_same_rows(first_result.drop("origin"), second_result)


def test_requests_contain_full_event_records(spark, awkward_dir, folder):
    batches.pack_batches(spark, awkward_dir, output=folder)
    packed_df = spark.read.parquet(f"{folder}/requests").selectExpr("inline(records)")
    in_range_ids = intervals.assign_interval(spark, awkward_dir).select("event_id")
    assert_same_rows(
        packed_df,
        Store(spark, awkward_dir)
        .records(EVENTS)
        .distinct()
        .join(in_range_ids, "event_id"),
    )


def test_every_consumer_is_planned_or_rejected(spark, awkward_dir, folder):
    planned = (
        intervals.interval_grid(spark, awkward_dir, output=folder)
        .select(*LEDGER_KEY[:3])
        .distinct()
    )
    rejected = spark.read.parquet(f"{folder}/rejected_ranges").select(*planned.columns)
    assert not rejected.isEmpty()
    assert_same_rows(
        planned.union(rejected),
        Store(spark, awkward_dir).ledger().select(*planned.columns).distinct(),
    )


def test_deployment_tracks_ledger_rows_per_job(spark, awkward_dir, folder, caplog):
    totals = replay.run_configured_jobs(spark, awkward_dir, output=folder)
    ledger_df = KeyedTable(
        spark, f"{folder}/ledger", f"job_id BIGINT, {LEDGER}", ["job_id", *LEDGER_KEY]
    ).read()
    processed_counts = ledger_df.filter("processed").groupBy("job_id").count()
    assert values(processed_counts) == values(
        totals.filter("n_due + n_new > 0"), "job_id", "n_due + n_new"
    )
    assert "is rejected: LENGTH" in caplog.text


def test_deployment_rerun_on_merged_ledger_delivers_nothing(
    spark, sample_dir, tmp_path
):
    store = Store(spark, sample_dir)

    def deploy(ledger_df, name):
        settings = store.table("job_settings")
        tables = store.all_records()
        return run_deployment(
            settings,
            ledger_df,
            tables,
            lambda identity: FunctionProcessor(*identity, samples.ack_last),
            str(tmp_path / name),
            AS_OF,
        )

    first_run = deploy(store.ledger(), "first")
    assert first_run.delivery.n_completed == first_run.delivery.n_intervals > 0
    assert (
        deploy(first_run.merged_into(store.ledger()), "second").delivery.n_intervals
        == 0
    )


def test_log_analysis_operators_accept_replay_call_log(spark, awkward_dir, folder):
    messages = Store(spark, awkward_dir).records(MESSAGES)
    processor = FunctionProcessor("recon", "1.0", samples.ack_half_and_restart_once)
    settings = replace(MESSAGE_BACKFILL, delay=timedelta(0))
    call_log = (
        Replay(spark, settings, processor, folder)
        .run(messages, AS_OF)
        .responses()
        .filter("pass_no = 1")
    )
    assert_same_rows(
        resolve_acks(call_log, messages, MESSAGES).drop("status"), call_log
    )
    assert values(
        response_profile(union_call_logs({MESSAGES: call_log})), "n_batches"
    ) == [call_log.count()]


def test_rejects_rows_with_null_timestamp_or_invalid_id(spark):
    # This wall-clock time does not exist in the tests' session time zone.
    ts = datetime(2024, 3, 10, 2, 30, 0, 1)
    rows = [
        (1, ts, None),
        (1, ts, None),
        (1, None, "a"),
        (2, ts, "a"),
        (2, ts, "b"),
        (None, ts, "a"),
    ]
    kind = RecordKind("EVENTS", "seen at", ("id",))
    accepted, rejected = validate_rows(
        table(spark, "id INT, `seen at` TIMESTAMP_NTZ, note STRING", rows), kind
    )
    assert values(accepted) == [(1, ts.replace(tzinfo=UTC), None)]
    assert values(rejected, "id", "rejection_reason") == [
        (None, "NO_ID"),
        (1, "NO_TIME"),
        (2, "AMBIGUOUS_ID"),
        (2, "AMBIGUOUS_ID"),
    ]


@pytest.mark.parametrize(
    ("time", "ids"), [("gone", ("id",)), ("id", ("ts",)), ("ts", ()), ("ts", ("tags",))]
)
def test_invalid_time_or_id_columns_raise_value_error(spark, time, ids):
    with pytest.raises(ValueError):
        validate_rows(
            table(spark, "id INT, ts TIMESTAMP, tags ARRAY<INT>", []),
            RecordKind("EVENTS", time, ids),
        )
