"""Tests for the replay lifecycle, using datasets small enough to verify by hand."""

import itertools
from dataclasses import replace
from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest

from backspool import (
    MESSAGES,
    FunctionProcessor,
    Identity,
    RecordKind,
    Replay,
    ReplayFailed,
    Response,
    SettingsError,
)
from backspool.functions.time import HOUR, MICROSECOND
from backspool.processors import samples
from tests.builders import (
    EVENING,
    SETTINGS,
    acknowledging,
    at,
    events,
    messages,
    make_scripted_processor,
    table,
    values,
)

MESSAGE_SETTINGS = replace(SETTINGS, data_type="MESSAGES")
STATE_COLUMNS = ("interval_start", "processed", "last_event.event_id", "n_events")
FINISHED_STATE_ROWS = [
    (at("12:00"), True, None, 5),
    (at("13:00"), True, None, 0),
    (at("14:00"), True, None, 2),
]


def sent(report) -> list[tuple]:
    return values(report.responses(), "pass_no", "first_id", "last_id")


@pytest.mark.parametrize(
    "change",
    [
        {"data_type": "events"},
        {"end": at("12:30")},
        {"end": at("09:00")},
        {"length": timedelta(0)},
        {"batch_size": 0},
        {"job_name": None},
        {"start": datetime(2021, 6, 16)},
    ],
)
def test_invalid_settings_are_rejected(change):
    with pytest.raises(SettingsError):
        replace(SETTINGS, **change)


@pytest.mark.parametrize(
    ("settings", "options"),
    [
        (replace(SETTINGS, stale_after=-HOUR), {}),
        (SETTINGS, {"leg_records": 0}),
        (SETTINGS, {"kind": MESSAGES}),
    ],
)
def test_invalid_replay_configuration_is_rejected(spark, folder, settings, options):
    with pytest.raises(SettingsError):
        Replay(spark, settings, acknowledging(), folder, **options)


def test_intervals_complete_without_acks_and_rerun_is_noop(spark, folder):
    def describe_batch(batch):
        return Response(
            report={"job": batch.job_name, "bodies": batch.records["body"].to_pylist()}
        )

    replay = Replay(
        spark, SETTINGS, FunctionProcessor("audit", "1.0", describe_batch), folder
    )
    first_report = replay.run(events(spark), EVENING)
    assert sent(first_report) == [
        (1, "e01", "e02"),
        (1, "e03", "e04"),
        (1, "e05", "e05"),
        (1, "e06", "e07"),
    ]
    assert '{"job": "test-job", "bodies": ["body of e05"]}' in values(
        first_report.responses(), "report"
    )
    assert values(first_report.ledger(), *STATE_COLUMNS) == FINISHED_STATE_ROWS
    assert (
        values(replay.ledger.read(first_report.passes[0].revision), "processed")
        == [False] * 3
    )

    revision = replay.ledger.latest_revision()
    assert sent(replay.run(events(spark), EVENING)) == []
    assert replay.ledger.latest_revision() == revision


def test_retry_resumes_after_last_valid_ack(spark, folder):
    responses = {
        0: Response("e01"),
        1: Response("e02"),
        2: Response("e05", handshake_required=True),
    }
    replay = Replay(spark, SETTINGS, make_scripted_processor(responses), folder)
    first_pass = replay.run_pass(events(spark), EVENING)
    # Two acks are ignored: e02 is not in batch 1 and e05 requests a handshake. The count includes all of batch 0.
    assert values(first_pass.intervals(), *STATE_COLUMNS, "outcome")[0] == (
        at("12:00"),
        False,
        "e01",
        2,
        "CONTINUE",
    )

    retry_report = replay.run(events(spark), EVENING)
    assert sent(retry_report) == [(1, "e02", "e03"), (1, "e04", "e05")]
    assert values(retry_report.ledger(), *STATE_COLUMNS) == FINISHED_STATE_ROWS


def test_new_version_reprocesses_all_records_and_preserves_old_ledger_rows(
    spark, folder
):
    events_df = events(spark).selectExpr(
        "*", "if(event_id = 'e03', 'Restart', NULL) AS event_type"
    )
    old_replay = Replay(
        spark,
        SETTINGS,
        samples.UpgradeOnRestartProcessor("audit", "1.0", "2.0"),
        folder,
    )
    old_report = old_replay.run(events_df, EVENING)
    assert (old_report.identity, old_report.new_identity) == (
        Identity("audit", "1.0"),
        Identity("audit", "2.0"),
    )

    new_report = Replay(spark, SETTINGS, acknowledging("2.0"), folder).run(
        events_df, EVENING
    )
    assert len(sent(new_report)) == 4
    assert values(new_report.ledger(), *STATE_COLUMNS) == FINISHED_STATE_ROWS
    assert values(old_report.ledger(), *STATE_COLUMNS) == [
        (at("12:00"), False, "e02", 2),
        *FINISHED_STATE_ROWS[1:],
    ]


def test_processor_error_fails_run_but_preserves_progress(spark, folder):
    replay = Replay(
        spark, SETTINGS, make_scripted_processor({1: OSError("disk full")}), folder
    )
    with pytest.raises(ReplayFailed, match="OSError: disk full") as exc_info:
        replay.run(events(spark), EVENING)
    assert values(exc_info.value.report.ledger(), *STATE_COLUMNS) == [
        (at("12:00"), False, "e02", 2),
        *FINISHED_STATE_ROWS[1:],
    ]

    restart_report = replay.run(events(spark), EVENING)
    assert sent(restart_report) == [(1, "e03", "e04"), (1, "e05", "e05")]
    assert values(restart_report.ledger(), *STATE_COLUMNS) == FINISHED_STATE_ROWS


@pytest.mark.parametrize(
    "answer", [None, Response(ack=7), Response(report={"odd": {1j}})]
)
def test_malformed_response_fails_run(spark, folder, answer):
    replay = Replay(
        spark, SETTINGS, FunctionProcessor("audit", "1.0", lambda batch: answer), folder
    )
    with pytest.raises(ReplayFailed):
        replay.run(events(spark), EVENING)


def test_retries_respect_delay_and_max_retries(spark, folder, monkeypatch):
    sleep_calls = []
    monkeypatch.setattr(
        "backspool.plans.replay.time", SimpleNamespace(sleep=sleep_calls.append)
    )
    processor = FunctionProcessor(
        "audit", "1.0", lambda batch: Response(handshake_required=True)
    )
    with pytest.raises(ReplayFailed, match="keeps asking"):
        Replay(spark, replace(SETTINGS, delay=HOUR), processor, folder).run(
            events(spark), EVENING, max_retries=2
        )
    assert sleep_calls == [3600, 3600]


def test_message_processor_restarts_are_unlimited(spark, tmp_path, folder):
    def restart_five_times(batch):
        n_restarts = len(list(tmp_path.glob("restart-*")))
        if batch.batch_no == 1 and n_restarts < 5:
            (tmp_path / f"restart-{n_restarts}").touch()
            return Response(handshake_required=True)
        return Response(batch.id_at(-1))

    processor = FunctionProcessor("recon", "1.0", restart_five_times)
    report = Replay(spark, MESSAGE_SETTINGS, processor, folder).run(
        messages(spark), EVENING
    )
    assert len(report.passes) == 6
    assert values(report.ledger(), "processed", "n_messages") == [
        (True, 0),
        (True, 0),
        (True, 5),
    ]


def test_messages_are_resent_from_interval_start_and_checkpointed_per_alias(
    spark, folder
):
    processor = make_scripted_processor({1: Response(handshake_required=True)})
    report = Replay(spark, MESSAGE_SETTINGS, processor, folder).run(
        messages(spark), EVENING
    )
    assert values(report.responses(), "pass_no", "running_count") == [
        (1, 2),
        (1, 4),
        (2, 2),
        (2, 4),
        (2, 5),
    ]
    assert values(report.ledger(), "n_messages", "inline(last_messages)") == [
        (5, "A", "IN", 2**60 + 1, at("12:00:03")),
        (5, "B", "OUT", 1, at("12:00:04")),
    ]


def test_lag_delays_interval_processing(spark, folder):
    replay = Replay(spark, SETTINGS, acknowledging(), folder)
    for now, expected_ends in [
        ("12:30", []),
        ("14:59:59", ["13:00"]),
        ("15:00", ["13:00", "14:00"]),
    ]:
        assert values(replay.run(events(spark), at(now)).ledger(), "interval_end") == [
            *map(at, expected_ends)
        ]


@pytest.mark.parametrize(("end", "n_counted"), [(SETTINGS.end, 6), (None, 5)])
def test_only_bounded_runs_reprocess_stale_intervals_for_late_records(
    spark, folder, end, n_counted
):
    replay = Replay(spark, replace(SETTINGS, end=end), acknowledging(), folder)
    replay.run(events(spark), EVENING)
    with_late_event_df = events(spark, e09="12:20")
    assert sent(replay.run(with_late_event_df, EVENING + HOUR)) == []
    report = replay.run(with_late_event_df, EVENING + HOUR + MICROSECOND)
    assert values(report.ledger(), *STATE_COLUMNS)[0] == (
        at("12:00"),
        True,
        None,
        n_counted,
    )


def test_extended_end_resumes_after_truncated_interval(spark, folder):
    Replay(spark, SETTINGS, acknowledging(), folder).run(events(spark), EVENING)
    extended_replay = Replay(
        spark, replace(SETTINGS, end=at("16:00")), acknowledging(), folder
    )
    report = extended_replay.run(events(spark), EVENING)
    assert values(report.intervals(), "interval_start", "interval_end", "n_sent") == [
        (at("14:30"), at("15:30"), 1),
        (at("15:30"), at("16:00"), 0),
    ]


def test_registered_bounds_extend_ledger_without_overlap(spark, folder):
    replay = Replay(spark, SETTINGS, acknowledging(), folder)
    for split_points in (["12:00", "12:20"], ["12:00", "12:10", "12:40"]):
        bounds = list(itertools.pairwise(map(at, split_points)))
        replay.register(
            table(spark, "interval_start TIMESTAMP, interval_end TIMESTAMP", bounds),
            EVENING,
        )
    assert values(
        replay.run(events(spark), EVENING).ledger(), "interval_end", "n_events"
    ) == [
        (at("12:20"), 3),
        (at("12:40"), 1),
        (at("13:40"), 1),
        (at("14:30"), 2),
    ]


@pytest.mark.parametrize("ids", [("job_id",), ("a name.with dots", "job_id", "seen")])
def test_custom_record_kind_resumes_by_its_id_columns(spark, folder, ids):
    rows = [
        (at("12:05"), job_id, "x", at("12:00:00.000001"))
        for job_id in (9, 10, 11, 100, 1000)
    ]
    schema = "interval_start TIMESTAMP, job_id BIGINT, `a name.with dots` STRING, seen TIMESTAMP"
    kind = RecordKind("EVENTS", "interval_start", ids)
    processor = make_scripted_processor({1: Response(handshake_required=True)})
    report = Replay(spark, SETTINGS, processor, folder, kind=kind).run(
        table(spark, schema, rows), EVENING
    )
    assert values(report.responses().filter("pass_no = 2"), "acked.job_id") == [
        100,
        1000,
    ]
    assert values(report.ledger(), "sum(n_events)") == [5]
