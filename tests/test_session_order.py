"""Tests that replays preserve per-session ordering and state across intervals, splits and runs."""

import random
from dataclasses import replace

import pytest

from backspool import (
    MESSAGES,
    FindingsTable,
    ReplayFailed,
    Response,
    SessionReplay,
    Tail,
)
from backspool.functions.time import HOUR, MINUTE
from backspool.processors import samples
from tests.builders import (
    EVENING,
    MESSAGE_SETTINGS,
    SETTINGS,
    StreamingInputDir,
    acknowledging,
    at,
    events,
    table,
    values,
)

SCHEMA = "session_alias STRING, direction STRING, sequence BIGINT, ts TIMESTAMP"
COLUMNS = "session_alias", "n_seen", "sequence", "previous_ts", "last_out_sequence"
SMALL_BATCH_SETTINGS = replace(MESSAGE_SETTINGS, batch_size=5)


def make_session_messages() -> list[tuple]:
    """Build message rows for four sessions.

    One is high-volume with tied timestamps, two have aliases that differ only by a trailing space,
    and one is idle from 13:00 to 14:00.
    """
    rng = random.Random(0)
    aliases = ["busy"] * 30 + ["a", "a "] * 4
    rows = [
        (
            alias,
            rng.choice(["IN", "OUT"]),
            2**60 - n,
            at("12:00") + 15 * rng.randrange(10) * MINUTE,
        )
        for n, alias in enumerate(aliases)
    ]
    return [
        *rows,
        *rows[:9],
        ("quiet", "OUT", 1, at("12:59")),
        ("quiet", "IN", 1, at("14:00")),
    ]


def reference_history(rows: list[tuple]) -> list[tuple]:
    history, session_states = [], {}
    for alias, direction, sequence, ts in sorted(
        set(rows), key=lambda row: (row[0], row[3], row[1], row[2])
    ):
        n_seen, previous_ts, last_out_sequence = session_states.get(
            alias, (0, None, None)
        )
        history.append((alias, n_seen + 1, sequence, previous_ts, last_out_sequence))
        session_states[alias] = (
            n_seen + 1,
            ts,
            sequence if direction == "OUT" else last_out_sequence,
        )
    return history


def make_history_processor(inject_fault=None):
    """Create a session history processor with optional fault injection.

    ``inject_fault`` is called on the first delivery of the second batch in the "busy" session's 13:00 interval.
    """

    class FaultInjectingProcessor(samples.SessionHistoryProcessor):
        def process(self, batch):
            response = super().process(batch)
            batch_key = (
                batch.id_at(0)["session_alias"],
                batch.interval_start.hour,
                batch.batch_no,
                batch.redelivery,
            )
            return (
                inject_fault(self)
                if inject_fault and batch_key == ("busy", 13, 1, False)
                else response
            )

    return FaultInjectingProcessor("history", "1", 1)


class ReplayHarness:
    def __init__(self, spark, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.history = FindingsTable(
            f"{folder}/history", samples.SessionHistoryProcessor.FINDINGS, MESSAGES.ids
        )

    def run(self, processor, now=EVENING, **options):
        replay = SessionReplay(
            self.spark,
            SMALL_BATCH_SETTINGS,
            processor,
            self.folder,
            findings=self.history,
            **options,
        )
        return replay.run(table(self.spark, SCHEMA, make_session_messages()), now)

    def assert_complete(self, report) -> None:
        assert values(self.history.read(self.spark), *COLUMNS) == reference_history(
            make_session_messages()
        )
        hourly_counts = [
            sum(row[3].hour == hour for row in set(make_session_messages()))
            for hour in (12, 13, 14)
        ]
        rows = values(
            report.ledger().filter("processed"), "interval_start", "n_messages"
        )
        assert [n_messages for _, n_messages in rows] == hourly_counts


def test_state_persists_across_runs_including_idle_sessions(spark, any_folder):
    harness = ReplayHarness(spark, any_folder)
    reports = [
        harness.run(make_history_processor(), now)
        for now in (at("14:00"), at("15:00"), EVENING, EVENING + 5 * HOUR)
    ]
    assert [report.passes[0].n_intervals for report in reports] == [1, 1, 1, 0]
    harness.assert_complete(reports[-1])


def test_batches_and_results_are_independent_of_split_size(
    spark, tmp_path, as_if_large
):
    batches = []
    for split_size in (15, 1000):
        harness = ReplayHarness(spark, str(tmp_path / str(split_size)))
        report = harness.run(make_history_processor(), leg_records=split_size)
        harness.assert_complete(report)
        responses_df = report.responses()
        batches.append(
            values(
                responses_df, "first_id.*", "interval_start", "batch_no", "n_records"
            )
        )
        assert (
            max(
                values(
                    responses_df.groupBy("wave", "first_id.session_alias").sum(),
                    "`sum(n_records)`",
                )
            )
            <= split_size
        )
    assert batches[0] == batches[1]


def test_session_rolls_back_to_saved_state_after_error(spark, folder):
    harness = ReplayHarness(spark, folder)
    with pytest.raises(ReplayFailed, match="ZeroDivisionError") as exc_info:
        harness.run(make_history_processor(lambda processor: 1 / 0), leg_records=15)
    assert values(
        exc_info.value.report.ledger().filter("processed"), "interval_start"
    ) == [at("12:00")]
    restart_report = harness.run(make_history_processor())
    assert set(values(restart_report.responses(), "first_id.session_alias")) == {"busy"}
    harness.assert_complete(restart_report)


def test_handshake_request_triggers_retry_within_same_run(spark, folder):
    harness = ReplayHarness(spark, folder)
    report = harness.run(
        make_history_processor(lambda processor: Response(handshake_required=True))
    )
    assert len(report.passes) == 2
    harness.assert_complete(report)


def test_crash_between_state_and_ledger_commits_does_not_redeliver_messages(
    spark, folder
):
    harness = ReplayHarness(spark, folder)
    with pytest.raises(ZeroDivisionError):
        harness.run(
            make_history_processor(),
            at("15:00"),
            before_settling=lambda n_running: 1 / 0,
        )
    restart_report = harness.run(make_history_processor())
    assert set(values(restart_report.responses(), "interval_start")) == {at("14:00")}
    harness.assert_complete(restart_report)


def test_unserializable_state_fails_run(spark, folder):
    class UnserializableStateProcessor(samples.SessionHistoryProcessor):
        def snapshot(self):
            return (item for item in super().snapshot())

    with pytest.raises(ReplayFailed, match="StateError") as exc_info:
        ReplayHarness(spark, folder).run(
            UnserializableStateProcessor("history", "1", 1)
        )
    assert values(exc_info.value.report.ledger(), "processed") == [False] * 3


def test_any_column_can_be_session_key_and_empty_intervals_complete(spark, folder):
    events_df = events(spark).selectExpr(
        "*", "nullif(int(right(event_id, 1)) % 2, 0) AS `odd one`"
    )
    replay = SessionReplay(spark, SETTINGS, acknowledging(), folder, session="odd one")
    assert values(
        replay.run(events_df.limit(0), at("14:00")).ledger(), "processed", "n_events"
    ) == [(True, 0)]
    assert values(
        replay.run(events_df, EVENING).responses(), "first_id", "n_records"
    ) == [("e06", 1), ("e07", 1)]
    assert values(replay.states.read(), "session", "cursor.event_id") == [
        ("", "e06"),
        ("1", "e07"),
    ]


def test_tail_restores_session_state_after_restart_and_drops_late_records(
    spark, folder, tmp_path
):
    input_dir = StreamingInputDir(
        spark, tmp_path / "inbox", f"{SCHEMA}, stored_at TIMESTAMP"
    )
    history = ReplayHarness(spark, folder).history
    settings = replace(SMALL_BATCH_SETTINGS, end=None, lag=10 * MINUTE)
    on_time_row = ("quiet", "IN", 8, at("13:05"))
    late_row = ("quiet", "OUT", 9, at("13:06"))
    stored_rows = [
        *((*row, row[3]) for row in make_session_messages()),
        (*on_time_row, at("14:10")),
        (*late_row, at("14:10:01")),
    ]
    for since, now in ((at("11:00"), at("13:20")), (at("13:20"), at("15:10"))):
        input_dir.add(*(row for row in stored_rows if since < row[4] <= now))
        options = {
            "session": "session_alias",
            "clock": lambda now=now: now,
            "findings": history,
        }
        Tail(
            input_dir.stream, settings, make_history_processor(), folder, **options
        ).catch_up()
    assert values(history.read(spark), *COLUMNS) == reference_history(
        [*make_session_messages(), on_time_row]
    )
