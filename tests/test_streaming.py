"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import shutil
import threading
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from backspool import Identity, Replay, ReplayFailed, Tail
from backspool.functions.time import HOUR, MICROSECOND, MINUTE
from backspool.jobs import streams
from backspool.jobs.catalog import expected_sql
from backspool.jobs.defaults import AS_OF
from backspool.model import EVENTS
from backspool.processors import samples
from backspool.sources.schemas import TABLES
from backspool.sources.scratch import scratch_root
from backspool.streaming.progress import live_checkpoints
from backspool.streaming.windows import closed_windows, live_windows
from tests.builders import (
    EVENING,
    SETTINGS,
    StreamingInputDir,
    acknowledging,
    at,
    make_scripted_processor,
    table,
    values,
)
from tests.expected import assert_matches_sql

OPEN = replace(SETTINGS, end=None, delay=timedelta(0))
EVENT_SCHEMA = "event_id STRING, start_ts TIMESTAMP, stored_at TIMESTAMP"
MESSAGE_SCHEMA = "session_alias STRING, direction STRING, sequence BIGINT, ts TIMESTAMP, stored_at TIMESTAMP"


@pytest.mark.parametrize(
    ("job", "source", "order"),
    [
        (streams.tail_events, "stored_events", "stored_at"),
        (streams.tail_messages, "stored_messages", "stored_at"),
        (streams.stream_closed_windows, "stored_messages", "stored_at"),
        (streams.stream_feed_records, "feed_envelopes", "envelope_id"),
        (streams.stream_windows, "stored_events", None),
        (streams.stream_late_records, "stored_messages", None),
        (streams.stream_event_checkpoints, "event_responses", None),
        (streams.stream_session_checkpoints, "message_responses", None),
        (streams.stream_ledger_upserts, "ledger_updates", None),
    ],
)
def test_incremental_runs_match_batch_result(
    spark, awkward_dir, tmp_path, folder, job, source, order
):
    data_dir = tmp_path / "data"
    shutil.copytree(
        awkward_dir, data_dir, ignore=shutil.ignore_patterns(f"{source}.parquet")
    )
    (data_dir / f"{source}.parquet").mkdir()
    rows = pq.read_table(f"{awkward_dir}/{source}.parquet")
    rows = rows.sort_by(order) if order else rows
    chunk_size = rows.num_rows // 3 + 1
    for offset in range(0, rows.num_rows, chunk_size):
        pq.write_table(
            rows.slice(offset, chunk_size),
            data_dir / f"{source}.parquet" / f"{offset}.parquet",
        )
        job_kwargs = {}
        if (
            job in (streams.tail_events, streams.tail_messages)
            and offset + chunk_size < rows.num_rows
        ):
            # as_of must be earlier than the arrival time of any row not yet written.
            job_kwargs = {
                "as_of": min(
                    rows["stored_at"][offset + chunk_size].as_py() - MICROSECOND, AS_OF
                )
            }
        result_df = job(spark, str(data_dir), output=folder, **job_kwargs)
    assert_matches_sql(result_df, expected_sql(job), awkward_dir)


@pytest.mark.parametrize("offset", [timedelta(0), 123 * MICROSECOND])
def test_window_closes_permanently_one_microsecond_after_deadline(
    spark, tmp_path, folder, offset
):
    input_dir = StreamingInputDir(spark, tmp_path / "inbox", MESSAGE_SCHEMA)
    deadline = at("14:00") + offset

    def collect_closed_window_counts() -> list:
        grid = replace(OPEN, start=OPEN.start + offset).grid
        return values(
            closed_windows(input_dir.stream, grid, HOUR, folder).drain(), "n_messages"
        )

    input_dir.add(
        ("A", "IN", 63, at("12:10"), deadline), ("A", "IN", 9, at("20:00"), deadline)
    )
    assert collect_closed_window_counts() == []
    # The message that closes the window has an event time before the grid start, so it is not counted.
    input_dir.add(
        ("A", "IN", 64, at("12:20"), deadline),
        ("B", "IN", 1, at("03:00"), deadline + MICROSECOND),
    )
    assert collect_closed_window_counts() == [2]
    input_dir.add(("A", "IN", 65, at("12:30"), at("12:31")))
    assert collect_closed_window_counts() == [2]


def test_running_query_keeps_output_table_up_to_date(spark, tmp_path, folder):
    input_dir = StreamingInputDir(spark, tmp_path / "inbox", EVENT_SCHEMA)
    job = live_windows(input_dir.stream, EVENTS, OPEN.grid, folder)
    query = job.start(every=timedelta(milliseconds=100))
    try:
        for event_id, expected in [("b", (1, "b")), ("a", (2, "b")), ("b", (2, "b"))]:
            input_dir.add((event_id, at("12:10"), EVENING))
            query.processAllAvailable()
            assert values(job.read(), "n_records", "last.event_id") == [expected]
    finally:
        query.stop()


def test_tail_delivers_once_at_deadline_without_new_input(spark, tmp_path, folder):
    input_dir = StreamingInputDir(spark, tmp_path / "inbox", EVENT_SCHEMA)

    def run_tail_at(now: str) -> list:
        tail = Tail(
            input_dir.stream, OPEN, acknowledging(), folder, clock=lambda: at(now)
        )
        tail.catch_up()
        return values(tail.summary(), "interval_start", "n_events", "n_sent")

    input_dir.add(("a", at("12:10"), at("12:11")), ("b", at("13:10"), at("13:11")))
    assert run_tail_at("13:59:59.999999") == []
    assert run_tail_at("14:00") == [(at("12:00"), 1, 1)]
    input_dir.add(("late", at("12:20"), at("14:30")), ("c", at("13:20"), at("15:00")))
    assert run_tail_at("15:00") == [(at("12:00"), 1, 1), (at("13:00"), 2, 2)]


def test_tail_derives_deadlines_from_existing_ledger(spark, tmp_path, folder):
    input_dir = StreamingInputDir(spark, tmp_path / "inbox", EVENT_SCHEMA)
    Replay(spark, SETTINGS, acknowledging(), folder).run(
        table(spark, EVENT_SCHEMA, []), at("15:30")
    )
    # The truncated backfill is followed by [14:30, 15:30) and, after the interval length changes, [15:30, 15:50).
    input_dir.add(("a", at("14:40"), at("16:30")), ("c", at("15:40"), at("16:30")))
    Tail(
        input_dir.stream, OPEN, acknowledging(), folder, clock=lambda: at("16:30")
    ).catch_up()
    assert set(Path(folder).glob("streams/*/held/**/*.parquet"))
    input_dir.add(
        ("late", at("15:10"), at("16:31")),
        ("d", at("15:41"), at("16:50")),
        ("later", at("15:42"), at("16:51")),
    )
    short_interval_tail = Tail(
        input_dir.stream,
        replace(OPEN, length=20 * MINUTE),
        acknowledging(),
        folder,
        clock=lambda: at("17:00"),
    )
    short_interval_tail.catch_up()

    summary_rows = values(
        short_interval_tail.summary(last="max(last_id)"),
        "interval_end",
        "n_sent",
        "last",
    )
    assert summary_rows[3:] == [(at("15:30"), 1, "a"), (at("15:50"), 2, "d")]
    assert not set(Path(folder).glob("streams/*/held/**/*.parquet"))


def test_reprocessed_micro_batch_is_counted_once(spark, tmp_path, folder):
    input_dir = StreamingInputDir(spark, tmp_path / "inbox", EVENT_SCHEMA)
    job = live_windows(input_dir.stream, EVENTS, OPEN.grid, folder)
    input_dir.add(("a", at("12:10"), EVENING), ("b", at("12:20"), EVENING))
    job.drain()
    # Simulate a crash between writing the micro-batch and recording it in the checkpoint's commit log.
    for commit_file in Path(folder, "checkpoint", "commits").glob("*0*"):
        commit_file.unlink()
    input_dir.add(("b", at("12:20"), EVENING), ("c", at("12:30"), EVENING))
    assert values(job.drain(), "n_records") == [3]


def test_triggers_clean_up_scratch_tables(spark, tmp_path, folder):
    input_dir = StreamingInputDir(spark, tmp_path / "inbox", TABLES["event_responses"])
    events_df = table(
        spark, EVENT_SCHEMA, [(f"e{n}", at("12:10"), EVENING) for n in range(3)]
    )
    job = live_checkpoints(input_dir.stream, events_df, EVENTS, folder)
    initial_paths = set(Path(scratch_root(spark)).glob("*"))
    for n in range(3):
        input_dir.add(("audit", "1.0", at("12:00"), n, f"e{n}", f"e{n}", 1, f"e{n}"))
        assert values(job.drain(), "cursor.event_id") == [f"e{n}"]
    assert set(Path(scratch_root(spark)).glob("*")) == initial_paths


def test_tail_buffers_only_undelivered_records(spark, tmp_path, folder):
    input_dir = StreamingInputDir(spark, tmp_path / "inbox", EVENT_SCHEMA)
    input_dir.add(
        ("delivered", at("12:10"), at("12:11")), ("waiting", at("13:10"), at("13:11"))
    )
    Tail(
        input_dir.stream, OPEN, acknowledging(), folder, clock=lambda: at("14:30")
    ).catch_up()
    buffered_files = map(str, Path(folder).glob("streams/*/held/**/*.parquet"))
    assert values(spark.read.parquet(*buffered_files), "event_id") == ["waiting"]


def test_tail_reports_processor_error_and_recovers(spark, tmp_path, folder):
    input_dir = StreamingInputDir(spark, tmp_path / "inbox", EVENT_SCHEMA)
    input_dir.add(
        *((event_id, at("12:10"), at("12:11")) for event_id in "abc"),
        ("d", at("14:30"), at("14:31")),
    )
    tail = Tail(
        input_dir.stream,
        OPEN,
        make_scripted_processor({1: OSError("down")}),
        folder,
        clock=lambda: at("14:40"),
    )
    with pytest.raises(ReplayFailed, match="down"):
        tail.catch_up()
    tail.catch_up()
    assert values(tail.summary(), "processed", "n_events", "n_sent") == [(True, 3, 4)]


def test_tail_stops_on_version_change_and_new_tail_replays_full_history(
    spark, tmp_path, folder
):
    input_dir = StreamingInputDir(
        spark, tmp_path / "inbox", f"{EVENT_SCHEMA}, event_type STRING"
    )
    input_dir.add(
        ("a", at("12:10"), at("12:11"), None),
        ("b", at("13:10"), at("13:11"), "Restart"),
    )
    clock = iter([at("14:00")] * 2 + [at("15:00")] * 9)
    old_tail = Tail(
        input_dir.stream,
        OPEN,
        samples.UpgradeOnRestartProcessor("audit", "1", "2"),
        folder,
        clock=clock.__next__,
    )
    old_tail.follow(threading.Event())
    assert old_tail.new_identity == Identity("audit", "2")

    new_tail = Tail(
        input_dir.stream, OPEN, acknowledging("2"), folder, clock=lambda: at("15:00")
    )
    new_tail.catch_up()
    assert values(new_tail.summary(), "processed", "n_events") == [(True, 1), (True, 1)]
    assert values(old_tail.summary(), "processed", "n_events") == [
        (False, 0),
        (True, 1),
    ]


def test_tail_stops_when_processor_identity_changes_without_handshake(
    spark, tmp_path, folder
):
    input_dir = StreamingInputDir(spark, tmp_path / "inbox", EVENT_SCHEMA)
    processor = acknowledging("1")
    tail = Tail(input_dir.stream, OPEN, processor, folder, clock=lambda: EVENING)
    processor.identity = Identity("audit", "2")
    tail.follow()
    assert tail.new_identity == processor.identity
    assert tail.replay.ledger.read().isEmpty()
