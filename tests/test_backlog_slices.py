"""Tests that a backlog is processed in bounded slices and that slicing and restarts do not affect the results."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from backspool import Tail
from backspool.functions.time import MINUTE
from backspool.jobs import streams
from backspool.jobs.catalog import expected_sql
from backspool.sources import files
from backspool.sources.store import FileFeed
from backspool.streaming import slices
from backspool.streaming.runner import StreamJob
from backspool.streaming.slices import Slicer
from tests.builders import SETTINGS, StreamingInputDir, acknowledging, at, values
from tests.expected import assert_matches_sql


@pytest.fixture
def die_after_a_slice(monkeypatch):
    """Make the next query fail once after processing a slice, either before or after committing that slice."""

    def inject_failure(after_commit: bool) -> None:
        def fail_on_commit(spark, path):
            monkeypatch.setattr(slices, "make_folder", files.make_folder)
            if after_commit:
                files.make_folder(spark, path)
            raise ConnectionError("cluster lost")

        monkeypatch.setattr(slices, "make_folder", fail_on_commit)

    return inject_failure


@pytest.mark.parametrize("as_feed", [True, False])
def test_slices_are_ordered_bounded_and_not_reprocessed_on_restart(
    spark, tmp_path, folder, die_after_a_slice, as_feed
):
    input_dir = StreamingInputDir(spark, tmp_path / "in box 100%", "position BIGINT")
    processed_slices = []
    file_counts = []
    for positions in (range(20, 30), [*range(9), 12], [*range(10, 20), None]):
        input_dir.add(*((position,) for position in positions))

    def process_slice(slice_df, max_position):
        processed_slices.append(values(slice_df))
        file_counts.append(len(slice_df.inputFiles()))
        assert processed_slices[-1][-1] == max_position

    slicer = Slicer(
        FileFeed(input_dir.stream) if as_feed else input_dir.stream,
        "position",
        folder,
        slice_records=6,
    )
    job = StreamJob(spark, slicer.writer(process_slice), folder, lambda: None)
    die_after_a_slice(after_commit=True)
    with pytest.raises(StreamingQueryException):
        job.drain()
    job.drain()
    assert sum(processed_slices, []) == sorted([*range(9), 12, *range(10, 30)])
    assert max(map(len, processed_slices)) <= 7
    assert not as_feed or max(file_counts) == 2


def test_tail_delivers_first_interval_before_reading_full_backlog(
    spark, tmp_path, folder, die_after_a_slice, monkeypatch
):
    input_dir = StreamingInputDir(
        spark,
        tmp_path / "inbox",
        "event_id STRING, start_ts TIMESTAMP, stored_at TIMESTAMP",
    )
    input_dir.add(
        *((f"e{n:02}", *[at("12:00") + 10 * n * MINUTE] * 2) for n in range(30))
    )

    def make_tail() -> Tail:
        settings = replace(SETTINGS, end=None)
        feed = FileFeed(input_dir.stream)
        return Tail(
            feed,
            settings,
            acknowledging(),
            folder,
            clock=lambda: at("18:00"),
            slice_records=15,
        )

    def list_buffer_dirs() -> set[Path]:
        return {
            path.parent for path in Path(folder).glob("streams/*/held/**/*.parquet")
        }

    die_after_a_slice(after_commit=True)
    with pytest.raises(StreamingQueryException):
        make_tail().catch_up()
    assert values(make_tail().summary(), "interval_start", "n_sent") == [
        (at("12:00"), 6)
    ]
    assert values(spark.read.parquet(*map(str, list_buffer_dirs())), "event_id") == [
        f"e{n:02}" for n in range(6, 15)
    ]

    # Simulate a restart in a new process, which reports the previous process's buffers but does not delete them.
    orphaned_dirs = list_buffer_dirs()
    monkeypatch.setattr(files, "_THIS_PROCESS", 1)
    restarted_tail = make_tail()
    restarted_tail.catch_up()
    assert (
        values(restarted_tail.summary(), "processed", "n_events", "n_sent")
        == [(True, 6, 6)] * 5
    )
    assert (
        list_buffer_dirs()
        == orphaned_dirs
        == set(map(Path, restarted_tail.spent_folders()))
    )


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (streams.tail_events, "stored_events"),
        (streams.tail_from_stored_ledger, "stored_events"),
        (streams.stream_closed_windows, "stored_messages"),
        (streams.stream_feed_records, "feed_envelopes"),
    ],
)
def test_sliced_job_matches_sql_when_a_slice_is_reprocessed(
    spark, awkward_dir, folder, die_after_a_slice, job, source
):
    records_per_slice = (
        spark.read.parquet(f"{awkward_dir}/{source}.parquet").count() // 3 + 1
    )
    die_after_a_slice(after_commit=False)
    with pytest.raises(StreamingQueryException):
        job(spark, awkward_dir, slice_records=2 * records_per_slice, output=folder)
    assert_matches_sql(
        job(spark, awkward_dir, slice_records=records_per_slice, output=folder),
        expected_sql(job),
        awkward_dir,
    )
