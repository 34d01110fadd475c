"""Larger inputs must increase the task count, not the task size, and produce the same results."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from backspool import FindingsTable, Identity, Processor, Replay, Response
from backspool.jobs import batches, recovery, replay, streams
from backspool.operators import ranking, rows
from backspool.operators.delivery import with_report_columns
from backspool.operators.range_join import IntervalStats
from backspool.operators.waves import WaveRunner
from backspool.sources.scratch import materialize
from backspool.streaming.holding import BufferTable
from tests.builders import EVENING, SETTINGS, acknowledging, at, values
from tests.expected import assert_job_matches_sql

TASK_ROWS = 200


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(rows, "TASK_ROWS", TASK_ROWS, raising=False)


def test_findings_are_deduplicated_and_written_by_bounded_tasks(
    spark, folder, small_tasks
):
    calls = spark.range(120).selectExpr(
        "0L AS job_id",
        "'audit' AS processor_name",
        "'1.0' AS processor_version",
        "timestamp_seconds(0) AS interval_start",
        "id AS batch_no",
        "transform(sequence(0, 99), n -> struct(id % 60 * 100 + n AS number)) AS findings",
    )
    calls = materialize(calls, "calls").read()
    findings = FindingsTable(folder, "number BIGINT", ["number"])
    findings.add(calls.filter("batch_no < 30"), IntervalStats(last_end=1))
    findings.add(calls, IntervalStats(last_end=1))
    assert Counter(row.number for row in findings.read(spark).collect()) == Counter(
        range(6000)
    )
    assert (
        max(pq.read_metadata(file).num_rows for file in Path(folder).glob("*.parquet"))
        < 1.5 * TASK_ROWS
    )


def test_session_tail_does_not_buffer_backlog(spark, sample_dir, monkeypatch):
    original_add = BufferTable.add
    buffered_counts = []

    def add_spy(table, records, slot):
        buffered_counts.append(records.count())
        original_add(table, records, slot)

    monkeypatch.setattr(BufferTable, "add", add_spy)
    assert_job_matches_sql(spark, streams.tail_in_session_order, sample_dir)
    assert (
        sum(buffered_counts)
        < spark.read.parquet(f"{sample_dir}/stored_messages.parquet").count() / 10
    )


@pytest.fixture
def lane_rows(small_tasks, monkeypatch) -> list[int]:
    """Collect the number of rows that each delivery task has to fetch and sort."""
    original_write, counts = WaveRunner._write, []

    def write_spy(runner, wave_no, partitioned_df):
        counts.extend(
            Counter(
                row[0]
                for row in partitioned_df.selectExpr("spark_partition_id()").collect()
            ).values()
        )
        return original_write(runner, wave_no, partitioned_df)

    monkeypatch.setattr(WaveRunner, "_write", write_spy)
    return counts


@pytest.mark.parametrize("leg_records", [500, 10_000])
def test_chunking_deduplicates_and_preserves_order_state_and_payloads(
    spark, folder, lane_rows, set_conf, leg_records
):
    class ReportingProcessor(Processor):
        n_seen = 0

        def connect(self, job_name):
            return Identity("audit", "1.0")

        def process(self, batch):
            self.n_seen += batch.records.num_rows
            numbers = [
                dict(payload["tags"])["n"]
                for payload in batch.records["parcel"].to_pylist()
            ]
            return Response(
                batch.id_at(-1), report={"n_seen": self.n_seen, "numbers": numbers}
            )

    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    # All events share one timestamp, and the duplicates of one event span several chunks.
    events = (
        spark.range(1000)
        .selectExpr("if(id < 900, id * 7 % 900, 450) AS n")
        .selectExpr(
            "format_string('e%03d', n) AS event_id",
            f"timestamp_seconds({at('12:30').timestamp():.0f}) AS start_ts",
            "struct(map('n', n) AS tags) AS parcel",
        )
    )
    job = Replay(
        spark,
        replace(SETTINGS, batch_size=50),
        ReportingProcessor(),
        folder,
        leg_records=leg_records,
    )
    calls = with_report_columns(
        job.run(events, EVENING).responses(), "n_seen INT, numbers ARRAY<INT>"
    )
    assert values(calls, "n_seen", "numbers") == [
        (n + 50, list(range(n, n + 50))) for n in range(0, 900, 50)
    ]
    assert max(lane_rows) <= TASK_ROWS


def test_sessions_are_delivered_in_chunks(spark, awkward_dir, lane_rows):
    assert_job_matches_sql(spark, streams.tail_in_session_order, awkward_dir)
    assert max(lane_rows) <= TASK_ROWS


def test_resumed_replay_splits_interval_sort_across_tasks(
    spark, awkward_dir, lane_rows
):
    assert_job_matches_sql(spark, replay.resume_message_replay, awkward_dir)
    assert max(lane_rows) <= TASK_ROWS


def test_processor_state_is_preserved_across_chunks(spark, awkward_dir, lane_rows):
    assert_job_matches_sql(spark, replay.collect_processor_findings, awkward_dir)
    assert max(lane_rows) <= TASK_ROWS


def test_handshake_stops_chunked_interval(spark, awkward_dir, lane_rows):
    assert_job_matches_sql(spark, batches.process_batches, awkward_dir)
    assert max(lane_rows) <= TASK_ROWS


def test_large_interval_keys_are_ranked_in_bounded_slices(
    spark, folder, small_tasks, monkeypatch
):
    original_write_table = ranking.write_table
    slice_sizes = []

    def write_table_spy(df, path):
        written_df = original_write_table(df, path)
        slice_sizes.extend(values(written_df.groupBy("_slice").count(), "count"))
        return written_df

    monkeypatch.setattr(ranking, "write_table", write_table_spy)
    timestamp_expr = (
        f"timestamp_seconds({at('12:30').timestamp():.0f} + id % 60) AS start_ts"
    )
    events = spark.range(6000).selectExpr("string(id) AS event_id", timestamp_expr)
    job = Replay(
        spark,
        replace(SETTINGS, batch_size=500),
        acknowledging(),
        folder,
        leg_records=4000,
    )
    assert max(values(job.run(events, EVENING).summary(), "n_events", "n_batches")) == (
        6000,
        12,
    )
    assert max(slice_sizes) < 2 * TASK_ROWS


def test_chunked_deployment_recovers_from_crash(spark, awkward_dir, lane_rows):
    assert_job_matches_sql(spark, recovery.recover_deployment_after_crash, awkward_dir)
    assert max(lane_rows) <= TASK_ROWS


def test_chunked_backfill_writes_same_checkpoints(spark, awkward_dir, lane_rows):
    assert_job_matches_sql(spark, replay.replay_messages_bounded, awkward_dir)
    assert max(lane_rows) <= TASK_ROWS


def test_interrupted_interval_is_retried_in_chunks(spark, awkward_dir, lane_rows):
    assert_job_matches_sql(spark, recovery.retry_messages_after_handshake, awkward_dir)
    assert max(lane_rows) <= TASK_ROWS


def test_deployment_jobs_receive_only_their_own_chunks(spark, awkward_dir, lane_rows):
    assert_job_matches_sql(spark, replay.run_configured_jobs, awkward_dir)
    assert max(lane_rows) <= TASK_ROWS
