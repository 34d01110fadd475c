"""Splitting a large interval must keep task sizes bounded and be transparent to the processor."""

from dataclasses import replace

import pytest

from backspool import MESSAGES, FindingsTable, FunctionProcessor, Replay
from backspool.operators import rows, waves
from backspool.operators.delivery import (
    resolve_route,
    process_batches,
    with_report_columns,
)
from backspool.operators.intervals import interval_grid
from backspool.processors import samples
from backspool.sources import scratch
from tests.builders import EVENING, MESSAGE_SETTINGS, at, values

SETTINGS = replace(MESSAGE_SETTINGS, batch_size=100)
LEG_RECORDS = 1000
N_BATCHES = 30


@pytest.fixture
def busy_hour(spark):
    """2,950 messages in three sessions, each stored twice. Later splits start with an out-of-sequence message."""
    return (
        spark.range(5900)
        .selectExpr("id * 7 % 2950 AS n")
        .selectExpr(
            "concat('s', n % 3) AS session_alias",
            "if(n % 3 = 0, 'IN', 'OUT') AS direction",
            f"if(n % {LEG_RECORDS} = 0, -n, n) AS sequence",
            f"timestamp_seconds({at('12:00').timestamp():.0f} + n) AS ts",
            "if(n = 1750, 'Restart', 'NewOrder') AS message_type",
            "'{}' AS body",
        )
    )


def children(node) -> list:
    return [node.children().apply(i) for i in range(node.children().size())]


def n_rows_from(node) -> int:
    metric = node.metrics().get("numOutputRows")
    return (
        metric.get().value()
        if metric.isDefined()
        else sum(map(n_rows_from, children(node)))
    )


def largest_sort(node) -> int:
    return max(
        [
            n_rows_from(node) if node.nodeName() == "Sort" else 0,
            *map(largest_sort, children(node)),
        ]
    )


@pytest.fixture
def sorted_rows(monkeypatch, set_conf) -> list[int]:
    """Collect the row count of the largest sort in each scratch table's physical plan."""
    write_measured = scratch.write_measured
    counts = []

    def spy_write_measured(df, path, metrics):
        df.collect()
        counts.append(largest_sort(df._jdf.queryExecution().executedPlan()))
        return write_measured(df, path, metrics)

    # Disable AQE because an adaptive plan does not expose its operators through children().
    set_conf("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(scratch, "write_measured", spy_write_measured)
    return counts


def test_checker_keeps_state_across_splits_computed_from_batch_boundaries(
    spark, folder, busy_hour, sorted_rows
):
    findings = FindingsTable(
        f"{folder}/findings", samples.SequenceChecker.FINDINGS, ["sequence"]
    )
    checker = samples.SequenceChecker("sequence-check", "1.0")
    Replay(
        spark, SETTINGS, checker, folder, findings=findings, leg_records=LEG_RECORDS
    ).run(busy_hour, EVENING)
    assert values(
        findings.read(spark), "batch_no", "sequence", "previous_sequence", "n_seen"
    ) == [
        (10, -1000, 997, 334),
        (20, -2000, 1997, 667),
    ]
    assert 0 < max(sorted_rows) <= 4 * N_BATCHES


def test_single_job_keys_stay_distributed_across_bounded_partitions(
    spark, folder, busy_hour, monkeypatch
):
    number_rows = waves.number_rows
    partition_sizes = []

    def spy_number_rows(keys_df, *args):
        partition_sizes.extend(
            values(
                keys_df.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count(),
                "count",
            )
        )
        return number_rows(keys_df, *args)

    monkeypatch.setattr(rows, "TASK_ROWS", 200)
    monkeypatch.setattr(waves, "number_rows", spy_number_rows)
    route = resolve_route(
        FunctionProcessor("recon", "1.0", samples.profile_until_restart),
        "job",
        SETTINGS.batch_size,
    )
    intervals_df = interval_grid(spark, SETTINGS.grid)
    responses_df = process_batches(
        busy_hour, MESSAGES, intervals_df, route, folder, waves.SplitSize(LEG_RECORDS)
    )
    calls_df = with_report_columns(responses_df, "body_bytes INT")
    assert values(
        calls_df,
        "batch_no",
        "wave",
        "ack_id.sequence",
        "body_bytes",
        "handshake_required",
    ) == [(n, n // 10, 100 * n + 99, 200, n == 17) for n in range(18)]
    assert max(partition_sizes) <= 200


def test_final_partial_batch_of_last_split_is_checkpointed(
    spark, folder, busy_hour, sorted_rows
):
    processor = FunctionProcessor("recon", "1.0", samples.ack_last_traffic)
    ledger_df = (
        Replay(spark, SETTINGS, processor, folder, leg_records=LEG_RECORDS)
        .run(busy_hour, EVENING)
        .ledger()
    )
    checkpoints_df = ledger_df.selectExpr(
        "processed", "n_messages", "inline(last_messages)"
    )
    assert values(
        checkpoints_df, "session_alias", "sequence", "processed", "n_messages"
    ) == [
        ("s0", 2949, True, 2950),
        ("s1", 2899, True, 2950),
        ("s2", 2699, True, 2950),
    ]
    assert 0 < max(sorted_rows) <= 4 * N_BATCHES


def test_interval_interrupted_in_later_split_is_resplit_and_redelivered(
    spark, folder, busy_hour, sorted_rows
):
    processor = FunctionProcessor(
        "recon", "1.0", samples.tally_sessions_and_restart_once
    )
    calls_df = (
        Replay(spark, SETTINGS, processor, folder, leg_records=LEG_RECORDS)
        .run(busy_hour, EVENING)
        .responses()
    )
    assert values(calls_df.groupBy("pass_no", "wave").sum("n_records")) == [
        (1, 0, 1000),
        (1, 1, 800),
        (2, 0, 1000),
        (2, 1, 1000),
        (2, 2, 950),
    ]
    assert 0 < max(sorted_rows) <= 4 * N_BATCHES
