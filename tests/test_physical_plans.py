"""Physical plan properties that determine job performance at scale."""

import re

import pytest

from backspool.jobs import audits, intervals, ledger, reading, recovery
from backspool.model import EVENTS
from backspool.operators import ranking
from backspool.operators.range_join import IntervalStats, join_intervals
from tests.builders import values


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job) -> str:
        job(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def find_record_scans(plan: str) -> list[str]:
    scans = [
        node for node in plan.split("\n\n") if re.search(r"Location:.*stored_", node)
    ]
    assert scans
    return scans


RANGE_JOINS = [
    intervals.join_intervals,
    recovery.resume_events,
    recovery.resweep_late,
    recovery.replay_for_version,
    audits.late_events_behind_cursor,
]


@pytest.mark.parametrize(
    "job",
    [
        reading.scan_events,
        reading.seek_messages,
        reading.read_page,
        intervals.interval_counts,
        *RANGE_JOINS,
    ],
)
def test_both_time_bounds_are_pushed_down(plan_of, job):
    for scan in find_record_scans(plan_of(job)):
        assert re.search(r"PushedFilters:.*GreaterThanOrEqual\((start_)?ts,", scan)
        assert re.search(r"PushedFilters:.*LessThan\((start_)?ts,", scan)


@pytest.mark.parametrize("job", RANGE_JOINS)
def test_range_joins_use_broadcast_hash_join_and_prune_body_column(plan_of, job):
    plan = plan_of(job)
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert not any("body" in scan for scan in find_record_scans(plan))


def test_pushed_filters_skip_long_gaps_between_intervals(plan_of):
    for scan in find_record_scans(plan_of(recovery.resume_events)):
        assert re.search(r"PushedFilters:.*Or\(LessThan\(start_ts,", scan)


@pytest.mark.parametrize(
    "job",
    [
        ledger.complete_intervals,
        audits.consumer_backlog,
        audits.ledger_count_audit,
        audits.ledger_gaps_and_overlaps,
    ],
)
def test_range_counts_push_down_time_bounds(
    spark, sample_dir, capsys, monkeypatch, job
):
    def explain_and_stop(points, bounds):
        points.explain("formatted")
        raise InterruptedError

    monkeypatch.setattr(ranking, "count_before", explain_and_stop)
    with pytest.raises(InterruptedError):
        job(spark, sample_dir)
    for scan in find_record_scans(capsys.readouterr().out):
        assert re.search(
            r"PushedFilters:.*GreaterThanOrEqual\((start_)?ts,.*LessThan\((start_)?ts,",
            scan,
        )


def test_long_outlier_interval_does_not_widen_other_bins(spark):
    bounds = [
        "timestamp_seconds(id * 60) AS interval_start",
        "timestamp_seconds(id * 60 + length) AS interval_end",
    ]
    minute_intervals_df = (
        spark.range(2000).selectExpr("id", "60 AS length").selectExpr(*bounds)
    )
    mixed_intervals_df = minute_intervals_df.union(
        spark.range(1).selectExpr("id", "4000000000 AS length").selectExpr(*bounds)
    )
    (minute_size_class,), n_bins = IntervalStats.measure(minute_intervals_df).binning()
    size_classes, n_mixed_bins = IntervalStats.measure(mixed_intervals_df).binning()
    assert size_classes[0] == minute_size_class and 2**minute_size_class <= 60_000_000
    assert n_mixed_bins <= n_bins + 18

    records_df = spark.range(-30, 150_000, 30).selectExpr(
        "string(id) AS event_id", "timestamp_seconds(id) AS start_ts"
    )
    match_counts_df = (
        join_intervals(records_df, EVENTS, mixed_intervals_df)
        .groupBy("event_id")
        .count()
    )
    assert values(match_counts_df.groupBy("count").agg({"event_id": "count"})) == [
        (1, 1000),
        (2, 4000),
    ]


def test_large_interval_table_is_not_broadcast(plan_of, as_if_large):
    plan = plan_of(intervals.join_intervals)
    assert "_salt" in plan and "Broadcast" not in plan


def test_first_due_interval_is_selected_before_the_shuffle(plan_of):
    assert re.search(r"row_number\(\), 1, Partial", plan_of(ledger.first_due_intervals))
