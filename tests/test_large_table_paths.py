"""Code paths for large or skewed tables must produce the same results as the default paths."""

import pytest

from backspool.jobs import (
    audits,
    batches,
    ledger,
    recovery,
    replay,
    responses,
    streams,
    trees,
)
from backspool.operators import lanes
from backspool.operators.lanes import RunPartitioner
from tests.builders import values
from tests.expected import assert_job_matches_sql


@pytest.mark.parametrize(
    "job",
    [
        audits.consumer_backlog,
        audits.session_checkpoint_lag,
        audits.session_sequence_gaps,
        audits.version_catch_up,
        batches.pack_batches,
        ledger.ledger_frontier,
        ledger.save_session_checkpoints,
        recovery.redeliver,
        replay.resume_event_replay,
        responses.processor_response_profile,
        streams.stream_late_records,
        trees.event_tree_roots,
    ],
)
def test_large_table_path_matches_sql(spark, job, awkward_dir, as_if_large):
    assert_job_matches_sql(spark, job, awkward_dir)


@pytest.mark.parametrize(("max_placed", "heaviest_lane"), [(100, 1000), (12, 1500)])
def test_intervals_are_not_split_and_large_ones_get_separate_partitions(
    spark, monkeypatch, max_placed, heaviest_lane
):
    monkeypatch.setattr(lanes, "MAX_PLACED", max_placed)
    # Ten intervals of 1000 rows and forty of 50.
    df = spark.range(12_000).selectExpr(
        "timestamp_seconds(if(id < 10000, id div 1000, id div 50)) AS interval_start",
        "0L AS job_id",
    )
    partitioner = RunPartitioner.plan(
        df.groupBy(*df.columns).count(), n_runs=50, leg_records=1000
    )
    partitioned_df = partitioner.shuffle(df).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    assert partitioned_df.distinct().count() == 50
    assert max(values(partitioned_df.groupBy("task").count(), "count")) <= heaviest_lane
