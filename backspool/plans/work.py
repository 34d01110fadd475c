"""Plan the intervals to deliver in a replay pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backspool.functions.time import instant, micros
from backspool.model import BOUNDS, CONSUMER_KEY, LEDGER_KEY, Consumer
from backspool.operators.intervals import extend_grid
from backspool.operators.ledger import (
    initial_ledger_state,
    due_reason,
    first_due_intervals,
    consumer_pushdown_filter,
)
from backspool.operators.rows import union_all
from backspool.settings import ReplaySettings

_SCOPE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(CONSUMER_KEY, pa.string()),
        **dict.fromkeys(["job_id", "length_micros"], pa.int64()),
        **dict.fromkeys(
            ["range_start", "range_end", "horizon", "stale_before"],
            pa.timestamp("us", "UTC"),
        ),
    }
)


@dataclass(frozen=True)
class JobScope:
    """The ledger range that a job covers at a point in time. All times are in microseconds."""

    job_id: int
    consumer: Consumer
    range_start: int
    range_end: int | None
    length_micros: int
    horizon: int
    stale_before: int | None

    @classmethod
    def of(
        cls,
        consumer: Consumer,
        settings: ReplaySettings,
        as_of: datetime,
        job_id: int = 0,
        *,
        sweep: bool = True,
    ) -> JobScope:
        """Build a job's scope. Finished intervals become stale only for bounded jobs with ``sweep`` enabled."""
        as_of_micros = micros(as_of)
        return cls(
            job_id=job_id,
            consumer=consumer,
            range_start=micros(settings.start),
            range_end=micros(settings.end) if settings.bounded else None,
            length_micros=micros(settings.length),
            horizon=as_of_micros - micros(settings.lag),
            stale_before=(
                as_of_micros - micros(settings.stale_after)
                if sweep and settings.bounded
                else None
            ),
        )


def plan_work(
    ledger_df: DataFrame,
    scopes: Sequence[JobScope],
    as_of: datetime,
    *,
    max_intervals: int | None = None,
    deadline: Column | None = None,
    own_rows: DataFrame | None = None,
) -> DataFrame:
    """Return each job's due intervals as unprocessed ledger rows with ``job_id`` and ``action``.

    Unfinished rows are ``RESUMED`` and stale rows are ``REOPENED``. ``NEW`` intervals extend from
    the end of the job's rows as far as the lag allows; earlier gaps are not backfilled.
    ``max_intervals`` limits each job to its oldest intervals.

    ``deadline`` is an expression over the interval bounds. If set, an interval is due only once its
    deadline is reached, and new intervals start after the job's existing rows, even future-dated ones.

    ``own_rows`` are newer ledger rows, tagged with the ``job_id`` that wrote them. They override the shared
    rows for that job, and those finished exactly at ``as_of`` are never stale.
    """
    scope_rows = [{**vars(scope), **scope.consumer._asdict()} for scope in scopes]
    jobs_df = ledger_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(scope_rows, _SCOPE_SCHEMA)
    )
    jobs_df = jobs_df.filter("range_start <= horizon")
    existing_df = (
        ledger_df.filter(consumer_pushdown_filter(scope.consumer for scope in scopes))
        .join(jobs_df, CONSUMER_KEY)
        .filter("range_start <= interval_start")
    )
    if deadline is None:
        existing_df = existing_df.filter(
            "interval_start < coalesce(range_end, horizon)"
        )
    stale_before = F.col("stale_before")
    if own_rows is not None:
        overrides_df = own_rows.join(jobs_df, ["job_id", *CONSUMER_KEY]).withColumn(
            "own_update", F.col("last_update")
        )
        existing_df = union_all(
            [
                existing_df.join(own_rows, ["job_id", *LEDGER_KEY], "left_anti"),
                overrides_df,
            ]
        )
        stale_before = F.when(
            ~F.col("own_update").eqNullSafe(instant(as_of)), stale_before
        )
    due_df = existing_df.filter(due_reason(stale_before).isNotNull())
    due_df = due_df.selectExpr(
        "job_id", "if(processed, 'REOPENED', 'RESUMED') AS action", *ledger_df.columns
    ).withColumns({"processed": F.expr("false"), "last_update": instant(as_of)})

    high_watermarks_df = (
        union_all([jobs_df, existing_df.select(*_SCOPE_SCHEMA.names, "interval_end")])
        .groupBy(*_SCOPE_SCHEMA.names)
        .agg(F.expr("coalesce(max(interval_end), range_start) AS frontier"))
    )
    new_df = (
        extend_grid(high_watermarks_df)
        .selectExpr("job_id", "'NEW' AS action", *CONSUMER_KEY, *BOUNDS)
        .withColumns(initial_ledger_state(as_of))
    )
    work_df = due_df.unionByName(new_df)
    if deadline is not None:
        work_df = work_df.withColumn("deadline", deadline).filter(
            F.col("deadline") <= instant(as_of)
        )
    return (
        work_df
        if max_intervals is None
        else first_due_intervals(work_df, max_intervals, ["job_id"])
    )
