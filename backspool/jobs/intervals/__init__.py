"""Jobs that plan intervals and assign records to them."""

from __future__ import annotations

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backspool.functions.grid import IntervalGrid
from backspool.functions.time import HOUR, MINUTE, instant, micros
from backspool.jobs.defaults import END, HORIZON, HOURS, START, output_folder
from backspool.model import BOUNDS, CONSUMER_KEY, EVENTS, MESSAGES, PROCESSOR_KEY
from backspool.operators import intervals, range_join
from backspool.operators.coverage import consumer_ranges, regrid
from backspool.operators.ledger import deployed_intervals
from backspool.operators.scans import record_keys
from backspool.sources.parquet import write_measured
from backspool.sources.store import Store

logger = logging.getLogger(__name__)


def interval_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    length: timedelta = HOUR,
    output: str | None = None,
) -> DataFrame:
    """Plan a new replay for each consumer over the time range that its ledger spans.

    Ranges that are reversed or shorter than one interval are written to ``rejected_ranges``.
    """
    planned, invalid_ranges = regrid(
        consumer_ranges(Store(spark, data_dir).ledger()), length
    )
    rejected = write_measured(
        invalid_ranges, f"{output_folder(spark, output)}/rejected_ranges"
    )
    if rejected.n_rows:
        logger.warning(
            "%d ranges are too short to plan; see %s", rejected.n_rows, rejected.path
        )
    return planned


def mature_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = datetime(2024, 3, 5, 12, 10, tzinfo=UTC),
    lag: timedelta = HOUR,
) -> DataFrame:
    """Report which ledger intervals are old enough to deliver, and the remaining wait time for the rest."""
    ledger_df = Store(spark, data_dir).ledger().select(*CONSUMER_KEY, *BOUNDS)
    return intervals.with_interval_readiness(ledger_df, as_of, lag)


def extend_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    length: timedelta = HOUR,
    end: datetime = END,
    horizon: datetime = HORIZON,
) -> DataFrame:
    """List the intervals after the end of each consumer's ledger, for bounded and open-ended runs."""
    ranges_by_mode = consumer_ranges(Store(spark, data_dir).ledger()).selectExpr(
        "*", "explode(array('BOUNDED', 'OPEN')) AS run_mode"
    )
    limit_cols = {
        "range_end": F.when(F.col("run_mode") == "BOUNDED", instant(end)),
        "horizon": instant(horizon),
        "length_micros": F.lit(micros(length)),
    }
    new_intervals = intervals.extend_grid(ranges_by_mode.withColumns(limit_cols))
    return new_intervals.select(*CONSUMER_KEY, "run_mode", *BOUNDS)


def assign_interval(
    spark: SparkSession, data_dir: str, *, grid: IntervalGrid = HOURS
) -> DataFrame:
    """Assign each distinct event to its interval on a regular grid."""
    events = record_keys(Store(spark, data_dir).records(EVENTS), EVENTS)
    return intervals.assign_interval(
        events.select("event_id", "start_ts"), "start_ts", grid
    )


def join_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-join messages to the irregular ledger intervals of the deployed message processors."""
    store = Store(spark, data_dir)
    deployed = deployed_intervals(store.ledger(), store.table("job_settings"))
    bounds = deployed.filter("data_type = 'MESSAGES'").select(*PROCESSOR_KEY, *BOUNDS)
    messages = record_keys(store.records(MESSAGES), MESSAGES)
    joined = range_join.join_intervals(messages, MESSAGES, bounds)
    return joined.select(*bounds.columns, *MESSAGES.ids, "ts")


def interval_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    grid: IntervalGrid = IntervalGrid(START, END, 10 * MINUTE),
) -> DataFrame:
    """Count events and messages per grid interval, including empty intervals."""
    return (
        intervals.interval_counts(Store(spark, data_dir).all_records(), grid)
        .groupBy(*BOUNDS)
        .agg(
            F.expr("sum(n_records) FILTER (WHERE data_type = 'EVENTS') AS n_events"),
            F.expr(
                "sum(n_records) FILTER (WHERE data_type = 'MESSAGES') AS n_messages"
            ),
        )
    )
