"""Profiling jobs for tuning a replay's interval bounds, batch size and lag."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backspool.functions.grid import IntervalGrid
from backspool.functions.time import MINUTE, instant, micros
from backspool.jobs.defaults import BATCH_SIZE, END, HOURS, UNBOUNDED_HOURLY_GRID, START
from backspool.model import MESSAGES
from backspool.operators import arrivals, sizing
from backspool.operators.scans import record_keys
from backspool.sources.store import Store


def _micros_to_minutes(df: DataFrame, column_prefix: str) -> DataFrame:
    minutes = F.expr(f"int({column_prefix}_micros div {micros(MINUTE)})")
    converted_df = df.withColumn(f"{column_prefix}_micros", minutes)
    return converted_df.withColumnRenamed(
        f"{column_prefix}_micros", f"{column_prefix}_minutes"
    )


def size_intervals_and_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    length_minutes: Sequence[int] = (10, 60, 360),
    batch_sizes: Sequence[int] = (300, 500),
    start: datetime = START,
    end: datetime = END,
) -> DataFrame:
    """Estimate the load for each combination of interval length and batch size."""
    tables = Store(spark, data_dir).all_records()
    lengths = [minutes * MINUTE for minutes in length_minutes]
    return _micros_to_minutes(
        sizing.estimate_load_by_settings(tables, start, end, lengths, batch_sizes),
        "length",
    )


def split_heavy_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    grid: IntervalGrid = HOURS,
    min_limit: int = BATCH_SIZE,
    n_shares: int = 1000,
) -> DataFrame:
    """Plan a message replay, bisecting oversized intervals so that traffic bursts do not cause stragglers."""
    messages = Store(spark, data_dir).records(MESSAGES)
    intervals = sizing.split_heavy_intervals(
        messages, MESSAGES, grid, min_limit=min_limit, n_shares=n_shares
    )
    return intervals.withColumnRenamed("n_records", "n_messages")


def balanced_interval_bounds(
    spark: SparkSession,
    data_dir: str,
    *,
    n_intervals: int = 64,
    start: datetime = START,
    end: datetime = END,
) -> DataFrame:
    """Compute intervals with approximately equal message counts to balance a backfill."""
    messages = Store(spark, data_dir).records(MESSAGES)
    intervals = sizing.balanced_intervals(messages, MESSAGES, start, end, n_intervals)
    return intervals.withColumnRenamed("n_records", "n_messages")


def approx_sessions_per_interval(
    spark: SparkSession, data_dir: str, *, grid: IntervalGrid = HOURS
) -> DataFrame:
    """Estimate per-interval and cumulative distinct session counts, to size the session checkpoints."""
    return sizing.approx_sessions(Store(spark, data_dir).records(MESSAGES), grid)


def records_lost_by_lag(
    spark: SparkSession,
    data_dir: str,
    *,
    grid: IntervalGrid = UNBOUNDED_HOURLY_GRID,
    lag_minutes: Sequence[int] = (0, 1, 5, 15, 60, 360),
) -> DataFrame:
    """Count the late records that an unbounded run would miss for each candidate lag."""
    lags = [minutes * MINUTE for minutes in lag_minutes]
    return _micros_to_minutes(
        arrivals.late_counts_by_lag(Store(spark, data_dir).all_records(), grid, lags),
        "lag",
    )


def arrival_delay_quantiles(
    spark: SparkSession, data_dir: str, *, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate hourly percentiles of the delay before records become visible in the store."""
    return arrivals.delay_quantiles(Store(spark, data_dir).all_records(), percentiles)


def learn_late_arrival_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: datetime = datetime(2024, 3, 5, tzinfo=UTC),
    tolerance: timedelta = 5 * MINUTE,
    features: Sequence[str] = ("message_type", "direction"),
) -> DataFrame:
    """Train a late-arrival model on messages before ``train_before``, and score the remaining messages."""
    messages = Store(spark, data_dir).records(MESSAGES)
    labelled = record_keys(
        messages.withColumn("is_late", arrivals.is_late(MESSAGES, tolerance)),
        MESSAGES,
        *(name for name in features if name not in MESSAGES.order),
        "is_late",
    )
    is_training = F.col("ts") < instant(train_before)
    model = arrivals.RiskModel.fit(labelled.filter(is_training), features, "is_late")
    scored = model.score(labelled.filter(~is_training), "late_probability")
    return scored.select(*MESSAGES.ids, "is_late", "late_probability")
