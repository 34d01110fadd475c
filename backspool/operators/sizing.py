"""Choose interval bounds and batch sizes from the distribution of records over time."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backspool.functions.grid import IntervalGrid
from backspool.functions.time import MICROSECOND, SECOND, micros, within
from backspool.model import BOUNDS, MESSAGES, RecordKind
from backspool.operators.intervals import (
    assign_interval,
    interval_counts,
    interval_grid,
)
from backspool.operators.range_join import join_intervals
from backspool.operators.rows import union_all
from backspool.operators.scans import record_keys
from backspool.sources.parquet import empty_table
from backspool.sources.scratch import materialize

# The relative rank error of an approximate quantile is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# 2**14 registers give a HyperLogLog sketch a standard error of about 0.8%.
_SKETCH_BITS = 14


def estimate_load_by_settings(
    tables: Mapping[RecordKind, DataFrame],
    start: datetime,
    end: datetime,
    lengths: Sequence[timedelta],
    batch_sizes: Sequence[int],
) -> DataFrame:
    """Return interval and batch statistics per data type, ``length_micros`` and ``batch_size``.

    Records are counted once, on a grid whose interval length is the GCD of ``lengths``.
    """
    bucket_micros = math.gcd(*map(micros, lengths))
    return (
        interval_counts(tables, IntervalGrid(start, end, bucket_micros * MICROSECOND))
        .withColumn(
            "length_micros", F.explode(F.lit([micros(length) for length in lengths]))
        )
        .groupBy(
            "data_type",
            "length_micros",
            F.expr(f"interval_no div (length_micros div {bucket_micros})"),
        )
        .agg(F.sum("n_records").alias("n_records"))
        .withColumn("batch_size", F.explode(F.lit(list(batch_sizes))))
        .groupBy("data_type", "length_micros", "batch_size")
        .agg(
            F.expr("count(*) AS n_intervals"),
            F.expr("count_if(n_records = 0) AS n_empty"),
            F.expr("max(n_records) AS max_records"),
            F.expr("sum((n_records + batch_size - 1) div batch_size) AS n_batches"),
            F.expr("count_if(mod(n_records, batch_size) != 0) AS n_short"),
        )
    )


def split_heavy_intervals(
    records: DataFrame,
    kind: RecordKind,
    grid: IntervalGrid,
    *,
    min_limit: int,
    n_shares: int,
    min_length: timedelta = SECOND,
) -> DataFrame:
    """Bisect the grid's intervals until each is within the record limit or at most ``min_length`` long.

    The limit is the total record count divided by ``n_shares``, but at least ``min_limit``. Returns
    the bounds, ``depth`` and ``n_records`` of the final intervals, including empty ones.

    All depths are computed together: records are counted once in the smallest possible buckets, and
    the counts are rolled up to every enclosing interval. The parent of an oversized interval is also
    oversized, so the result is the grid intervals and halves of oversized intervals that need no split.
    """
    max_depth = (math.ceil(grid.length / min_length) - 1).bit_length()

    def with_bisection_bounds(df: DataFrame) -> DataFrame:
        """Add the bounds ``lo_d`` and ``hi_d`` of the interval containing ``time`` at each depth."""
        df = assign_interval(df, "time", grid).selectExpr(
            "*",
            "unix_micros(interval_start) AS lo_0",
            "unix_micros(interval_end) AS hi_0",
        )
        for d in range(max_depth):
            midpoint = f"shiftright(lo_{d} + hi_{d}, 1)"
            df = df.selectExpr(
                "*",
                f"if(unix_micros(time) < {midpoint}, lo_{d}, {midpoint}) AS lo_{d + 1}",
                f"if(unix_micros(time) < {midpoint}, {midpoint}, hi_{d}) AS hi_{d + 1}",
            )
        return df

    bucket_counts = materialize(
        with_bisection_bounds(
            record_keys(records, kind).select(F.col(kind.time).alias("time"))
        )
        .groupBy(F.timestamp_micros(f"lo_{max_depth}").alias("time"))
        .count(),
        "cells",
        {"n_records": "coalesce(sum(count), 0)"},
    )
    limit = max(min_limit, -(-bucket_counts.metrics["n_records"] // n_shares))

    levels = ", ".join(f"{d}, lo_{d}, hi_{d}" for d in range(max_depth + 1))
    enclosing_intervals = with_bisection_bounds(bucket_counts.read()).selectExpr(
        "time", "count", f"stack({max_depth + 1}, {levels}) AS (depth, lo, hi)"
    )
    grid_intervals = interval_grid(records.sparkSession, grid).selectExpr(
        "0L AS count",
        "0 AS depth",
        "unix_micros(interval_start) AS lo",
        "unix_micros(interval_end) AS hi",
    )
    needs_split = f"n > {limit} AND hi - lo > {micros(min_length)}"
    return (
        union_all([enclosing_intervals, grid_intervals])
        .selectExpr("*", "shiftright(lo + hi, 1) AS middle")
        .groupBy("depth", "lo", "middle", "hi")
        .agg(
            F.expr("sum(count) AS n"),
            F.expr("sum(if(unix_micros(time) < middle, count, 0)) AS n_low"),
        )
        .selectExpr(
            f"""stack(3,
                depth = 0, depth, lo, hi, n,
                {needs_split}, depth + 1, lo, middle, n_low,
                {needs_split}, depth + 1, middle, hi, n - n_low) AS (made, depth, lo, hi, n)"""
        )
        .filter(f"made AND NOT ({needs_split})")
        .selectExpr(
            "timestamp_micros(lo) AS interval_start",
            "timestamp_micros(hi) AS interval_end",
            "depth",
            "n AS n_records",
        )
    )


def balanced_intervals(
    records: DataFrame,
    kind: RecordKind,
    start: datetime,
    end: datetime,
    n_intervals: int,
) -> DataFrame:
    """Split the range into contiguous intervals at approximate quantiles of record time.

    ``n_records`` is exact for the returned bounds. Duplicate timestamps can produce zero-length
    intervals, and a range without records returns no rows.
    """
    spark = records.sparkSession
    in_range = record_keys(records.filter(within(kind.time, start, end)), kind)
    timestamps = materialize(
        in_range.select(F.unix_micros(kind.time).alias("micros")), "times"
    )
    if not timestamps.n_rows:
        return empty_table(
            spark,
            "interval_no INT, interval_start TIMESTAMP, interval_end TIMESTAMP, n_records BIGINT",
        )
    probabilities = [i / n_intervals for i in range(n_intervals)]
    quantiles = timestamps.read().select(
        F.percentile_approx("micros", probabilities, QUANTILE_ACCURACY)
    )
    bounds = pa.array(
        [micros(start), *quantiles.first()[0][1:], micros(end)],
        pa.timestamp("us", "UTC"),
    )
    indices = pa.array(range(n_intervals), pa.int32())
    intervals = spark.createDataFrame(
        pa.table([indices, bounds[:-1], bounds[1:]], ["interval_no", *BOUNDS])
    )
    matched_records = join_intervals(
        timestamps.read().selectExpr("timestamp_micros(micros) AS time"),
        RecordKind(kind.data_type, "time", ()),
        intervals,
    )
    return (
        union_all([intervals, matched_records])
        .groupBy(*intervals.columns)
        .agg(F.expr("count(time) AS n_records"))
    )


def approx_sessions(messages: DataFrame, grid: IntervalGrid) -> DataFrame:
    """Count messages and estimate distinct and cumulative distinct session aliases per non-empty interval."""
    sketches = (
        assign_interval(record_keys(messages, MESSAGES), "ts", grid)
        .groupBy("interval_start")
        .agg(
            F.count("*").alias("n_messages"),
            # Hash the alias first because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("session_alias"), _SKETCH_BITS).alias("sketch"),
        )
    )
    # The unpartitioned window only processes one sketch per interval, regardless of message volume.
    return sketches.selectExpr(
        "interval_start",
        "n_messages",
        "hll_sketch_estimate(sketch) AS n_sessions",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY interval_start)) AS n_sessions_so_far",
    )
