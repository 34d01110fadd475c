"""Split time ranges into half-open intervals."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backspool.functions.grid import IntervalGrid
from backspool.functions.time import floor_div, instant, micros_between
from backspool.model import BOUNDS, RecordKind
from backspool.operators.rows import union_all
from backspool.operators.scans import record_times


def interval_grid(spark: SparkSession, grid: IntervalGrid) -> DataFrame:
    """Generate ``interval_no``, ``interval_start`` and ``interval_end`` for a bounded grid."""
    interval_numbers = spark.range(grid.n_intervals).toDF("interval_no")
    return interval_numbers.withColumns(grid.bounds_of(F.col("interval_no")))


def assign_interval(records: DataFrame, time_col: str, grid: IntervalGrid) -> DataFrame:
    """Add each record's interval number and bounds, dropping records outside the grid."""
    return (
        records.filter(grid.covers(time_col))
        .withColumn("interval_no", grid.number_of(time_col))
        .withColumns(grid.bounds_of(F.col("interval_no")))
    )


def split_ranges(
    ranges: DataFrame, start: Column, end: Column, length_micros: Column
) -> DataFrame:
    """Split each row's range into contiguous intervals from ``start``, clipping the last to ``end``.

    Adds ``interval_no``, ``interval_start`` and ``interval_end``. Empty ranges produce no rows.
    """
    return (
        ranges.withColumns(
            {
                "_from": F.unix_micros(start),
                "_to": F.unix_micros(end),
                "_length": length_micros,
            }
        )
        .filter("_from < _to")
        .selectExpr("*", "(_to - _from - 1) div _length AS _last")
        # Explode in two steps to avoid building a huge array for a very long range.
        .selectExpr("*", "explode(sequence(0L, _last, 4096)) AS _first")
        .selectExpr(
            "*", "explode(sequence(_first, least(_first + 4095, _last))) AS interval_no"
        )
        .selectExpr(
            *ranges.columns,
            "interval_no",
            "timestamp_micros(_from + interval_no * _length) AS interval_start",
            "timestamp_micros(least(_from + (interval_no + 1) * _length, _to)) AS interval_end",
        )
    )


def extend_grid(frontiers: DataFrame) -> DataFrame:
    """Generate the intervals that follow each row's ``frontier`` and end at or before its ``horizon``.

    Intervals are ``length_micros`` long. If a row has a ``range_end``, its last interval is
    clipped to that bound; otherwise only full intervals are generated.
    """
    end = F.expr(
        """CASE WHEN range_end <= horizon THEN range_end
           ELSE timestamp_micros(unix_micros(horizon)
               - pmod(unix_micros(horizon) - unix_micros(frontier), length_micros)) END"""
    )
    return split_ranges(frontiers, F.col("frontier"), end, F.col("length_micros")).drop(
        "interval_no"
    )


def with_interval_readiness(
    intervals: DataFrame, as_of: datetime, lag: timedelta
) -> DataFrame:
    """Add ``mature`` (ended at least ``lag`` before ``as_of``) and ``wait_ms`` (time left until then)."""
    remaining_micros = micros_between(instant(as_of - lag), "interval_end")
    return intervals.withColumns(
        {
            "mature": remaining_micros <= 0,
            "wait_ms": floor_div(F.greatest(remaining_micros, F.lit(0)), 1000),
        }
    )


def interval_counts(
    tables: Mapping[RecordKind, DataFrame], grid: IntervalGrid
) -> DataFrame:
    """Count records per ``data_type`` and interval of a bounded grid, including empty intervals."""
    records = assign_interval(record_times(tables), "record_ts", grid)
    all_intervals = interval_grid(records.sparkSession, grid).select(
        F.explode(F.lit([kind.data_type for kind in tables])).alias("data_type"),
        "interval_no",
    )
    return (
        union_all(
            [records.select("data_type", "interval_no", "record_ts"), all_intervals]
        )
        .groupBy("data_type", "interval_no")
        .agg(F.count("record_ts").alias("n_records"))
        .withColumns(grid.bounds_of(F.col("interval_no")))
        .select("data_type", "interval_no", *BOUNDS, "n_records")
    )
