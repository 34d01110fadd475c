"""Compute a ledger's time coverage, gaps and overlaps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backspool.functions.time import MINUTE, micros, micros_between, slot
from backspool.model import CONSUMER_KEY, LEDGER_KEY
from backspool.operators.intervals import split_ranges
from backspool.operators.rows import union_all
from backspool.operators.running import with_preceding_aggregates
from backspool.sources.scratch import materialize_lookup_table, materialize

_UNVERSIONED_CONSUMER_KEY = ["processor_name", "data_type"]
_COVERAGE_CONDITION = "processed AND interval_start < interval_end"


def _with_preceding_max_end(
    ledger: DataFrame, end_expr: str = "interval_end"
) -> DataFrame:
    """Add ``reach``, the maximum ``end_expr`` over the consumer's rows that start earlier."""
    time_bucket = slot("interval_start", MINUTE)
    return with_preceding_aggregates(
        ledger, CONSUMER_KEY, "interval_start", time_bucket, maxima={"reach": end_expr}
    )


def consumer_ranges(ledger: DataFrame) -> DataFrame:
    """Return each consumer's earliest interval start (``first_start``) and latest end (``frontier``)."""
    return ledger.groupBy(*CONSUMER_KEY).agg(
        F.min("interval_start").alias("first_start"),
        F.max("interval_end").alias("frontier"),
    )


def regrid(ranges: DataFrame, length: timedelta) -> tuple[DataFrame, DataFrame]:
    """Split :func:`consumer_ranges` into new intervals; return them and the ranges shorter than ``length``."""
    fits_interval = micros_between("first_start", "frontier") >= micros(length)
    intervals = split_ranges(
        ranges.filter(fits_interval),
        F.col("first_start"),
        F.col("frontier"),
        F.lit(micros(length)),
    )
    is_clipped = micros_between("interval_start", "interval_end") < micros(length)
    return (
        intervals.withColumn("clipped", is_clipped).drop("first_start", "frontier"),
        ranges.filter(~fits_interval),
    )


def ledger_frontier(ledger: DataFrame) -> DataFrame:
    """Return each consumer's interval counts, time range and first unprocessed instant (``done_until``)."""
    covered_end = f"if({_COVERAGE_CONDITION}, interval_end, NULL)"
    done_until = f"""if(
        min_by({_COVERAGE_CONDITION}, interval_start),
        coalesce(min(reach) FILTER (WHERE reach < interval_start), max({covered_end})),
        min(interval_start))"""
    return (
        _with_preceding_max_end(ledger, covered_end)
        .groupBy(*CONSUMER_KEY)
        .agg(
            F.expr("count(*) AS n_intervals"),
            F.expr("count_if(NOT processed) AS n_unprocessed"),
            F.expr("min(interval_start) AS first_start"),
            F.expr("max(interval_end) AS frontier"),
            F.expr(f"{done_until} AS done_until"),
        )
    )


def gaps_and_overlaps(ledger: DataFrame) -> DataFrame:
    """Return each ``GAP`` before a ledger row, or ``OVERLAP`` with earlier rows, as a half-open span."""
    return (
        _with_preceding_max_end(ledger)
        .filter("reach != interval_start")
        .selectExpr(
            *LEDGER_KEY,
            "if(reach < interval_start, 'GAP', 'OVERLAP') AS kind",
            "least(reach, interval_start) AS span_start",
            "if(reach < interval_start, interval_start, least(reach, interval_end)) AS span_end",
        )
    )


def version_coverage(ledger: DataFrame) -> DataFrame:
    """Return the microseconds covered by each consumer, only by its other versions, and only by it.

    Versions with the same processor name and data type form a family. A single sweep-line pass per
    family handles all its versions, which avoids pairwise comparisons.
    """
    # Trim the overlap with earlier rows to make each version's intervals disjoint.
    disjoint_intervals = (
        _with_preceding_max_end(ledger.filter(_COVERAGE_CONDITION))
        .selectExpr(
            *CONSUMER_KEY,
            "greatest(reach, interval_start) AS start",
            "interval_end AS end",
        )
        .filter("start < end")
    )
    endpoints = (
        disjoint_intervals.selectExpr(
            "*", "stack(2, start, 1, end, -1) AS (time, step)"
        )
        .groupBy(*_UNVERSIONED_CONSUMER_KEY, "time")
        .agg(
            F.expr("sum(step) AS step"),
            F.expr("max(struct(end, processor_version)) AS piece"),
        )
    )
    # When exactly one interval is open, it has the latest end of those started so far.
    segments = with_preceding_aggregates(
        endpoints,
        _UNVERSIONED_CONSUMER_KEY,
        "time",
        slot("time", MINUTE),
        sums={"n_open": "step"},
        maxima={"previous": "time", "longest": "piece"},
        sized_like=ledger,
    ).filter("n_open > 0")
    segment_micros = "unix_micros(time) - unix_micros(previous)"
    durations = union_all(
        [
            ledger.select(*CONSUMER_KEY),
            disjoint_intervals.selectExpr(
                *CONSUMER_KEY, "unix_micros(end) - unix_micros(start) AS covered"
            ),
            segments.selectExpr(
                *_UNVERSIONED_CONSUMER_KEY,
                "longest.processor_version",
                f"{segment_micros} AS of_family",
                f"if(n_open = 1, {segment_micros}, 0) AS alone",
            ),
        ]
    )
    totals = durations.groupBy(*CONSUMER_KEY).agg(
        *(
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in ("covered", "of_family", "alone")
        )
    )
    totals = materialize(totals, "coverage").read()
    family_totals = totals.groupBy(*_UNVERSIONED_CONSUMER_KEY).agg(
        F.expr("sum(of_family) AS family_covered")
    )
    return totals.join(
        materialize_lookup_table(family_totals, "families"), _UNVERSIONED_CONSUMER_KEY
    ).selectExpr(
        *CONSUMER_KEY,
        "covered AS covered_micros",
        "family_covered - covered AS missing_micros",
        "alone AS only_micros",
    )
