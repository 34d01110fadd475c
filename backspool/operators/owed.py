"""Find each interval's pending records based on its recovery state."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backspool.functions.ordering import (
    HAS_CURSOR,
    sorts_after,
    from_cursor,
    format_record_id,
    next_string,
)
from backspool.model import BOUNDS, CONSUMER_KEY, EVENTS, LEDGER_KEY, RecordKind
from backspool.operators.range_join import IntervalStats, join_intervals
from backspool.operators.ranking import count_between, number_rows
from backspool.operators.rows import union_all
from backspool.operators.scans import record_keys, with_positional_names
from backspool.sources.scratch import broadcast_if_small, materialize

STORED_LATE = "stored_at > last_update"


def is_pending(records: DataFrame, kind: RecordKind) -> Column:
    """Check whether a record, joined to its ledger row, sorts after the cursor. True if there is no cursor."""
    if not kind.resumable:
        return F.lit(True)
    cursor = from_cursor(kind, records.schema, F.col("last_event"))
    return ~F.expr(HAS_CURSOR) | sorts_after(kind.order, cursor)


def is_within_deadline(kind: RecordKind) -> Column:
    """Check whether a record was stored by its joined interval's ``deadline``. True for kinds with no arrival time."""
    return F.col(kind.arrival) <= F.col("deadline") if kind.arrival else F.lit(True)


def pending_records(
    records: DataFrame,
    kind: RecordKind,
    intervals: DataFrame,
    stats: IntervalStats | None = None,
) -> DataFrame:
    """Return each interval's events after the cursor, or all of its messages regardless of acks."""
    return join_intervals(records, kind, intervals, stats).filter(
        is_pending(records, kind) & is_within_deadline(kind)
    )


def records_behind_cursor(
    records: DataFrame,
    kind: RecordKind,
    intervals: DataFrame,
    stats: IntervalStats | None = None,
) -> DataFrame:
    """Return the records at or before each interval's cursor, which are skipped on resume."""
    joined = join_intervals(records, kind, intervals.filter(HAS_CURSOR), stats)
    return joined.filter(~is_pending(records, kind))


def with_count_behind_cursor(
    intervals: DataFrame,
    key: Sequence[str],
    records: DataFrame,
    kind: RecordKind,
    stats: IntervalStats,
) -> DataFrame:
    """Add ``n_before``, the number of distinct records in each interval at or before its cursor."""
    records, kind = with_positional_names(records, kind)
    counts = (
        records_behind_cursor(records, kind, intervals, stats)
        .groupBy(*key)
        .agg(F.count_distinct(*kind.order).alias("n_before"))
    )
    with_counts = intervals.join(
        broadcast_if_small(counts, stats.n_intervals), list(key), "left"
    )
    return with_counts.withColumn("n_before", F.expr("coalesce(n_before, 0)"))


def get_events_to_resume(events: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the distinct pending events for each ledger row, with the row's ``n_before``."""
    stats = IntervalStats.measure(intervals)
    with_counts = with_count_behind_cursor(intervals, LEDGER_KEY, events, EVENTS, stats)
    pending = pending_records(events, EVENTS, with_counts, stats)
    return pending.select(*LEDGER_KEY, *EVENTS.order, "n_before").distinct()


def get_records_to_redeliver(
    tables: Mapping[RecordKind, DataFrame], ledger: DataFrame, identities: DataFrame
) -> DataFrame:
    """Return the records that unfinished intervals must redeliver, numbered in delivery order.

    An interval is not retried if its processor reported a different name or version.
    """
    changed_identities = identities.filter(
        "new_name != processor_name OR new_version != processor_version"
    )
    retryable = ledger.filter("NOT processed").join(
        changed_identities, LEDGER_KEY, "left_anti"
    )
    # Use a numeric surrogate key instead of the wide ledger key during the shuffle and sort.
    materialized = materialize(
        retryable.selectExpr(
            *CONSUMER_KEY,
            *BOUNDS,
            "last_event",
            "monotonically_increasing_id() AS row_id",
        ),
        "retried",
        IntervalStats.METRICS,
    )
    intervals = materialized.read()
    stats = IntervalStats.from_metrics(materialized.metrics)
    pending = union_all(
        pending_records(
            records, kind, intervals.filter(F.col("data_type") == kind.data_type), stats
        ).selectExpr("row_id", f"{kind.time} AS record_ts", *kind.tie_breakers)
        for kind, records in tables.items()
    ).distinct()
    record_id = F.concat_ws(":", *(name for kind in tables for name in kind.ids))
    return (
        number_rows(pending, ["row_id"], pending.columns)
        .join(broadcast_if_small(intervals, materialized.n_rows), "row_id")
        .select(*LEDGER_KEY, "row_no", record_id.alias("record_id"), "record_ts")
    )


def count_stored(
    ranges: DataFrame,
    tables: Mapping[RecordKind, DataFrame],
    start_col: str = "interval_start",
    end_col: str = "interval_end",
    *,
    after_cursor: bool = False,
) -> DataFrame:
    """Add ``n_records``, the number of distinct records of the row's ``data_type`` in ``[start_col, end_col)``.

    With ``after_cursor``, events are counted only if they follow the row's ``last_event``. The cost is
    one sort of the record keys within the ranges' overall bounds, no matter how many ranges overlap.
    """
    bounds = ranges.selectExpr(
        "data_type", f"{start_col} AS interval_start", f"{end_col} AS interval_end"
    )
    stats_by_type = IntervalStats.measure_each(bounds, "data_type")
    data_types = F.lit([kind.data_type for kind in tables])

    def encode_sort_key(data_type: Column, time: Column | str) -> Column:
        # Give each data type its own range of a single numeric key, which sorts much faster than strings.
        return F.array_position(data_types, data_type) * 2**60 + F.unix_micros(time)

    points = union_all(
        record_keys(
            records.filter(stats_by_type[kind.data_type].may_hold(kind.time)), kind
        ).select(
            encode_sort_key(F.lit(kind.data_type), kind.time).alias("axis"),
            (
                format_record_id(kind) if after_cursor and kind.resumable else F.lit("")
            ).alias("id"),
            F.hash(*kind.ids).alias("spread"),
        )
        for kind, records in tables.items()
    )
    start_key = F.expr(f"struct({start_col} AS time, '' AS id)")
    if after_cursor:
        resume_key = F.struct(
            F.col("last_event.start_ts").alias("time"),
            next_string(F.col("last_event.event_id")).alias("id"),
        )
        start_key = F.greatest(
            start_key,
            F.when(F.expr(f"data_type = 'EVENTS' AND {HAS_CURSOR}"), resume_key),
        )
    lower = {
        "axis": encode_sort_key(F.col("data_type"), start_key["time"]),
        "id": start_key["id"],
    }
    upper = {"axis": encode_sort_key(F.col("data_type"), end_col), "id": F.lit("")}
    return count_between(points, ranges, lower, upper, "n_records")
