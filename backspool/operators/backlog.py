"""Reconcile each consumer's ledger with the store to find backlog and count mismatches."""

from __future__ import annotations

import sys
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backspool.functions.time import instant
from backspool.model import BOUNDS, CONSUMER_KEY, MESSAGES, PROCESSOR_KEY, RecordKind
from backspool.operators.coverage import consumer_ranges
from backspool.operators.owed import count_stored
from backspool.operators.ranking import count_between
from backspool.operators.rows import union_all
from backspool.operators.scans import record_keys
from backspool.sources.scratch import materialize_lookup_table, materialize


def consumer_backlog(
    ledger: DataFrame, tables: Mapping[RecordKind, DataFrame], horizon: datetime
) -> DataFrame:
    """Count each consumer's pending records in unfinished intervals and from its frontier to ``horizon``."""
    unfinished = ledger.filter("NOT processed").selectExpr(
        *CONSUMER_KEY, *BOUNDS, "last_event", "false AS is_new"
    )
    new_ranges = consumer_ranges(ledger).select(
        *CONSUMER_KEY,
        F.col("frontier").alias("interval_start"),
        instant(horizon).alias("interval_end"),
        F.lit(True).alias("is_new"),
    )
    return (
        count_stored(union_all([unfinished, new_ranges]), tables, after_cursor=True)
        .groupBy(*CONSUMER_KEY)
        .agg(
            F.expr("count_if(NOT is_new) AS n_unfinished"),
            F.expr("sum(if(is_new, 0, n_records)) AS owed_unfinished"),
            F.expr("max(if(is_new, interval_start, NULL)) AS frontier"),
            F.expr("sum(if(is_new, n_records, 0)) AS owed_new"),
        )
    )


def find_count_mismatches(
    ledger: DataFrame, tables: Mapping[RecordKind, DataFrame]
) -> DataFrame:
    """Return processed ledger rows whose recorded count differs from the store's current count."""
    recorded_counts = ledger.filter(
        F.col("processed")
        & F.col("data_type").isin([kind.data_type for kind in tables])
    ).selectExpr(
        *CONSUMER_KEY,
        *BOUNDS,
        "if(data_type = 'EVENTS', n_events, n_messages) AS n_recorded",
    )
    return (
        count_stored(recorded_counts, tables)
        .selectExpr(
            *recorded_counts.columns,
            "n_records AS n_stored",
            "n_records - n_recorded AS difference",
        )
        .filter("difference != 0")
    )


def session_lag(ledger: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the latest checkpoint per processor version and alias, and count messages in later seconds."""
    checkpoints = (
        ledger.filter("data_type = 'MESSAGES'")
        .selectExpr(*PROCESSOR_KEY, "inline(last_messages)")
        .dropna(subset=["session_alias", "ts"])
        .groupBy(*PROCESSOR_KEY, "session_alias")
        .agg(F.max("ts").alias("checkpoint_ts"))
    )
    alias = F.col("session_alias")
    lag_counts = count_between(
        record_keys(messages, MESSAGES).selectExpr(
            "session_alias AS alias",
            "unix_seconds(ts) AS second",
            "hash(sequence) AS spread",
        ),
        materialize(checkpoints, "checkpoints").read(),
        {"alias": alias, "second": F.unix_seconds("checkpoint_ts") + 1},
        {"alias": alias, "second": F.lit(sys.maxsize)},
        "n_behind",
    )
    latest_timestamps = messages.groupBy("session_alias").agg(
        F.max("ts").alias("newest_ts")
    )
    return lag_counts.join(
        materialize_lookup_table(latest_timestamps, "newest"), "session_alias", "left"
    ).select(*checkpoints.columns, "newest_ts", "n_behind")
