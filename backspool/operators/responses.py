"""Derive pass outcomes and processor response metrics from delivery logs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backspool.model import CONSUMER_KEY, LEDGER_KEY, PASS_KEY, RecordKind
from backspool.operators.owed import count_stored
from backspool.operators.rows import union_all
from backspool.operators.running import with_preceding_aggregates
from backspool.sources.scratch import materialize_lookup_table, materialize

# Outcome of a pass after a handshake request, based on the identity that the processor then reports.
HANDSHAKE_OUTCOME = """
    CASE WHEN new_name IS NULL THEN 'FAILED'
         WHEN new_name = processor_name AND new_version = processor_version THEN 'CONTINUE'
         ELSE 'STOP' END"""


def union_call_logs(logs: Mapping[RecordKind, DataFrame]) -> DataFrame:
    """Union the logs of several data types into one row per call, omitting record ids."""
    return union_all(
        log.selectExpr(
            *PASS_KEY,
            f"'{kind.data_type}' AS data_type",
            "batch_no",
            "n_records",
            "ack_id IS NOT NULL AS has_ack",
            "handshake_required IS TRUE AS handshake_required",
            "unix_micros(responded_at) - unix_micros(sent_at) AS response_micros",
        )
        for kind, log in logs.items()
    ).distinct()


def pass_outcomes(calls: DataFrame, identities: DataFrame) -> DataFrame:
    """Return each pass's outcome: ``NONE`` if uninterrupted, otherwise ``CONTINUE``, ``STOP`` or ``FAILED``."""
    return (
        calls.groupBy(*LEDGER_KEY)
        .agg(
            F.count("*").alias("n_batches"),
            F.expr(
                "min(batch_no) FILTER (WHERE handshake_required) AS handshake_batch_no"
            ),
        )
        .join(identities.distinct(), LEDGER_KEY, "left")
        .selectExpr(
            *LEDGER_KEY,
            "n_batches",
            "handshake_batch_no",
            f"if(handshake_batch_no IS NULL, 'NONE', {HANDSHAKE_OUTCOME}) AS outcome",
        )
    )


def finished_intervals(
    ledger: DataFrame, calls: DataFrame, tables: Mapping[RecordKind, DataFrame]
) -> DataFrame:
    """Return the key and ``n_records`` of each unprocessed ledger row whose pass completed.

    A pass is complete if every call got a response without a handshake request. An interval
    with no calls is complete only if it had no records to send. Acks are ignored.
    """
    passes = calls.groupBy(*LEDGER_KEY).agg(
        F.expr("bool_or(handshake_required OR response_micros IS NULL) AS interrupted")
    )
    candidates = (
        ledger.filter(
            ~F.col("processed")
            & F.col("data_type").isin([kind.data_type for kind in tables])
        )
        .join(passes, LEDGER_KEY, "left")
        .filter("interrupted IS NOT TRUE")
        .selectExpr(*LEDGER_KEY, "interval_end", "interrupted IS NOT NULL AS called")
    )
    with_counts = count_stored(candidates, tables)
    return with_counts.filter("called OR n_records = 0").select(
        *LEDGER_KEY, "n_records"
    )


def response_profile(calls: DataFrame) -> DataFrame:
    """Summarize volume, acks, handshakes, missing responses and exact latency statistics per consumer."""
    calls = materialize(calls, "calls").read()
    totals = calls.groupBy(*CONSUMER_KEY).agg(
        F.expr("count(DISTINCT interval_start) AS n_passes"),
        F.expr("count(*) AS n_batches"),
        F.expr("sum(n_records) AS n_records"),
        F.expr("count_if(has_ack) AS n_acks"),
        F.expr("count_if(handshake_required) AS n_handshakes"),
        F.expr("count_if(response_micros IS NULL) AS n_unanswered"),
        F.expr("avg(response_micros) / 1000 AS mean_ms"),
        F.expr("max(response_micros) / 1000 AS max_ms"),
    )
    histogram = (
        calls.dropna(subset="response_micros")
        .groupBy(*CONSUMER_KEY, "response_micros")
        .count()
    )
    ranked = with_preceding_aggregates(
        histogram,
        CONSUMER_KEY,
        "response_micros",
        F.shiftright("response_micros", 16),
        sums={"n_faster": "count"},
        sized_like=calls,
    )
    response_counts = histogram.groupBy(*CONSUMER_KEY).agg(
        F.expr("sum(count) AS n_answered")
    )
    # Nearest-rank p95: the highest latency with fewer than ceil(0.95 * n_answered) faster responses.
    percentiles = (
        ranked.join(materialize_lookup_table(response_counts, "answered"), CONSUMER_KEY)
        .filter("n_faster * 100 < n_answered * 95")
        .groupBy(*CONSUMER_KEY)
        .agg(F.expr("max(response_micros) / 1000 AS p95_ms"))
    )
    return totals.join(percentiles, CONSUMER_KEY, "left").select(
        *totals.columns[:-1], "p95_ms", "max_ms"
    )


def fit_delivery_time(calls: DataFrame, batch_size: int) -> DataFrame:
    """Fit a least-squares regression of response time on batch size per processor name and data type.

    The coefficients and the prediction for ``batch_size`` are null if all calls had the same batch size.
    """
    sizes_vary = "min(n_records) < max(n_records)"
    return (
        calls.filter("response_micros IS NOT NULL")
        .selectExpr("*", "response_micros / 1000 AS ms")
        .groupBy("processor_name", "data_type")
        .agg(
            F.count("*").alias("n_calls"),
            F.expr(f"if({sizes_vary}, regr_intercept(ms, n_records), NULL) AS base_ms"),
            F.expr(
                f"if({sizes_vary}, regr_slope(ms, n_records), NULL) AS per_record_ms"
            ),
        )
        .selectExpr("*", f"base_ms + per_record_ms * {batch_size} AS predicted_ms")
    )
