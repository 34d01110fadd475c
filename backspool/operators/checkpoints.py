"""Derive checkpoints from resolved acks and merge them into the ledger.

The input has one row per batch: ``batch_no``, ``running_count`` (the attempt's cumulative record
count, including that batch) and ``acked`` (the acked record's sort key, or null).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backspool.functions.ordering import to_cursor
from backspool.functions.sessions import merge_sessions
from backspool.functions.time import SECOND, floor_to, instant
from backspool.model import EVENTS, MESSAGES, RecordKind
from backspool.operators.ledger import update_where
from backspool.operators.rows import last_per_key

# An attempt that resumes from a cursor continues from the count stored with that cursor.
COUNT_AT_CURSOR = "if(last_event IS NULL, 0, n_events)"


def event_checkpoints(
    batches: DataFrame,
    key_cols: Sequence[str],
    *extra_cols: str,
    kind: RecordKind = EVENTS,
) -> DataFrame:
    """Return the latest ack per key as a ``cursor``, with its batch number and ``extra_cols``."""
    cursor = to_cursor(kind, batches.schema["acked"].dataType, F.col("acked"))
    acks = batches.filter("acked IS NOT NULL").select(
        *key_cols, "batch_no", *extra_cols, cursor.alias("cursor")
    )
    return last_per_key(acks, key_cols, "batch_no")


def session_checkpoints(
    batches: DataFrame, key_cols: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Return the latest acked message in either direction per key and alias, with ``ts`` floored to seconds."""
    acks = batches.filter("acked IS NOT NULL").select(
        *key_cols,
        *(f"acked.{name}" for name in MESSAGES.ids),
        floor_to("acked.ts", SECOND).alias("ts"),
        "batch_no",
        *extra_cols,
    )
    return last_per_key(acks, [*key_cols, "session_alias"], "batch_no")


def save_event_checkpoints(
    ledger: DataFrame,
    batches: DataFrame,
    key_cols: Sequence[str],
    as_of: datetime,
    *,
    n_before: str = COUNT_AT_CURSOR,
    kind: RecordKind = EVENTS,
) -> DataFrame:
    """Update each acked ledger row's cursor, and count events through the end of its last acked batch.

    ``n_before`` is a SQL expression for the number of events the attempt skipped. Adds a ``saved`` flag.
    """
    checkpoints = event_checkpoints(batches, key_cols, "running_count", kind=kind).drop(
        "batch_no"
    )
    joined = ledger.join(checkpoints, list(key_cols), "left")
    updates = {
        "last_event": F.col("cursor"),
        "n_events": F.expr(f"{n_before} + running_count"),
        "last_update": instant(as_of),
    }
    return update_where(joined, "cursor IS NOT NULL", updates).selectExpr(
        *ledger.columns, "cursor IS NOT NULL AS saved"
    )


def save_session_checkpoints(
    ledger: DataFrame, batches: DataFrame, key_cols: Sequence[str], as_of: datetime
) -> DataFrame:
    """Upsert the checkpoints of acked aliases, and count messages through the last acked batch.

    Other aliases are unchanged. Adds ``n_saved``, the number of upserted entries at the end of the list.
    """
    checkpoints = (
        session_checkpoints(batches, key_cols, "running_count")
        .groupBy(*key_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct(*MESSAGES.ids, "ts"))).alias(
                "acked_sessions"
            ),
            F.max("running_count").alias("running_count"),
        )
    )
    joined = ledger.join(checkpoints, list(key_cols), "left")
    updates = {
        "last_messages": merge_sessions("last_messages", "acked_sessions"),
        "n_messages": F.col("running_count"),
        "last_update": instant(as_of),
    }
    return update_where(joined, "acked_sessions IS NOT NULL", updates).selectExpr(
        *ledger.columns, "coalesce(array_size(acked_sessions), 0) AS n_saved"
    )
