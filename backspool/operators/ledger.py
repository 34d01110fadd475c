"""Query and update the interval ledger, which tracks each consumer's progress.

Update operators return every row, with a flag column marking the rows they changed.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backspool.functions.time import instant, within
from backspool.model import CONSUMER_KEY, LEDGER_KEY, PROCESSOR_KEY, Consumer
from backspool.sources.schemas import CURSOR, SESSIONS


def consumer_filter(consumer: Consumer) -> Column:
    predicates = (F.col(name) == value for name, value in zip(CONSUMER_KEY, consumer))
    return functools.reduce(operator.and_, predicates)


def consumer_pushdown_filter(consumers: Iterable[Consumer]) -> Column:
    """Build a pushdown predicate that matches these consumers' rows, and possibly others."""
    predicates = (
        F.col(name).isin(*set(values))
        for name, values in zip(CONSUMER_KEY, zip(*consumers))
    )
    return functools.reduce(operator.and_, predicates, F.lit(True))


def scan_ledger(
    ledger: DataFrame, consumer: Consumer, start: datetime, end: datetime | None
) -> DataFrame:
    """Return a consumer's intervals that start in ``[start, end)``, regardless of when they end."""
    return ledger.filter(
        consumer_filter(consumer) & within("interval_start", start, end)
    )


def deployed_intervals(ledger: DataFrame, job_settings: DataFrame) -> DataFrame:
    """Return the ledger rows whose processor version is referenced by a job."""
    return ledger.join(job_settings, PROCESSOR_KEY, "left_semi")


def due_reason(stale_before: Column) -> Column:
    """Classify a row as ``UNFINISHED``, ``STALE`` or null. No row is stale if ``stale_before`` is null."""
    return F.when(F.expr("NOT processed"), "UNFINISHED").when(
        F.col("last_update") < stale_before, "STALE"
    )


def due_intervals(
    ledger: DataFrame, as_of: datetime, stale_after: timedelta, bounded: bool = True
) -> DataFrame:
    """Return the rows due for processing, with a ``reason``. Unbounded runs never reprocess an interval."""
    stale_before = instant(as_of - stale_after) if bounded else F.lit(None)
    return ledger.withColumn("reason", due_reason(stale_before)).filter(
        "reason IS NOT NULL"
    )


def first_due_intervals(
    intervals: DataFrame, k: int = 1, group: Sequence[str] = tuple(CONSUMER_KEY)
) -> DataFrame:
    """Return the ``k`` oldest intervals per group. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*group).orderBy("interval_start"))
    return intervals.withColumn("_rank", rank).filter(f"_rank <= {k}").drop("_rank")


def initial_ledger_state(as_of: datetime) -> dict[str, Column]:
    """Return the column values of a ledger row before any records are sent."""
    return {
        "processed": F.expr("false"),
        "last_update": instant(as_of),
        "last_event": F.expr(f"CAST(NULL AS {CURSOR})"),
        "last_messages": F.expr(f"CAST(NULL AS {SESSIONS})"),
        "n_events": F.expr("0L"),
        "n_messages": F.expr("0L"),
    }


def update_where(df: DataFrame, condition: str, values: dict[str, Column]) -> DataFrame:
    """Set columns to ``values`` in the rows that match the SQL ``condition``."""
    predicate = F.expr(condition)
    return df.withColumns(
        {
            name: F.when(predicate, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def register_intervals(
    ledger: DataFrame, requests: DataFrame, as_of: datetime
) -> DataFrame:
    """Insert requested keys that are missing from the ledger as unprocessed intervals.

    The request with the lowest ``update_id`` sets ``interval_end``. Adds ``inserted`` and ``n_refused``,
    the number of requests per key that inserted nothing. A rejected request is not an error.
    """
    requests_by_key = (
        requests.select(*LEDGER_KEY, "interval_end", "update_id")
        .distinct()
        .groupBy(*LEDGER_KEY)
        .agg(
            F.min_by("interval_end", "update_id").alias("wanted_end"),
            F.count("*").alias("n_asked"),
        )
    )
    joined = ledger.join(requests_by_key, LEDGER_KEY, "full").selectExpr(
        "*", "processed IS NULL AS inserted"
    )
    return (
        update_where(
            joined,
            "inserted",
            {"interval_end": F.col("wanted_end"), **initial_ledger_state(as_of)},
        )
        .withColumn("n_refused", F.expr("coalesce(n_asked, 0) - int(inserted)"))
        .drop("wanted_end", "n_asked")
    )


def reopen_intervals(
    ledger: DataFrame,
    as_of: datetime,
    stale_after: timedelta,
    consumer: Consumer | None = None,
) -> DataFrame:
    """Reset stale processed rows to unprocessed, optionally for one consumer only. Adds ``reopened``.

    Recovery state is preserved.
    """
    is_stale = due_reason(instant(as_of - stale_after)).eqNullSafe("STALE")
    flagged = ledger.withColumn(
        "reopened", is_stale & consumer_filter(consumer) if consumer else is_stale
    )
    return update_where(
        flagged, "reopened", {"processed": F.lit(False), "last_update": instant(as_of)}
    )


def complete_intervals(
    ledger: DataFrame, final_count_col: str, as_of: datetime
) -> DataFrame:
    """Mark rows with a non-null ``final_count_col`` as processed. Adds ``completed``.

    The flag and count are set and the event cursor is cleared in a single row update, so a crash
    cannot leave them inconsistent. Session checkpoints are kept for progress reporting.
    """
    flagged = ledger.selectExpr("*", f"{final_count_col} IS NOT NULL AS completed")
    events_completed = "completed AND data_type = 'EVENTS'"
    messages_completed = "completed AND data_type = 'MESSAGES'"
    return flagged.withColumns(
        {
            "processed": F.expr("processed OR completed"),
            "last_update": F.when(F.col("completed"), instant(as_of)).otherwise(
                F.col("last_update")
            ),
            "last_event": F.expr(f"if({events_completed}, NULL, last_event)"),
            "n_events": F.expr(f"if({events_completed}, {final_count_col}, n_events)"),
            "n_messages": F.expr(
                f"if({messages_completed}, {final_count_col}, n_messages)"
            ),
        }
    ).drop(final_count_col)
