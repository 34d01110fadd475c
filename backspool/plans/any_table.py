"""Replay an arbitrary timestamped table from outside the platform."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from backspool.model import RecordKind
from backspool.operators.admission import validate_rows
from backspool.plans.replay import Replay, RunReport
from backspool.processors import Processor
from backspool.settings import ReplaySettings
from backspool.sources.parquet import append_missing
from backspool.sources.scratch import scratch_scope


def replay_table(
    table: DataFrame,
    time_column: str,
    id_columns: Sequence[str],
    settings: ReplaySettings,
    processor: Processor,
    folder: str,
    as_of: datetime | None = None,
    **options: Any,
) -> RunReport:
    """Replay the table's rows as events, ordered by time and then id, with all other columns unchanged.

    Rows that cannot be ordered or acked are written to ``quarantine`` under ``folder``, with the reason.
    ``options`` are passed to :class:`Replay`.
    """
    spark = table.sparkSession
    kind = RecordKind("EVENTS", time_column, tuple(id_columns))
    replay = Replay(spark, settings, processor, folder, kind=kind, **options)
    with scratch_scope(spark):
        accepted, rejected = validate_rows(table, kind)
        append_missing(rejected, f"{folder}/quarantine")
        return replay.run(accepted, as_of)
