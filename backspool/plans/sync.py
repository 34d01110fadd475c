"""Incrementally sync a record table to a destination table in scheduled runs.

Row order does not matter in a table, so no batching is needed: each run is one join and one append.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backspool.functions.time import instant
from backspool.model import KINDS, Consumer
from backspool.operators.ledger import complete_intervals
from backspool.operators.range_join import IntervalStats, join_intervals
from backspool.operators.scans import deduplicate_records
from backspool.plans.work import JobScope, plan_work
from backspool.processors import Identity
from backspool.settings import ReplaySettings
from backspool.sources.parquet import append_missing, read_if_present
from backspool.sources.revisions import KeyedTable

_SYNC_LOG_SCHEMA = "interval_start TIMESTAMP, synced_at TIMESTAMP"


@dataclass(frozen=True)
class Destination:
    """Two Parquet tables under ``folder``, with sync progress tracked in a ledger under ``identity``.

    ``records`` holds one row per record, with its ``interval_start`` and ``synced_at``, the ``as_of`` time of
    the run that first copied it. ``sweeps`` is the sync log, with those two columns for every sync of an interval.
    """

    folder: str
    identity: Identity = Identity("table-sync", "1")

    def read(self, source_df: DataFrame) -> DataFrame:
        """Read the synced records using the schema of ``source_df``.

        Adds ``n_deliveries``, the number of syncs of a record's interval, counting from the one that first copied it.
        """
        spark = source_df.sparkSession
        records = read_if_present(
            spark,
            f"{self.folder}/records",
            f"{source_df.schema.toDDL()}, {_SYNC_LOG_SCHEMA}",
        )
        recency_rank = F.row_number().over(
            Window.partitionBy("interval_start").orderBy(F.desc("synced_at"))
        )
        sync_log_df = read_if_present(spark, f"{self.folder}/sweeps", _SYNC_LOG_SCHEMA)
        return records.join(
            sync_log_df.withColumn("n_deliveries", recency_rank.cast("long")),
            sync_log_df.columns,
        )


def sync_table(
    records: DataFrame,
    settings: ReplaySettings,
    as_of: datetime,
    ledger: KeyedTable,
    destination: Destination,
) -> int:
    """Sync the intervals that are new, incomplete or stale at ``as_of``, and return how many were synced.

    An interval is marked processed only after its records are written to the destination. Repeating
    a run, even after a failure at any step, does not create duplicates.
    """
    kind = KINDS[settings.data_type]
    scope = JobScope.of(
        Consumer(*destination.identity, kind.data_type), settings, as_of
    )
    claim = ledger.commit(
        plan_work(ledger.read(), [scope], as_of), IntervalStats.METRICS
    ).written
    if not claim.n_rows:
        return 0
    work = claim.read()
    stats = IntervalStats.from_metrics(claim.metrics)
    sync_log_df = work.select(
        "interval_start", "interval_end", instant(as_of).alias("synced_at")
    )
    matched_df = join_intervals(records, kind, sync_log_df, stats).drop("interval_end")
    append_missing(sync_log_df.drop("interval_end"), f"{destination.folder}/sweeps")
    append_missing(
        deduplicate_records(matched_df, kind),
        f"{destination.folder}/records",
        kind.ids,
        stats.may_hold(kind.time),
    )
    counts_df = matched_df.groupBy("interval_start").agg(
        F.count_distinct(*kind.order).alias("n_records")
    )
    completed_df = work.join(counts_df, "interval_start", "left").fillna(0, "n_records")
    ledger.commit(complete_intervals(completed_df, "n_records", as_of))
    ledger.compact_if_long()
    return claim.n_rows
