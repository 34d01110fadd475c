"""Run a single pass: claim pending intervals in the ledger, deliver them, and commit their outcomes."""

from __future__ import annotations

import itertools
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backspool.functions.ordering import HAS_CURSOR
from backspool.model import WORK_KEY, RecordKind
from backspool.operators.delivery import deliver
from backspool.operators.ledger import complete_intervals
from backspool.operators.owed import with_count_behind_cursor
from backspool.operators.range_join import IntervalStats
from backspool.operators.responses import HANDSHAKE_OUTCOME
from backspool.operators.waves import CONTINUES
from backspool.plans.journal import Journal, save_checkpoints
from backspool.processors import Identity
from backspool.processors.courier import Route
from backspool.processors.shared_folder import SharedFolder
from backspool.session import SparkThreadPool, map_concurrently
from backspool.sources.parquet import WriteResult, empty_table
from backspool.sources.schemas import LEDGER
from backspool.sources.scratch import materialize, scratch_scope

# Response columns that describe an interruption, and the interval outcome derived from them.
INTERRUPTION_COLUMNS = ("handshake_required", "new_name", "new_version", "error")
OUTCOME = f"CASE WHEN error IS NOT NULL THEN 'FAILED' WHEN handshake_required THEN {HANDSHAKE_OUTCOME} END"

_PASS_RESULT_SCHEMA = f"job_id BIGINT, action STRING, {LEDGER}, outcome STRING, n_sent BIGINT, n_batches BIGINT, error STRING"

_CLAIM_METRICS = {
    **IntervalStats.METRICS,
    "n_cursors": f"count_if({HAS_CURSOR})",
    "data_types": "collect_set(data_type)",
}
COMMIT_METRICS = {
    "n_completed": "count_if(processed)",
    "n_to_retry": "count_if(outcome = 'CONTINUE')",
    "error": "min(error)",
    "new_identity": "min(if(outcome = 'STOP', array(new_name, new_version), NULL))",
}


@dataclass(frozen=True)
class PassReport:
    """The results of one pass. ``revision`` is the ledger revision that claimed its intervals."""

    spark: SparkSession
    revision: int
    extent: IntervalStats
    waves: Sequence[WriteResult]

    def intervals(self) -> DataFrame:
        """Return the committed ledger rows, with ``action``, ``outcome``, ``n_sent`` and ``n_batches``.

        The outcome is ``NONE`` for an uninterrupted interval, ``CONTINUE`` after a handshake with the
        same identity, ``STOP`` after a handshake with a different one, and ``FAILED`` after an error.
        """
        if not self.waves:
            return empty_table(self.spark, _PASS_RESULT_SCHEMA)
        df = self.spark.read.schema(_PASS_RESULT_SCHEMA).parquet(
            *(wave.path for wave in self.waves)
        )
        return df.filter("outcome != 'RUNNING'")

    def errors(self) -> DataFrame:
        """Return one ``error`` for each ``job_id`` whose processor failed."""
        return (
            self.intervals()
            .groupBy("job_id")
            .agg(F.min("error").alias("error"))
            .dropna()
        )

    @property
    def n_intervals(self) -> int:
        return self.extent.n_intervals

    @property
    def n_completed(self) -> int:
        return sum(self._measured("n_completed"))

    @property
    def n_to_retry(self) -> int:
        return sum(self._measured("n_to_retry"))

    @property
    def error(self) -> str | None:
        return next(self._measured("error"), None)

    @property
    def new_identity(self) -> Identity | None:
        return next(
            (Identity(*fields) for fields in self._measured("new_identity")), None
        )

    def _measured(self, metric: str) -> Iterator:
        return (
            wave.metrics[metric]
            for wave in self.waves
            if wave.metrics[metric] is not None
        )


def run_pass(
    work: DataFrame,
    routes: Mapping[int, Route],
    tables: Mapping[RecordKind, DataFrame],
    journal: Journal,
    as_of: datetime,
) -> PassReport:
    """Deliver the planned ``work`` of all jobs together, using the route for each ``job_id``.

    The intervals are committed to the journal's ledger as unprocessed before anything is sent. They are
    committed again with their checkpoints after a wave in which an interval ends, concurrently with the
    following waves. Until then, all progress is tracked in the journal.
    """
    ledger = journal.ledger
    options = journal.options
    spark = journal.ledger.spark
    claim = ledger.commit(work, _CLAIM_METRICS)
    stats = IntervalStats.from_metrics(claim.written.metrics)
    if not stats.n_intervals:
        return PassReport(spark, claim.revision, stats, [])
    # All data types share the findings table, which supports only one writer at a time.
    output_lock = threading.Lock()

    def deliver_and_commit(kind: RecordKind) -> list[WriteResult]:
        claimed_df = claim.written.read().filter(f"data_type = '{kind.data_type}'")
        if kind.resumable and claim.written.metrics["n_cursors"]:
            counted_df = with_count_behind_cursor(
                claimed_df, WORK_KEY, tables[kind], kind, stats
            )
            claimed_df = materialize(counted_df, "claimed").read()
        else:
            claimed_df = claimed_df.selectExpr("*", "0L AS n_before")
        journal_folder = journal_path and SharedFolder(
            f"{journal_path}/{kind.data_type}"
        )
        waves = deliver(
            tables[kind],
            kind,
            claimed_df.selectExpr("*", "action != 'NEW' AS redelivery"),
            routes,
            journal.log_of(kind, claim.revision),
            extent=stats,
            leg_size=options.leg_size(saved_by_spark=not journal_folder),
            duties=options.duties._replace(
                journal=journal_folder, log_is_journal=not journal_folder
            ),
            findings=options.finding_columns,
        )
        commits = []

        def commit_waves(pending: Sequence[WriteResult]) -> None:
            if options.before_settling is not None:
                options.before_settling(pending[-1].metrics["n_continuing"])
            responses = spark.read.schema(pending[0].schema).parquet(
                *(wave.path for wave in pending)
            )
            with output_lock:
                options.store_outputs(responses, kind, stats)
            running_df = (
                commits[-1]
                .read()
                .filter("outcome = 'RUNNING'")
                .select(*claimed_df.columns)
                if commits
                else claimed_df
            )
            commits.append(
                ledger.commit(
                    _merge_responses(running_df, responses, kind, as_of), COMMIT_METRICS
                ).written
            )

        _commit_concurrently(waves, commit_waves)
        return commits

    kinds = [
        kind for kind in tables if kind.data_type in claim.written.metrics["data_types"]
    ]
    with scratch_scope(spark), journal.recording(claim.revision) as journal_path:
        write_results = list(
            itertools.chain(*map_concurrently(spark, deliver_and_commit, kinds))
        )
    ledger.compact_if_long()
    return PassReport(spark, claim.revision, stats, write_results)


def _commit_concurrently(
    waves: Iterator[WriteResult], commit: Callable[[Sequence[WriteResult]], None]
) -> None:
    """Commit waves on a background thread while delivery continues.

    The first wave is committed immediately. Later waves are buffered until an interval has ended and
    no commit is in progress, or until the last wave is done.
    """
    first_wave = next(waves)
    with closing(waves), SparkThreadPool(first_wave.spark, 1) as pool:
        future, n_running, pending = (
            pool.submit(commit, [first_wave]),
            first_wave.metrics["n_continuing"],
            [],
        )
        for wave in waves:
            pending.append(wave)
            if future.done():
                future.result()
                if wave.metrics["n_continuing"] != n_running:
                    future, n_running, pending = (
                        pool.submit(commit, pending),
                        wave.metrics["n_continuing"],
                        [],
                    )
        future.result()
    if pending:
        commit(pending)


def _merge_responses(
    running_df: DataFrame, responses: DataFrame, kind: RecordKind, as_of: datetime
) -> DataFrame:
    """Merge wave responses into the ledger rows of the running intervals."""
    totals_df = responses.groupBy(*WORK_KEY).agg(
        F.expr("max(running_count) AS n_sent"),
        F.expr("max(batch_no) + 1 AS n_batches"),
        F.expr(f"max_by({CONTINUES}, running_count) AS continues"),
        *(F.expr(f"max({name}) AS {name}") for name in INTERRUPTION_COLUMNS),
    )
    outcomes_df = (
        save_checkpoints(running_df, responses, kind, as_of)
        .join(totals_df, WORK_KEY, "left")
        .selectExpr(
            *running_df.columns,
            "coalesce(n_sent, 0) AS n_sent",
            "coalesce(n_batches, 0) AS n_batches",
            "new_name",
            "new_version",
            "error",
            f"coalesce({OUTCOME}, if(continues, 'RUNNING', 'NONE')) AS outcome",
        )
    )
    return mark_completed_intervals(outcomes_df, as_of)


def mark_completed_intervals(df: DataFrame, as_of: datetime) -> DataFrame:
    """Mark the rows whose ``outcome`` is ``NONE`` as processed, with a record count of ``n_before + n_sent``."""
    counted_df = df.selectExpr(
        "*", "if(outcome = 'NONE', n_before + n_sent, NULL) AS final_count"
    )
    return complete_intervals(counted_df, "final_count", as_of).drop("completed")
