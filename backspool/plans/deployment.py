"""Run one pass of every job in a job settings table, with crash recovery."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from backspool.functions.time import from_micros
from backspool.model import KINDS, LEDGER_KEY, Consumer, RecordKind
from backspool.operators.delivery import resolve_route
from backspool.operators.job_settings import validate_job_settings
from backspool.operators.rows import union_all
from backspool.operators.updates import merge_updates
from backspool.plans.journal import Journal
from backspool.plans.options import DeliveryOptions
from backspool.plans.passes import PassReport, run_pass
from backspool.plans.work import JobScope, plan_work
from backspool.processors import Identity, Processor
from backspool.settings import ReplaySettings
from backspool.sources.files import list_partitions
from backspool.sources.parquet import (
    WriteResult,
    empty_table,
    read_if_present,
    write_table,
)
from backspool.sources.revisions import KeyedTable
from backspool.sources.schemas import LEDGER

# Exceeds the gap between any two valid timestamps, so longer durations can safely be clamped to it.
_LONGEST_MILLIS = 20_000 * 366 * 86_400_000

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeploymentReport:
    """The validated ``settings`` of all jobs, the pass report, and each job's resulting ledger rows.

    ``failures`` has an error message for each job whose processor was unreachable or raised an error.
    """

    settings: DataFrame
    delivery: PassReport
    ledger: KeyedTable
    failures: Mapping[int, str]
    log_folder: str
    recoveries: Sequence[WriteResult]

    def recovered(self) -> DataFrame:
        """Return the ledger rows that a crashed run had completed or advanced, as recovered by this run."""
        return union_all(
            [
                empty_table(self.ledger.spark, self.ledger.schema),
                *map(WriteResult.read, self.recoveries),
            ]
        )

    def calls(self) -> DataFrame:
        """Return the record count of every logged call across runs, with the ``revision`` that claimed its interval."""
        schema = "job_id BIGINT, interval_start TIMESTAMP, batch_no BIGINT, n_records INT, revision BIGINT, wave BIGINT"
        logs = (
            read_if_present(self.ledger.spark, f"{self.log_folder}/{data_type}", schema)
            for data_type in KINDS
        )
        return union_all(logs).filter("n_records > 0")

    def merged_into(self, ledger: DataFrame) -> DataFrame:
        """Merge the results into ``ledger`` for the next run. If jobs share an interval, the highest ``job_id`` wins."""
        return merge_updates(
            ledger, self.ledger.read().withColumnRenamed("job_id", "update_id")
        ).drop("update_id")

    def totals(self) -> DataFrame:
        """Return ``n_due``, ``n_new``, ``n_batches`` and ``n_sent`` for each valid job."""
        valid_jobs = self.settings.filter("error IS NULL").selectExpr(
            "job_id", "0L AS n_batches", "0L AS n_sent"
        )
        return (
            union_all([self.delivery.intervals(), valid_jobs])
            .groupBy("job_id")
            .agg(
                F.expr("count_if(action != 'NEW') AS n_due"),
                F.expr("count_if(action = 'NEW') AS n_new"),
                F.expr("sum(n_batches) AS n_batches"),
                F.expr("sum(n_sent) AS n_sent"),
            )
        )


class DeploymentFailed(RuntimeError):
    """Raised when some jobs failed. All others have finished, and ``report`` holds the progress of every job."""

    def __init__(self, report: DeploymentReport) -> None:
        super().__init__(
            "; ".join(
                f"job {job_id}: {error}"
                for job_id, error in sorted(report.failures.items())
            )
        )
        self.report = report


def run_deployment(
    job_settings: DataFrame,
    ledger: DataFrame,
    tables: Mapping[RecordKind, DataFrame],
    processor_factory: Callable[[Identity], Processor],
    folder: str,
    as_of: datetime,
    **options: Any,
) -> DeploymentReport:
    """Run one pass of each valid job against ``ledger``, writing to ``folder``.

    Rejected jobs are logged and kept in the written settings; they do not block other jobs. All jobs
    share one pass, so each record table is scanned for all of them at once. Several jobs may use
    the same processor, so the resulting ledger rows are also keyed by ``job_id``.

    Rerunning on the same folder resumes each job from its saved progress, even if the previous run
    crashed: no completed interval is resent, and no ack or finding is lost. ``options`` are
    the fields of :class:`DeliveryOptions`.

    Raises:
        DeploymentFailed: After the pass, if any job's processor was unreachable or raised an error.
    """
    spark = ledger.sparkSession
    run_no = max(list_partitions(spark, f"{folder}/settings", "run"), default=0) + 1
    settings = write_table(
        validate_job_settings(job_settings), f"{folder}/settings/run={run_no}"
    )
    range_micros = {name: F.unix_micros(name) for name in ("range_start", "range_end")}
    routes, scopes, failures = {}, [], {}
    # Safe to collect: there is one configuration row per deployed job, regardless of data volume.
    for row in settings.withColumns(range_micros).collect():
        if row.error is not None:
            logger.warning(
                "job %s (%s) is rejected: %s", row.job_id, row.job_name, row.error
            )
            continue
        try:
            processor = processor_factory(
                Identity(row.processor_name, row.processor_version)
            )
            routes[row.job_id] = route = resolve_route(
                processor, row.job_name, row.batch_size
            )
        except Exception as error:
            logger.exception(
                "job %s (%s) cannot reach its processor", row.job_id, row.job_name
            )
            failures[row.job_id] = f"{type(error).__name__}: {error}"
            continue
        consumer = Consumer(*route.identity, row.data_type)
        scopes.append(JobScope.of(consumer, _settings_from_row(row), as_of, row.job_id))

    job_ledger = KeyedTable(
        spark, f"{folder}/ledger", f"job_id BIGINT, {LEDGER}", ["job_id", *LEDGER_KEY]
    )
    journal = Journal(
        f"{folder}/journal/deployment",
        job_ledger,
        f"{folder}/responses",
        DeliveryOptions(**options),
    )
    recoveries = journal.recover(tables)
    work = plan_work(
        ledger,
        scopes,
        as_of,
        own_rows=job_ledger.read() if job_ledger.latest_revision() else None,
    )
    report = run_pass(work, routes, tables, journal, as_of)
    if report.error is not None:
        failures.update(report.errors().collect())
    deployment_report = DeploymentReport(
        settings, report, job_ledger, failures, journal.log_folder, recoveries
    )
    if failures:
        raise DeploymentFailed(deployment_report)
    return deployment_report


def _settings_from_row(row: Row) -> ReplaySettings:
    def clamp_duration(millis: int) -> timedelta:
        return timedelta(
            milliseconds=max(-_LONGEST_MILLIS, min(millis, _LONGEST_MILLIS))
        )

    return ReplaySettings(
        job_name=row.job_name,
        start=from_micros(row.range_start),
        end=None if row.range_end is None else from_micros(row.range_end),
        data_type=row.data_type,
        length=clamp_duration(row.length_seconds * 1000),
        batch_size=row.batch_size,
        lag=clamp_duration(row.lag_ms),
        stale_after=clamp_duration(row.stale_ms),
        delay=timedelta(seconds=row.delay_seconds),
    )
