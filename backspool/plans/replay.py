"""The main entry point: replay records to a processor and checkpoint its progress."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backspool.functions.time import from_micros, instant
from backspool.model import (
    BOUNDS,
    CONSUMER_KEY,
    KINDS,
    LEDGER_KEY,
    PASS_KEY,
    Consumer,
    RecordKind,
)
from backspool.operators.delivery import resolve_route, response_schema
from backspool.operators.intervals import with_interval_readiness
from backspool.operators.ledger import initial_ledger_state, scan_ledger
from backspool.operators.rows import union_all
from backspool.plans.journal import Journal
from backspool.plans.options import DeliveryOptions
from backspool.plans.passes import PassReport, run_pass
from backspool.plans.work import JobScope, plan_work
from backspool.processors import Identity, Processor
from backspool.processors.courier import Route
from backspool.settings import ReplaySettings, SettingsError
from backspool.sources.files import encode_folder_name
from backspool.sources.parquet import empty_table, read_if_present
from backspool.sources.revisions import KeyedTable
from backspool.sources.schemas import LEDGER

logger = logging.getLogger(__name__)


class Replay:
    """A replay job that stores its ``ledger``, journal and delivery log under ``folder``.

    Any number of jobs and processor versions that read the same tables may share a folder, as long
    as no two process the same interval for the same processor version concurrently.

    Args:
        kind: The time and id columns of a table other than the platform's events and messages.
        deadline: For a ``kind`` with an arrival column, the time by which an interval's records must
            have been stored, as an expression over its bounds.
        options: The fields of :class:`DeliveryOptions`, such as ``findings``, ``quarantine`` or ``leg_records``.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: ReplaySettings,
        processor: Processor,
        folder: str,
        *,
        kind: RecordKind | None = None,
        deadline: Column | None = None,
        **options: Any,
    ) -> None:
        self.kind = kind or KINDS[settings.data_type]
        if self.kind.data_type != settings.data_type:
            raise SettingsError(
                f"the job replays {settings.data_type}, not {self.kind.data_type}"
            )
        if settings.stale_after < timedelta(0):
            raise SettingsError(
                "with a negative stale_after, no interval would ever stay finished"
            )
        self.spark = spark
        self.settings = settings
        self.processor = processor
        self.folder = folder
        self.options = DeliveryOptions(**options)
        self.ledger = KeyedTable(spark, f"{folder}/ledger", LEDGER, LEDGER_KEY)
        self.log_folder = f"{folder}/responses"
        self._deadline = deadline

    def connect(self) -> Route:
        """Request the processor's identity and return its route."""
        return resolve_route(
            self.processor, self.settings.job_name, self.settings.batch_size
        )

    def run(
        self,
        records: DataFrame,
        as_of: datetime | None = None,
        *,
        max_intervals: int | None = None,
        max_retries: int | None = None,
        route: Route | None = None,
    ) -> RunReport:
        """Run passes until no intervals are pending at ``as_of``, which defaults to now.

        Intervals interrupted by a handshake are resumed from the committed ledger after the configured
        ``delay``. Retries are unlimited unless ``max_retries`` is given. If the processor's identity
        changes, the run ends early and reports it; the next run then replays everything to the new
        identity. ``max_intervals`` limits each pass, not the run. A caller that has just checked the
        identity with :meth:`connect` should pass the result as ``route``.

        Raises:
            ReplayFailed: The processor raised an error or exhausted ``max_retries``.
        """
        as_of = as_of or datetime.now(UTC)
        route = route or self.connect()
        passes: list[PassReport] = []
        report = RunReport(self, route.identity, records.schema, passes)
        n_retries = 0
        while True:
            last_pass = self._run_pass(route, records, as_of, max_intervals)
            passes.append(last_pass)
            if last_pass.error is not None:
                raise ReplayFailed(
                    f"processor {route.identity} failed: {last_pass.error}", report
                )
            if last_pass.new_identity is not None:
                logger.warning(
                    "stopped: %s came back as %s",
                    route.identity,
                    last_pass.new_identity,
                )
                return report
            if last_pass.n_to_retry:
                if n_retries == max_retries:
                    raise ReplayFailed(
                        f"processor {route.identity} keeps asking for handshakes",
                        report,
                    )
                n_retries += 1
                logger.warning(
                    "%s asked for a handshake in %d intervals",
                    route.identity,
                    last_pass.n_to_retry,
                )
                time.sleep(max(self.settings.delay.total_seconds(), 0))
            elif last_pass.n_intervals != max_intervals:
                return report

    def run_pass(
        self, records: DataFrame, as_of: datetime, *, max_intervals: int | None = None
    ) -> PassReport:
        """Run a single pass. The caller is responsible for handling interruptions and errors."""
        return self._run_pass(self.connect(), records, as_of, max_intervals)

    def register(self, intervals: DataFrame, as_of: datetime) -> None:
        """Extend the ledger with the given contiguous intervals instead of fixed-length ones.

        Time that the ledger already covers is trimmed, and intervals within the lag are skipped.
        """
        identity = self.connect().identity
        high_watermark = (
            self.intervals_of(identity)
            .selectExpr("unix_micros(max(interval_end))")
            .first()[0]
        )
        start = F.greatest(
            "interval_start",
            instant(self.settings.start if high_watermark is None else high_watermark),
        )
        consumer_columns = (
            F.lit(value).alias(name)
            for name, value in zip(CONSUMER_KEY, self._consumer(identity))
        )
        new_intervals_df = (
            with_interval_readiness(
                intervals.withColumn("interval_start", start), as_of, self.settings.lag
            )
            .filter("mature AND interval_start < interval_end")
            .select(*consumer_columns, *BOUNDS)
        )
        self.ledger.commit(new_intervals_df.withColumns(initial_ledger_state(as_of)))

    def intervals_of(self, identity: Identity) -> DataFrame:
        """Return the current ledger rows for a processor identity within the job's time range."""
        return scan_ledger(
            self.ledger.read(),
            self._consumer(identity),
            self.settings.start,
            self.settings.end,
        )

    def responses(
        self, record_schema: StructType, revisions: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the folder's delivery log for this data type, optionally limited to the given pass ``revisions``."""
        schema = (
            response_schema(self.kind, record_schema)
            .add("revision", "long")
            .add("wave", "long")
        )
        folder = f"{self.log_folder}/{self.kind.data_type}"
        if revisions is None:
            log_df = read_if_present(self.spark, folder, schema)
        elif revisions:
            reader = self.spark.read.schema(schema).option("basePath", folder)
            log_df = reader.parquet(
                *(f"{folder}/revision={revision}" for revision in revisions)
            )
        else:
            log_df = empty_table(self.spark, schema)
        # A log used as the journal also contains marker rows for intervals that needed no processor call.
        return log_df.filter("n_records > 0")

    def _consumer(self, identity: Identity) -> Consumer:
        return Consumer(*identity, self.kind.data_type)

    def _run_pass(
        self,
        route: Route,
        records: DataFrame,
        as_of: datetime,
        max_intervals: int | None,
    ) -> PassReport:
        if max_intervals is not None and max_intervals <= 0:
            raise SettingsError(f"max_intervals must be positive, not {max_intervals}")
        report = self._deliver(route, records, as_of, max_intervals)
        logger.info(
            "%s: completed %d of %d intervals",
            route.identity,
            report.n_completed,
            report.n_intervals,
        )
        return report

    def _deliver(
        self,
        route: Route,
        records: DataFrame,
        as_of: datetime,
        max_intervals: int | None,
    ) -> PassReport:
        scope = JobScope.of(self._consumer(route.identity), self.settings, as_of)
        tables = {self.kind: records}
        journal_path = f"{self.folder}/journal/{encode_folder_name(route.job_name, *scope.consumer)}"
        journal = Journal(journal_path, self.ledger, self.log_folder, self.options)
        journal.recover(tables)
        work = plan_work(
            self.ledger.read(),
            [scope],
            as_of,
            max_intervals=max_intervals,
            deadline=self._deadline,
        )
        return run_pass(work, {scope.job_id: route}, tables, journal, as_of)


@dataclass(frozen=True)
class RunReport:
    """The passes of one run for one processor ``identity``, with methods to read their output."""

    replay: Replay
    identity: Identity
    record_schema: StructType
    passes: Sequence[PassReport]

    @property
    def new_identity(self) -> Identity | None:
        """The processor's new identity, if the run stopped because it changed."""
        return self.passes[-1].new_identity

    @property
    def last_end(self) -> datetime | None:
        """The latest end time of the intervals that the run claimed."""
        end_times = [
            report.extent.last_end for report in self.passes if report.n_intervals
        ]
        return from_micros(max(end_times)) if end_times else None

    def intervals(self) -> DataFrame:
        """Return the union of :meth:`PassReport.intervals` over all passes, with a 1-based ``pass_no``."""
        return union_all(
            report.intervals().withColumn("pass_no", F.lit(pass_no))
            for pass_no, report in enumerate(self.passes, start=1)
        )

    def responses(self) -> DataFrame:
        """Return this run's processor responses, with their ``pass_no``."""
        revisions = [report.revision for report in self.passes if report.n_intervals]
        pass_no = F.array_position(
            F.lit(revisions).cast("array<long>"), F.col("revision")
        )
        return self.replay.responses(self.record_schema, revisions).withColumn(
            "pass_no", pass_no.cast("int")
        )

    def ledger(self) -> DataFrame:
        """Return the job's ledger rows, including those that this run did not update."""
        return self.replay.intervals_of(self.identity)

    def summary(self, **aggregates: str) -> DataFrame:
        """Return :meth:`ledger` with this run's call totals; see :func:`with_call_totals`."""
        return with_call_totals(self.ledger(), self.responses(), **aggregates)


class ReplayFailed(RuntimeError):
    """Raised when the processor fails. All progress is saved in the ledger, so the run can be restarted."""

    def __init__(self, message: str, report: RunReport) -> None:
        super().__init__(message)
        self.report = report


def with_call_totals(
    ledger: DataFrame, responses: DataFrame, **aggregates: str
) -> DataFrame:
    """Add each interval's ``n_batches``, ``n_sent`` and any extra SQL ``aggregates`` over its responses."""
    aggregates = {"n_batches": "count(*)", "n_sent": "sum(n_records)", **aggregates}
    totals_df = responses.groupBy(*PASS_KEY).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    return ledger.join(totals_df, PASS_KEY, "left").fillna(0, ["n_batches", "n_sent"])
