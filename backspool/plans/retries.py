"""Retry quarantined records after their processor has been fixed."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backspool.model import BOUNDS
from backspool.operators.range_join import join_intervals
from backspool.plans.replay import Replay, RunReport
from backspool.settings import SettingsError
from backspool.sources.files import encode_folder_name
from backspool.sources.parquet import empty_table
from backspool.sources.revisions import KeyedTable

_NEVER_STALE = timedelta(days=100 * 365)


class QuarantineRetries:
    """Retries the records in the quarantine of ``replay``, across all versions of its processor.

    Each **round** snapshots the unreleased records and replays them in order from the quarantine's own copies,
    without reading the source table. A round has its own ledger and journal, so after a crash or an outage the
    next call resumes it without repeating completed intervals. Findings go to the replay's table. The replay's
    ledger is unchanged because it already counts these records, and the quarantine is left intact as history.

    The processor receives only the quarantined records, so it lacks any state built from the surrounding records.
    """

    def __init__(self, replay: Replay, record_schema: StructType) -> None:
        if replay.options.quarantine is None:
            raise SettingsError("the replay has no quarantine")
        self.replay = replay
        self.quarantine = replay.options.quarantine
        self._name = replay.connect().identity.name
        self._no_records = empty_table(replay.spark, record_schema)
        self._folder = f"{self.quarantine.path}/retries/{encode_folder_name(self._name, replay.kind.data_type)}"
        outcome_schema = StructType.fromDDL(
            "n_retries INT, released_by STRING, last_error STRING"
        )
        schema = outcome_schema.add(
            self.quarantine.read(self._no_records, replay.kind).schema["record_id"]
        )
        self._outcomes = KeyedTable(
            replay.spark, f"{self._folder}/outcomes", schema, ["record_id"]
        )

    def status(self) -> DataFrame:
        """Return one row per quarantined ``record``, with its ``record_id``, ``n_retries`` and ``error``.

        ``released_by`` is the processor version that accepted the record, in which case ``error`` is null. Otherwise
        ``error`` comes from the latest retry, or is the minimum of the original errors if there has been no retry.
        """
        quarantined_df = (
            self.quarantine.read(self._no_records, self.replay.kind)
            .filter(F.col("processor_name") == self._name)
            .groupBy("record_id")
            .agg(F.first("record").alias("record"), F.min("error").alias("error"))
        )
        return quarantined_df.join(
            self._outcomes.read(), "record_id", "left"
        ).selectExpr(
            "record_id",
            "record",
            "coalesce(n_retries, 0) AS n_retries",
            "released_by",
            "if(n_retries IS NULL, error, last_error) AS error",
        )

    def run(
        self, as_of: datetime | None = None, *, give_up_after: int | None = None
    ) -> int:
        """Run or resume one retry round, and return the number of records released.

        A new round skips records that have already been retried ``give_up_after`` times.

        Raises:
            ReplayFailed: The processor had an outage. The next call resumes the round.
        """
        replay = self.replay
        folder = f"{self._folder}/round={self._outcomes.latest_revision() + 1}"
        pending_df = (
            self.status()
            .filter("released_by IS NULL")
            .select("record_id", "record", "n_retries")
        )
        pending_df = (
            pending_df
            if give_up_after is None
            else pending_df.filter(F.col("n_retries") < give_up_after)
        )
        snapshot = KeyedTable(
            replay.spark, f"{folder}/records", pending_df.schema, ["record_id"]
        )
        if (
            not snapshot.latest_revision()
            and not snapshot.commit(pending_df).written.n_rows
        ):
            return 0
        options = replace(
            replay.options,
            quarantine=replace(self.quarantine, path=f"{folder}/quarantine"),
        )
        settings = replace(replay.settings, stale_after=_NEVER_STALE)
        kind = replace(replay.kind, arrival=None)
        retry_job = Replay(
            replay.spark, settings, replay.processor, folder, kind=kind, **vars(options)
        )
        outcomes_df = _outcomes(
            snapshot.read(), retry_job.run(snapshot.read().select("record.*"), as_of)
        )
        write_result = self._outcomes.commit(
            outcomes_df, {"n_released": "count(released_by)"}
        ).written
        self._outcomes.compact_if_long()
        return write_result.metrics["n_released"]


def _outcomes(snapshot_df: DataFrame, report: RunReport) -> DataFrame:
    """Return retry outcomes for the records in completed intervals. Other records count as not retried."""
    kind = report.replay.kind
    version = report.identity.version
    record_times_df = snapshot_df.select(
        "record_id", "n_retries", F.col("record")[kind.time].alias("time")
    )
    completed_df = report.ledger().filter("processed").select(*BOUNDS)
    retried_df = join_intervals(
        record_times_df,
        replace(kind, time="time", ids=("record_id",), fine_time=()),
        completed_df,
    )
    rejected_df = report.replay.options.quarantine.read(
        snapshot_df.select("record.*"), kind
    )
    errors_df = rejected_df.filter(F.col("processor_version") == version).selectExpr(
        "record_id", "error AS last_error"
    )
    return retried_df.join(errors_df, "record_id", "left").select(
        "record_id",
        (F.col("n_retries") + 1).alias("n_retries"),
        F.when(F.col("last_error").isNull(), version).alias("released_by"),
        "last_error",
    )
