"""Store the findings a processor emits and quarantine the records it fails to process."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backspool.model import PASS_KEY, RecordKind
from backspool.operators.delivery import response_schema
from backspool.operators.range_join import IntervalStats
from backspool.operators.rows import repartition_by_key
from backspool.sources.parquet import append_missing, empty_table, read_if_present

_ORIGIN_COLUMNS = ["job_id", *PASS_KEY]


@dataclass(frozen=True)
class FindingsTable:
    """A Parquet table of findings at ``path``, with ``columns`` given as a DDL string.

    Each finding is stored with its ``job_id`` (0 outside a deployment), processor, ``interval_start`` and ``batch_no``.
    Findings are deduplicated on their non-null ``key`` columns within each job, processor and interval.
    """

    path: str
    columns: str
    key: Sequence[str]

    def read(self, spark: SparkSession) -> DataFrame:
        origin_schema = "job_id BIGINT, processor_name STRING, processor_version STRING, interval_start TIMESTAMP"
        return read_if_present(
            spark, self.path, f"{origin_schema}, batch_no BIGINT, {self.columns}"
        )

    def add(self, responses: DataFrame, interval_stats: IntervalStats) -> None:
        """Store the findings from logged ``responses``, whose intervals are covered by ``interval_stats``."""
        key = [*_ORIGIN_COLUMNS, *self.key]
        # Count using a single nested field so that the scan prunes the others.
        count_field = F.col("findings")[
            responses.schema["findings"].dataType.elementType.names[-1]
        ]
        n_findings = responses.select(F.sum(F.array_size(count_field))).first()[0] or 0
        rows = repartition_by_key(
            responses.selectExpr(*_ORIGIN_COLUMNS, "batch_no", "inline(findings)"),
            key,
            n_findings,
        )
        append_missing(
            rows.dropDuplicates(key),
            self.path,
            key,
            interval_stats.may_hold("interval_start"),
        )


@dataclass(frozen=True)
class Quarantine:
    """Dead-letter storage for records that make a processor fail, with one table per data type under ``path``.

    A failed batch is bisected and retried, so the processor must retain nothing from a failed call. A record is
    rejected only after failing on its own; all others are still delivered in order. One bad record in a batch of n
    costs about 2 log2(n) extra calls. The errors in ``outages`` are not attributed to any record: they stop the
    interval as usual, so that a processor outage does not quarantine every record.
    """

    path: str
    outages: tuple[type[Exception], ...] = (ConnectionError, TimeoutError)

    def read(self, records: DataFrame, kind: RecordKind) -> DataFrame:
        """Return each full rejected ``record`` with its ``record_id``, ``error``, job, processor, interval and batch."""
        spark = records.sparkSession
        empty_responses = empty_table(
            spark, response_schema(kind, records.schema, rejections=True)
        )
        return read_if_present(
            spark,
            f"{self.path}/{kind.data_type}",
            _extract_rejections(empty_responses, kind).schema,
        )

    def add(
        self, responses: DataFrame, kind: RecordKind, interval_stats: IntervalStats
    ) -> None:
        """Store the rejected records from logged ``responses``, deduplicated per job, processor and interval."""
        key = [*_ORIGIN_COLUMNS, "record_id"]
        rows = _extract_rejections(responses, kind).dropDuplicates(key)
        append_missing(
            rows,
            f"{self.path}/{kind.data_type}",
            key,
            interval_stats.may_hold("interval_start"),
        )


def _extract_rejections(responses: DataFrame, kind: RecordKind) -> DataFrame:
    record_id = F.struct(
        *(F.col("rejected.record")[name].alias(name) for name in kind.ids)
    ).alias("record_id")
    return responses.filter("rejected IS NOT NULL").select(
        *_ORIGIN_COLUMNS, "batch_no", record_id, "rejected.*"
    )
