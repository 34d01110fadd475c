"""Journal the progress of a pass so it can be recovered if the pass crashes before updating the ledger.

If tasks can write directly to the folder, they save one entry per batch (:mod:`processors.journal`).
If only Spark's writers can, the delivery log acts as the journal: each interval gets its own task, whose
log output is committed as soon as it finishes.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backspool.functions.time import from_micros
from backspool.model import WORK_KEY, RecordKind
from backspool.operators.checkpoints import (
    save_event_checkpoints,
    save_session_checkpoints,
)
from backspool.operators.ledger import complete_intervals
from backspool.operators.range_join import IntervalStats
from backspool.plans.options import DeliveryOptions
from backspool.processors.journal import JOURNAL_COLUMNS
from backspool.processors.shared_folder import SharedFolder
from backspool.sources.files import (
    OwnedFolder,
    exists,
    full_uri,
    list_partitions,
    make_folder,
)
from backspool.sources.parquet import WriteResult
from backspool.sources.revisions import KeyedTable

logger = logging.getLogger(__name__)

# Whether tasks can write to a file system, keyed by application id, scheme and authority.
_write_access_cache: dict[tuple[str, ...], bool] = {}


@dataclass(frozen=True)
class Journal:
    """Stores the progress of one job's or deployment's passes as ``pass=ID/revision=N`` under ``folder``.

    N is the revision of ``ledger`` that claimed the pass's intervals. A pass removes its folder on
    completion, so any leftover folder belongs to a crashed pass.
    """

    folder: str
    ledger: KeyedTable
    log_folder: str
    options: DeliveryOptions

    def log_of(self, kind: RecordKind, revision: int) -> str:
        return f"{self.log_folder}/{kind.data_type}/revision={revision}"

    @contextmanager
    def recording(self, revision: int) -> Iterator[str | None]:
        """Yield the URI under which tasks write journal entries per data type, or None if they cannot.

        Saved entries are retained if the block raises an exception.
        """
        spark = self.ledger.spark
        pass_folder = OwnedFolder(spark, self.folder, "pass")
        entries_path = f"{pass_folder.path}/revision={revision}/entries"
        use_direct_writes = self.options.durable_acks and tasks_can_write(
            spark, self.folder
        )
        make_folder(
            spark,
            (
                entries_path
                if use_direct_writes
                else f"{pass_folder.path}/revision={revision}"
            ),
        )
        yield full_uri(spark, entries_path) if use_direct_writes else None
        pass_folder.remove()

    def recover(self, tables: Mapping[RecordKind, DataFrame]) -> list[WriteResult]:
        """Recover each crashed pass by storing its findings, then committing its progress to the ledger.

        Returns the ledger rows written. If recovery itself crashes, the next call retries it.
        """
        spark, results = self.ledger.spark, []
        for pass_id in list_partitions(spark, self.folder, "pass"):
            folder = f"{self.folder}/pass={pass_id}"
            if not exists(spark, f"{folder}/recovered"):
                for revision in list_partitions(spark, folder, "revision"):
                    results += self._recover_pass(
                        f"{folder}/revision={revision}/entries", revision, tables
                    )
                make_folder(spark, f"{folder}/recovered")
        return [result for result in results if result.n_rows]

    def _recover_pass(
        self, folder: str, revision: int, tables: Mapping[RecordKind, DataFrame]
    ) -> Iterator[WriteResult]:
        spark = self.ledger.spark
        claimed = self.ledger.changes(revision)
        interval_stats = IntervalStats.measure(claimed)
        as_of = from_micros(claimed.select(F.unix_micros("last_update")).first()[0])
        # Skip rows reclaimed by a later pass, since the crashed pass no longer owns them.
        join_key = [*self.ledger.key, "last_update"]
        owned_rows = self.ledger.read().join(
            claimed.select(*dict.fromkeys([*join_key, "job_id"])), join_key
        )
        for kind, records in tables.items():
            path = (
                f"{folder}/{kind.data_type}"
                if exists(spark, folder)
                else self.log_of(kind, revision)
            )
            if exists(spark, path):
                log_schema = self.options.log_schema(kind, records.schema)
                schema = StructType(
                    [field for field in log_schema if field.name in JOURNAL_COLUMNS]
                )
                entries = spark.read.schema(schema).parquet(
                    path, recursiveFileLookup=True
                )
                self.options.store_outputs(entries, kind, interval_stats)
                rows = owned_rows.filter(F.col("data_type") == kind.data_type)
                yield self.ledger.commit(
                    _apply_journal_entries(rows, entries, kind, as_of)
                ).written
        logger.warning(
            "took over the progress of the pass that claimed revision %d and died",
            revision,
        )


def save_checkpoints(
    rows: DataFrame, calls: DataFrame, kind: RecordKind, as_of: datetime
) -> DataFrame:
    """Update the checkpoints and counts of ledger rows from their intervals' logged or journalled calls."""
    # A batch may take several calls, so order them by running count rather than batch number.
    sequenced_calls = calls.withColumns(
        dict.fromkeys(["batch_no", "running_count"], F.col("n_counted"))
    )
    if kind.resumable:
        return save_event_checkpoints(
            rows, sequenced_calls, WORK_KEY, as_of, n_before="0", kind=kind
        ).drop("saved")
    return save_session_checkpoints(rows, sequenced_calls, WORK_KEY, as_of).drop(
        "n_saved"
    )


def _apply_journal_entries(
    rows: DataFrame, entries: DataFrame, kind: RecordKind, as_of: datetime
) -> DataFrame:
    """Apply journal entries and return the ledger rows that they complete or advance."""
    totals = entries.groupBy(*WORK_KEY).agg(
        F.expr("max(if(finished, n_counted, NULL)) AS final_count"),
        F.expr("count(acked) > 0 AS moved"),
    )
    checkpointed = save_checkpoints(rows, entries, kind, as_of).join(totals, WORK_KEY)
    updated_rows = checkpointed.filter(
        "final_count IS NOT NULL OR moved AND NOT processed"
    )
    return complete_intervals(updated_rows, "final_count", as_of).select(*rows.columns)


def tasks_can_write(spark: SparkSession, folder: str) -> bool:
    """Check whether a task can write a file under ``folder`` that is visible to Spark. Cached per file system."""
    cache_key = spark.sparkContext.applicationId, *urlsplit(full_uri(spark, folder))[:2]
    if cache_key not in _write_access_cache:
        with OwnedFolder(spark, folder) as probe_folder:
            target = SharedFolder(full_uri(spark, probe_folder.path))

            def write_probe(
                chunks: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                with suppress(OSError, pa.ArrowException):
                    target.put("probe", pa.table({"probe": [True]}))
                return chunks

            spark.range(1, numPartitions=1).mapInArrow(write_probe, "id long").collect()
            _write_access_cache[cache_key] = exists(
                spark, f"{probe_folder.path}/probe.parquet"
            )
        if not _write_access_cache[cache_key]:
            logger.warning(
                "tasks cannot write to %s, so progress is saved per leg rather than per batch",
                folder,
            )
    return _write_access_cache[cache_key]
