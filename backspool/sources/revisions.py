"""Merge-on-read Parquet tables, updated by appending numbered revisions. Files are immutable.

``changes/revision=N`` holds the rows of the N-th write, and ``snapshots/revision=N`` the full
table as of that write. Readers merge the latest snapshot with later changes. A revision is
committed by a single folder rename, so the file system must support atomic renames. Folders older
than the latest snapshot are only history, and may be archived once no running job depends on them.

Concurrent writers may share a table, but each key must have only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backspool.sources.files import OwnedFolder, list_partitions
from backspool.sources.parquet import WriteResult, empty_table, write_measured

COMPACT_AFTER_REVISIONS = 32


@dataclass(frozen=True)
class Commit:
    """The result of a commit. ``written`` is readable only if it is non-empty."""

    revision: int
    written: WriteResult


class KeyedTable:
    """An upsert table that resolves each ``key`` to the row with the highest ``precedence``.

    ``precedence`` is a SQL expression; by default the last write wins. Each write must contain at
    most one row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        precedence: str = "revision",
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.precedence = precedence

    def latest_revision(self) -> int:
        return max([0, *self._revisions("changes"), *self._revisions("snapshots")])

    def read(self, revision: int | None = None) -> DataFrame:
        """Read the table as of ``revision`` (default: latest). The result is isolated from later writes."""
        snapshots = self._revisions("snapshots", up_to=revision)[-1:]
        changes = self._revisions("changes", after=max([0, *snapshots]), up_to=revision)
        if not changes:
            if not snapshots:
                return empty_table(self.spark, self.schema)
            return self._scan("snapshots", snapshots).drop("revision")
        rows = self._scan("changes", changes)
        if snapshots:
            rows = rows.unionByName(self._scan("snapshots", snapshots))
        return (
            self._merge(rows)
            if len(snapshots) + len(changes) > 1
            else rows.drop("revision")
        )

    def changes(self, revision: int) -> DataFrame:
        """Read the rows written in ``revision``, including any columns outside the table schema."""
        return self.spark.read.parquet(self._folder("changes", revision))

    def seed(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows``. No-op if the table already has a revision."""
        if not self._revisions("changes") and not self._revisions("snapshots"):
            self._snapshot(rows, 0)

    def commit(
        self, rows: DataFrame, metrics: Mapping[str, str] | None = None
    ) -> Commit:
        """Atomically commit ``rows`` as the next revision. Empty input creates no revision.

        Columns outside the table schema are kept in the revision's files as an audit trail.
        """
        with OwnedFolder(self.spark, f"{self.path}/staging") as staging:
            write_result = write_measured(rows, staging.path, metrics)
            while True:
                latest = self.latest_revision()
                if not write_result.n_rows:
                    return Commit(latest, write_result)
                if staging.publish(self._folder("changes", latest + 1)):
                    return Commit(latest + 1, replace(write_result, path=staging.path))

    def compact_if_long(self) -> None:
        """Write a snapshot once enough revisions have accumulated, to keep read cost bounded."""
        changes = self._revisions(
            "changes", after=max([0, *self._revisions("snapshots")])
        )
        if len(changes) >= COMPACT_AFTER_REVISIONS:
            # Sort by key so that selective reads can skip most of the snapshot.
            self._snapshot(self.read(changes[-1]).orderBy(*self.key), changes[-1])

    def _merge(self, rows: DataFrame) -> DataFrame:
        columns = [name for name in rows.columns if name != "revision"]
        values_sql = ", ".join(name for name in columns if name not in self.key)
        deduplicated = rows.groupBy(*self.key).agg(
            F.expr(f"max_by(struct({values_sql}), {self.precedence}) AS winner")
        )
        return deduplicated.selectExpr(
            *(name if name in self.key else f"winner.{name}" for name in columns)
        )

    def _snapshot(self, rows: DataFrame, revision: int) -> None:
        with OwnedFolder(self.spark, f"{self.path}/staging") as staging:
            rows.write.parquet(staging.path)
            staging.publish(self._folder("snapshots", revision))

    def _folder(self, subfolder: str, revision: int) -> str:
        return f"{self.path}/{subfolder}/revision={revision}"

    def _revisions(
        self, subfolder: str, after: int = -1, up_to: int | None = None
    ) -> list[int]:
        revisions = list_partitions(self.spark, f"{self.path}/{subfolder}", "revision")
        return [n for n in revisions if n > after and (up_to is None or n <= up_to)]

    def _scan(self, subfolder: str, revisions: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/{subfolder}"
        )
        return reader.parquet(
            *(self._folder(subfolder, revision) for revision in revisions)
        )
