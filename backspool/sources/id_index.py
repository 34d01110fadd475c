"""Secondary index for looking up records by id in a table organized by time."""

from __future__ import annotations

import functools
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backspool.model import RecordKind
from backspool.sources.scratch import broadcast_if_small
from backspool.sources.segments import BucketedTable, SegmentedTable

# Spark formats the scheme prefix of file URIs inconsistently, so strip it before comparing paths.
_SCHEME_PATTERN = "^[^:/]*:/*"


class IdIndex:
    """An index of a static table's sort keys, stored under ``folder`` and bucketed by id hash.

    The index tracks which source files it covers. On first use it indexes new files, and lookups exclude
    the keys of deleted files, so the table may grow, expire or be rewritten between runs. Files must not
    be modified in place. No index is built for a table without input files.
    """

    def __init__(self, records: DataFrame, kind: RecordKind, folder: str) -> None:
        self._records = records
        self._kind = kind
        self._folder = folder
        self._present = {
            re.sub(_SCHEME_PATTERN, "", uri) for uri in records.inputFiles()
        }

    def narrowed_to(self, lookup_ids: DataFrame) -> DataFrame:
        """Return the sort keys of the records matching ``lookup_ids``. The result may be a superset."""
        if not self._present:
            return self._records.select(*self._kind.order)
        keys_table, deleted_files = self._up_to_date
        candidates = keys_table.look_up(lookup_ids)
        if deleted_files:
            deleted_file_ids = broadcast_if_small(
                self._listing(deleted_files).select(_file_id()), len(deleted_files)
            )
            candidates = candidates.join(deleted_file_ids, "file_id", "left_anti")
        return candidates.select(*self._kind.order)

    @functools.cached_property
    def _up_to_date(self) -> tuple[BucketedTable, set[str]]:
        """Index any new files, then return the keys table and the indexed files no longer in the source."""
        spark = self._records.sparkSession
        sort_columns = self._kind.order
        source_keys = self._records.select(
            *sort_columns,
            F.regexp_replace("_metadata.file_path", _SCHEME_PATTERN, "").alias("file"),
        )
        keys_table = BucketedTable(
            spark,
            f"{self._folder}/keys",
            source_keys.select(*sort_columns, _file_id()).schema,
            self._kind.ids,
        )
        files_table = SegmentedTable(
            spark, f"{self._folder}/files", source_keys.select("file").schema, "file"
        )
        # Safe to collect: one path per file, like the file listing the driver already holds.
        indexed_files = set(files_table.read().toArrow()["file"].to_pylist())
        if new_files := self._present - indexed_files:
            # Filtering on the file path prunes already indexed files from the scan.
            new_keys = (
                source_keys.filter(F.col("file").isin(*new_files))
                if indexed_files
                else source_keys
            )
            keys_table.append(new_keys.select(*sort_columns, _file_id()).distinct())
            files_table.append(self._listing(new_files))
        return keys_table, indexed_files - self._present

    def _listing(self, files: set[str]) -> DataFrame:
        return self._records.sparkSession.createDataFrame(
            pa.table({"file": sorted(files)})
        )


def _file_id() -> Column:
    return F.xxhash64("file").alias("file_id")
