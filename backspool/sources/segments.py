"""Append-only Parquet tables with tiered compaction of small loads.

A **segment**, ``loads=A-B``, holds the rows of loads A to B and is committed by a single rename. When the
latest ``COMPACTION_FAN_IN`` segments each span the same number of loads, they are compacted into one. So n loads
leave about log n segments, and a row is rewritten at most about log n times, until its segment is large.

A process deletes only segments that it wrote. When it compacts an earlier process's segments, the originals
are kept and the compacted copy goes under ``_merged``, which a plain read of the table folder ignores.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from backspool.sources.files import (
    OwnedFolder,
    folder_bytes,
    list_partitions,
    list_partition_values,
    escape_glob,
    qualify_path,
)
from backspool.sources.parquet import (
    MAX_PUSHDOWN_VALUES,
    SMALL_PAGE_OPTIONS,
    build_in_filter,
    empty_table,
    write_measured,
)
from backspool.sources.scratch import materialize

COMPACTION_FAN_IN = 4
# Segments of at least this size are excluded from compaction.
LARGE_BYTES = 1 << 30

_COMPACTED_FOLDER = "_merged"
_PLACE = "_place"
_owned_folders: dict[str, OwnedFolder] = {}


class Segment(NamedTuple):
    first: int
    last: int
    aside: bool

    @property
    def name(self) -> str:
        return f"{_COMPACTED_FOLDER}/" * self.aside + f"loads={self.first}-{self.last}"


class SegmentedTable:
    """A table at ``path`` whose files are sorted by ``sort_by``, so that lookups skip most pages.

    Supports one writer at a time. Compaction may delete files referenced by an earlier, unevaluated :meth:`read`.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, sort_by: str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.sort_by = sort_by

    def segments(self) -> list[Segment]:
        """Return the minimal set of segments covering every load, oldest first."""
        all_segments = [
            Segment(*map(int, load_range.split("-")), in_compacted_folder)
            for in_compacted_folder, folder in [
                (False, self.path),
                (True, f"{self.path}/{_COMPACTED_FOLDER}"),
            ]
            for load_range in list_partition_values(self.spark, folder, "loads")
        ]
        active_segments = []
        for segment in sorted(
            all_segments, key=lambda segment: (segment.first, -segment.last)
        ):
            if not active_segments or segment.first > active_segments[-1].last:
                active_segments.append(segment)
        return active_segments

    def read(self) -> DataFrame:
        segments = self.segments()
        return (
            self._scan(segments) if segments else empty_table(self.spark, self.schema)
        )

    def append(self, rows: DataFrame) -> None:
        """Atomically append ``rows``, then compact segments as needed."""
        segments = self.segments()
        load_number = segments[-1].last + 1 if segments else 1
        if not self._publish(rows, Segment(load_number, load_number, False)):
            return
        segments.append(Segment(load_number, load_number, False))
        while self._due_to_merge(candidates := segments[-COMPACTION_FAN_IN:]):
            segments[-COMPACTION_FAN_IN:] = [self._merge(candidates)]

    def _due_to_merge(self, segments: Sequence[Segment]) -> bool:
        is_full_tier = (
            len(segments) == COMPACTION_FAN_IN
            and len({segment.last - segment.first for segment in segments}) == 1
        )
        return is_full_tier and all(
            folder_bytes(self.spark, self._folder(segment)) < LARGE_BYTES
            for segment in segments
        )

    def _merge(self, segments: Sequence[Segment]) -> Segment:
        in_place = all(
            self._folder(segment) in _owned_folders and not segment.aside
            for segment in segments
        )
        compacted = Segment(segments[0].first, segments[-1].last, not in_place)
        self._publish(self._scan(segments).repartitionByRange(self.sort_by), compacted)
        for segment in segments:
            owned_folder = _owned_folders.pop(self._folder(segment), None)
            if owned_folder is not None and (in_place or segment.aside):
                owned_folder.remove()
        return compacted

    def _publish(self, rows: DataFrame, segment: Segment) -> bool:
        with OwnedFolder(self.spark, f"{self.path}/_staging") as staging:
            if not self._write(rows, staging.path):
                return False
            if not staging.publish(self._folder(segment)):
                raise OSError(f"another writer has added {self._folder(segment)}")
        _owned_folders[staging.path] = staging
        return True

    def _write(self, rows: DataFrame, path: str) -> bool:
        """Write a segment and return whether it should be published."""
        return (
            write_measured(
                rows.sortWithinPartitions(self.sort_by), path, **SMALL_PAGE_OPTIONS
            ).n_rows
            > 0
        )

    def _scan(self, segments: Sequence[Segment]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, segments))

    def _folder(self, segment: Segment) -> str:
        return f"{self.path}/{segment.name}"


class BucketedTable(SegmentedTable):
    """A segmented table bucketed and sorted by the hash of ``key``, so that lookups never shuffle it.

    The bucket count is fixed at table creation to the session's ``spark.sql.shuffle.partitions``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ) -> None:
        default_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.n_buckets = min(
            list_partitions(spark, path, "buckets"), default=default_buckets
        )
        self.key = list(key)
        storage_schema = StructType([*schema, StructField(_PLACE, LongType())])
        super().__init__(
            spark,
            f"{qualify_path(spark, path)}/buckets={self.n_buckets}",
            storage_schema,
            _PLACE,
        )

    def look_up(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``lookup_keys``. The result may be a superset.

        Small key sets read one page per key per segment. Larger sets are shuffled to join with a bucketed scan.
        """
        distinct_keys = materialize(
            lookup_keys.select(*self.key).dropna().distinct().to(self._key_schema),
            "wanted",
        )
        if distinct_keys.n_rows <= MAX_PUSHDOWN_VALUES:
            return self.read().filter(
                build_in_filter(self._placed(distinct_keys.read()), _PLACE)
            )
        return self.read().join(
            distinct_keys.read().hint("shuffle_hash"), self.key, "left_semi"
        )

    @property
    def _key_schema(self) -> StructType:
        return StructType([self.schema[name] for name in self.key]).toNullable()

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Add a sort key of bucket id followed by key hash, so min/max statistics can prune files and pages."""
        bucket = F.pmod(F.hash(*self.key), F.lit(self.n_buckets)).cast("long")
        return rows.withColumn(
            _PLACE,
            F.shiftleft(bucket, 40) + F.shiftrightunsigned(F.xxhash64(*self.key), 24),
        )

    def _write(self, rows: DataFrame, path: str) -> bool:
        repartitioned = self._placed(rows).repartition(self.n_buckets, *self.key)
        writer = repartitioned.write.bucketBy(self.n_buckets, *self.key).sortBy(_PLACE)
        with self._catalog_entry() as table_name:
            writer.saveAsTable(table_name, "parquet", path=path, **SMALL_PAGE_OPTIONS)
        return True

    def _scan(self, segments: Sequence[Segment]) -> DataFrame:
        key_sql = ", ".join(f"`{name}`" for name in self.key)
        segment_glob = f"{escape_glob(self.path)}/{{{','.join(segment.name for segment in segments)}}}"
        location = segment_glob.replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"""CREATE TABLE {table_name} ({self.schema.toNullable().toDDL()}) USING parquet
                CLUSTERED BY ({key_sql}) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"""
            )
            return self.spark.table(table_name)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique catalog table name and drop the table on exit.

        Spark stores bucketing metadata only in the catalog. The table is external, so dropping it keeps the files.
        """
        table_name = f"spark_catalog.default.backspool_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
