"""Read records by time range and by position."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backspool.functions.ordering import sorts_after
from backspool.functions.time import from_micros, instant, within
from backspool.model import RecordKind
from backspool.operators.rows import union_all
from backspool.sources.scratch import is_small

# Number of rows examined per requested record when looking for the end of a page.
_PAGE_LOOKAHEAD = 4


def with_positional_names(
    records: DataFrame, kind: RecordKind
) -> tuple[DataFrame, RecordKind]:
    """Rename input columns by position to avoid quoting and name collisions in joins."""
    column_mapping = {name: f"field_{i}" for i, name in enumerate(records.columns)}
    return records.toDF(*column_mapping.values()), kind.renamed(column_mapping)


def deduplicate_records(records: DataFrame, kind: RecordKind) -> DataFrame:
    """Drop duplicate records. Duplicates share a timestamp, and putting it first in the key makes the sort cheap."""
    return records.dropDuplicates(list(kind.order))


def record_keys(records: DataFrame, kind: RecordKind, *extra_cols: str) -> DataFrame:
    """Return the sort key and ``extra_cols`` of each distinct record, without reading payloads."""
    return records.select(*kind.order, *extra_cols).distinct()


def record_times(tables: Mapping[RecordKind, DataFrame], *extra_cols: str) -> DataFrame:
    """Return ``data_type``, ``record_ts`` and ``extra_cols`` for every distinct record in ``tables``."""
    return union_all(
        record_keys(records, kind, *extra_cols).select(
            F.lit(kind.data_type).alias("data_type"),
            F.col(kind.time).alias("record_ts"),
            *extra_cols,
        )
        for kind, records in tables.items()
    )


def scan_records(
    records: DataFrame, kind: RecordKind, start: datetime, end: datetime | None
) -> DataFrame:
    """Return all columns of the distinct records with ``start <= time < end``."""
    return deduplicate_records(records.filter(within(kind.time, start, end)), kind)


def lookup_record_keys(
    records: DataFrame, kind: RecordKind, lookup_ids: DataFrame, max_ids: int
) -> DataFrame:
    """Return the id and time of each stored record listed in ``lookup_ids``, which has at most ``max_ids`` rows.

    Uses a union and aggregation instead of a join, so heavily duplicated ids on either side are
    reduced before the shuffle. A small ``lookup_ids`` is also broadcast to prefilter the records.
    """
    lookup_ids = lookup_ids.select(*kind.ids)
    if is_small(max_ids):
        records = records.join(F.broadcast(lookup_ids), list(kind.ids), "left_semi")
    return (
        union_all(
            [
                records.select(*kind.ids, kind.time),
                lookup_ids.selectExpr("*", "true AS wanted"),
            ]
        )
        .groupBy(*kind.ids)
        .agg(F.min(kind.time).alias(kind.time), F.max("wanted").alias("wanted"))
        .dropna()
        .drop("wanted")
    )


def find_position(candidates: DataFrame, kind: RecordKind, by: str) -> tuple | None:
    """Return the sort key of the candidate with the maximum ``by``, or ``None`` if there are no candidates."""
    row = (
        candidates.orderBy(F.desc(by))
        .select(F.unix_micros(kind.time), *kind.tie_breakers)
        .first()
    )
    return None if row is None else (from_micros(row[0]), *row[1:])


def seek(records: DataFrame, kind: RecordKind, after: Sequence | None) -> DataFrame:
    """Return the records strictly after the sort key ``after``, which need not match a stored record."""
    if after is None:
        return records
    return records.filter(
        sorts_after(kind.order, [instant(after[0]), *map(F.lit, after[1:])])
    )


def read_page(
    records: DataFrame, kind: RecordKind, after: Sequence | None, limit: int
) -> DataFrame:
    """Return the first ``limit`` distinct records after a position, with a one-based ``row_no``.

    A top-k over the key columns first finds an upper time bound for the page, so that only the
    payloads up to that time are read and shuffled. If duplicates leave too few distinct keys in the
    top-k, the entire remaining range is deduplicated instead.
    """
    remaining = seek(records, kind, after)
    top_keys = (
        remaining.select(*kind.order)
        .orderBy(*kind.order)
        .limit(_PAGE_LOOKAHEAD * limit)
    )
    n_distinct, max_time = (
        top_keys.distinct().agg(F.count("*"), F.max(F.unix_micros(kind.time))).first()
    )
    if n_distinct >= limit:
        remaining = remaining.filter(F.col(kind.time) <= instant(max_time))
    page = deduplicate_records(remaining, kind).orderBy(*kind.order).limit(limit)
    return page.withColumn(
        "row_no", F.row_number().over(Window.orderBy(*kind.order)).cast("long")
    )
