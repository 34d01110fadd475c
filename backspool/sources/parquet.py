"""Helpers for reading and writing Parquet tables."""

from __future__ import annotations

import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backspool.functions.equality import comparable_row
from backspool.sources.files import exists

# Observed metrics are delivered as a listener event, which a busy driver may drop.
METRICS_TIMEOUT_SECONDS = 20
# Maximum number of ids to push down as an IN filter. Beyond this, a full scan is just as cheap.
MAX_PUSHDOWN_VALUES = 500
# Keep pages small, since a point lookup reads one page per id per file.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


@dataclass(frozen=True)
class WriteResult:
    """A newly written table and the metrics collected during the write."""

    spark: SparkSession
    path: str
    schema: StructType
    metrics: Mapping[str, Any]

    @property
    def n_rows(self) -> int:
        return self.metrics["n_rows"]

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


def write_measured(
    rows: DataFrame, path: str, metrics: Mapping[str, str] | None = None, **options: str
) -> WriteResult:
    """Write a new table and collect its row count and ``metrics`` (SQL aggregates), normally in the same job."""
    observation = Observation()
    spark = rows.sparkSession
    aggregates = [
        F.expr(f"{sql} AS {name}")
        for name, sql in {"n_rows": "count(*)", **(metrics or {})}.items()
    ]
    rows.observe(observation, *aggregates).write.options(**options).parquet(path)
    metric_values = (
        await_observed_metrics(observation)
        or spark.read.schema(rows.schema)
        .parquet(path)
        .agg(*aggregates)
        .first()
        .asDict()
    )
    return WriteResult(spark, path, rows.schema, metric_values)


def await_observed_metrics(observation: Observation) -> dict[str, Any] | None:
    """Return the observed metrics of a completed action, or None on timeout."""
    results = []
    thread = threading.Thread(
        target=lambda: results.append(observation.get), daemon=True
    )
    thread.start()
    thread.join(METRICS_TIMEOUT_SECONDS)
    return results[0] if results else None


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new table and return a DataFrame that reads it. Fails if the path already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimizer prune the relation from any plan."""
    return spark.createDataFrame([], schema).limit(0)


def read_if_present(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    if not exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def build_in_filter(lookup_keys: DataFrame, column: str) -> Column | None:
    """Build a pushdown IN filter from the ``column`` values in ``lookup_keys``, or None if there are too many."""
    values = (
        lookup_keys.select(column)
        .dropna()
        .distinct()
        .limit(MAX_PUSHDOWN_VALUES + 1)
        .toArrow()[column]
        .to_pylist()
    )
    return F.col(column).isin(values) if len(values) <= MAX_PUSHDOWN_VALUES else None


def find_missing_rows(
    rows: DataFrame,
    existing: DataFrame,
    key: Sequence[str] | None = None,
    scan_filter: Column | None = None,
) -> DataFrame:
    """Return the rows not in ``existing``, matching on ``key`` if given and on all columns otherwise.

    ``scan_filter`` restricts ``existing`` to possible matches. Without it, a small load pushes down its keys.
    """
    scan_filter = (
        build_in_filter(rows, key[-1]) if scan_filter is None and key else scan_filter
    )
    existing = existing if scan_filter is None else existing.filter(scan_filter)
    if not key:
        return rows.join(
            existing, comparable_row(rows) == comparable_row(existing), "left_anti"
        )
    # Spark can broadcast a small load in the semi-join, so the table is scanned but not shuffled.
    return rows.join(
        existing.join(rows, list(key), "left_semi"), list(key), "left_anti"
    ).to(rows.schema)


def append_missing(
    rows: DataFrame,
    path: str,
    key: Sequence[str] | None = None,
    scan_filter: Column | None = None,
) -> None:
    """Idempotently append the rows not yet in the table at ``path``. See :func:`find_missing_rows`."""
    if exists(rows.sparkSession, path):
        rows = find_missing_rows(
            rows,
            rows.sparkSession.read.schema(rows.schema).parquet(path),
            key,
            scan_filter,
        )
    writer = (
        rows.sortWithinPartitions(key[-1]).write.options(**SMALL_PAGE_OPTIONS)
        if key
        else rows.write
    )
    writer.parquet(path, "append")
