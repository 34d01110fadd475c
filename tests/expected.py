"""Helpers for comparing a job's output with DuckDB results on the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from backspool.jobs.catalog import JobFunction, expected_sql
from backspool.sources.schemas import TABLES
from backspool.sources.scratch import scratch_scope


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in [*TABLES, "events"]:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return connection


def _normalize_table(table: pa.Table) -> pa.Table:
    """Drop time zones and nullability constraints, then sort by the non-floating-point columns."""
    schema = pa.schema(
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    )
    sort_columns = [
        field.name for field in schema if not pa.types.is_floating(field.type)
    ]
    return table.cast(schema).sort_by([(name, "ascending") for name in sort_columns])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n-- differs from --\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for field in actual.schema:
        if actual[field.name].equals(expected[field.name]):
            continue
        pairs = zip(actual[field.name].to_pylist(), expected[field.name].to_pylist())
        for i, (actual_value, expected_value) in enumerate(pairs):
            if isinstance(expected_value, float):
                expected_value = pytest.approx(expected_value, rel=1e-9, abs=1e-6)
            assert (
                actual_value == expected_value
            ), f"{actual.slice(i, 1).to_pylist()} != {expected.slice(i, 1).to_pylist()}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(result_df.toArrow(), connect(data_dir).sql(sql).to_arrow_table())


def assert_job_matches_sql(
    spark: SparkSession, job: JobFunction, data_dir: str
) -> None:
    with scratch_scope(spark):
        assert_matches_sql(job(spark, data_dir), expected_sql(job), data_dir)
