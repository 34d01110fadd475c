"""Test data builders and stub processors for the replay tests."""

from __future__ import annotations

import itertools
from collections.abc import Iterable
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from backspool import Batch, FunctionProcessor, ReplaySettings, Response
from backspool.processors import samples


def at(clock_time: str) -> datetime:
    return datetime.fromisoformat(f"2021-06-16T{clock_time}").replace(tzinfo=UTC)


# The intervals are [12:00, 13:00), [13:00, 14:00) and the truncated [14:00, 14:30).
SETTINGS = ReplaySettings(
    "test-job", at("12:00"), at("14:30"), batch_size=2, delay=timedelta(0)
)
MESSAGE_SETTINGS = replace(SETTINGS, data_type="MESSAGES")
EVENING = at("18:00")

EVENT_TIMES = {
    "e00": "11:59:59.999999",
    "e01": "12:00",
    "e02": "12:10",
    "e03": "12:10",
    "e04": "12:30",
    "e05": "12:59:59.999999",
    "e06": "14:00",
    "e07": "14:29:59.5",
    "e08": "14:30",
}


def events(spark: SparkSession, **extra_events: str) -> DataFrame:
    """Build the events in ``EVENT_TIMES`` and ``extra_events`` in reverse order, with every row duplicated."""
    rows = [
        (event_id, at(time), f"body of {event_id}")
        for event_id, time in {**EVENT_TIMES, **extra_events}.items()
    ]
    return table(
        spark, "event_id STRING, start_ts TIMESTAMP, body STRING", rows[::-1] * 2
    )


def messages(spark: SparkSession) -> DataFrame:
    rows = [
        ("A", "IN", 1, at("12:00:00.25")),
        ("B", "IN", 1, at("12:00:01.5")),
        ("A", "OUT", 1, at("12:00:02.75")),
        ("A", "IN", 2**60 + 1, at("12:00:03.9")),
        ("B", "OUT", 1, at("12:00:04.1")),
    ]
    return table(
        spark,
        "session_alias STRING, direction STRING, sequence BIGINT, ts TIMESTAMP",
        rows,
    )


def numbered_messages(
    spark: SparkSession, sequences: Iterable[int], bodies: Iterable[str | None] = ()
) -> DataFrame:
    """Build one session's messages, ten minutes apart starting at 12:00, with every row duplicated."""
    timestamps = (at("12:00") + timedelta(minutes=10 * n) for n in itertools.count())
    padded_bodies = itertools.chain(bodies, itertools.repeat("{}"))
    rows = [("A", "IN", *row) for row in zip(sequences, timestamps, padded_bodies)]
    return table(
        spark,
        "session_alias STRING, direction STRING, sequence BIGINT, ts TIMESTAMP, body STRING",
        rows * 2,
    )


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a JVM-backed DataFrame, so that reading it does not start Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def values(df: DataFrame, *expressions: str) -> list:
    """Collect SQL ``expressions`` (all columns by default) as sorted tuples, or as scalars for a single column."""
    columns = (df.selectExpr(*expressions) if expressions else df).toArrow().columns
    rows = zip(*(column.to_pylist() for column in columns))
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return sorted_rows if len(columns) > 1 else [row[0] for row in sorted_rows]


class StreamingInputDir:
    """A directory of Parquet files used as a streaming source."""

    def __init__(self, spark: SparkSession, path: Path, schema: str) -> None:
        path.mkdir()
        self.spark = spark
        self.path = path
        self.schema = schema
        self.stream = spark.readStream.schema(schema).parquet(str(path))

    def add(self, *rows: tuple) -> None:
        table(self.spark, self.schema, list(rows)).coalesce(1).write.parquet(
            str(self.path), mode="append"
        )


def acknowledging(version: str = "1.0") -> FunctionProcessor:
    return FunctionProcessor("audit", version, samples.ack_last)


def make_scripted_processor(
    outcomes: dict[int, Response | Exception],
) -> FunctionProcessor:
    """Build a processor that returns or raises ``outcomes[batch_no]`` on the first attempt at the 12:00 interval.

    All other batches are acknowledged.
    """
    noon = at("12:00")

    def handle_batch(batch: Batch) -> Response:
        outcome = outcomes.get(batch.batch_no)
        if outcome is None or batch.redelivery or batch.interval_start != noon:
            return samples.ack_last(batch)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    return FunctionProcessor("audit", "1.0", handle_batch)
