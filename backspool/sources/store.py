"""Readers for the platform's input tables, each stored as a ``NAME.parquet`` file or directory in one folder."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from backspool.model import EVENTS, MESSAGES, RecordKind
from backspool.sources.files import escape_glob
from backspool.sources.schemas import TABLES

RECORD_TABLES = {EVENTS: "stored_events", MESSAGES: "stored_messages"}
RESPONSE_TABLES = {EVENTS: "event_responses", MESSAGES: "message_responses"}


@dataclass(frozen=True)
class FileFeed:
    """An untransformed Parquet file ``stream``. Each file has all its columns and can be read independently."""

    stream: DataFrame

    def read(self, spark: SparkSession, uris: Iterable[str]) -> DataFrame:
        return spark.read.schema(self.stream.schema).parquet(
            *(escape_glob(unquote(uri)) for uri in uris)
        )


@dataclass(frozen=True)
class Store:
    """Read-only access to the tables in ``folder``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(TABLES[name]) if name in TABLES else self.spark.read
        )
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def stream(self, name: str, max_bytes_per_trigger: int | None = None) -> DataFrame:
        """Read the table as a file stream that also picks up files added later.

        Files are only roughly in arrival order. Without a limit, each micro-batch reads all
        available files, which preserves arrival order across micro-batches. Set a limit only
        for jobs that tolerate out-of-order input.
        """
        reader = self.spark.readStream.schema(TABLES[name])
        if max_bytes_per_trigger is not None:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
        # The file stream source rejects a path to a single file but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")

    def feed(self, name: str) -> FileFeed:
        """Return the table as a :class:`FileFeed`, for jobs that must process a backlog in arrival-order slices."""
        return FileFeed(self.stream(name))

    def records(self, kind: RecordKind) -> DataFrame:
        return self.table(RECORD_TABLES[kind])

    def all_records(self) -> dict[RecordKind, DataFrame]:
        return {kind: self.records(kind) for kind in RECORD_TABLES}

    def responses(self, kind: RecordKind) -> DataFrame:
        return self.table(RESPONSE_TABLES[kind])

    def all_responses(self) -> dict[RecordKind, DataFrame]:
        return {kind: self.responses(kind) for kind in RESPONSE_TABLES}

    def ledger(self) -> DataFrame:
        return self.table("interval_ledger")
