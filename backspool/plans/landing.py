"""Ingest a mixed wire feed into flat, deduplicated tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backspool.model import EVENTS, MESSAGES, RecordKind
from backspool.operators.feed import (
    first_valid_records,
    validate_envelopes,
    unwrap_envelopes,
)
from backspool.operators.rows import union_all
from backspool.session import map_concurrently
from backspool.sources.parquet import empty_table, find_missing_rows
from backspool.sources.schemas import FEED_ENVELOPES
from backspool.sources.segments import SegmentedTable


class LandingZone:
    """The segmented Parquet tables ``events``, ``messages`` and ``quarantine`` under ``folder``.

    Loads are deduplicated against the tables themselves, so duplicates are detected however late they
    arrive and a repeated or partial load is safe. Small segments are compacted as they accumulate, so the
    number of files a load opens does not grow with the number of earlier loads. Supports one writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        empty_df = empty_table(spark, FEED_ENVELOPES)
        self._tables = {
            kind: SegmentedTable(
                spark,
                f"{folder}/{name}",
                unwrap_envelopes(empty_df, kind).schema,
                kind.ids[-1],
            )
            for kind, name in [(EVENTS, "events"), (MESSAGES, "messages")]
        }
        quarantine_schema = empty_df.withColumn("reason", F.lit("")).schema
        self._quarantine = SegmentedTable(
            spark, f"{folder}/quarantine", quarantine_schema, "envelope_id"
        )

    def land(self, envelopes: DataFrame) -> None:
        """Append new records and quarantine invalid ones, which can never be replayed."""
        envelopes_by_kind = {
            EVENTS: envelopes,
            MESSAGES: envelopes.filter("event IS NULL"),
        }
        invalid_df = (
            validate_envelopes(envelopes)
            .filter("fault IS NOT NULL")
            .selectExpr(*envelopes.columns, "fault AS reason")
        )
        loads = [
            *(
                (first_valid_records(envelopes_by_kind[kind], kind), table, kind.ids)
                for kind, table in self._tables.items()
            ),
            (invalid_df.distinct(), self._quarantine, ["envelope_id"]),
        ]
        map_concurrently(self.spark, lambda load: _insert_missing(*load), loads)

    def records(self, kind: RecordKind) -> DataFrame:
        return self._tables[kind].read()

    def quarantine(self) -> DataFrame:
        return self._quarantine.read()

    def outcomes(self, envelopes: DataFrame) -> DataFrame:
        """Return the ingestion outcome of each distinct envelope, based on the current table contents."""
        validated_df = validate_envelopes(envelopes).select(
            "envelope_id", "kind", "fault", "record_ts"
        )
        landed_ids_df = union_all(
            self.records(kind).select("envelope_id") for kind in self._tables
        )
        return (
            validated_df.distinct()
            .join(
                landed_ids_df.withColumn("landed", F.lit(True)), "envelope_id", "left"
            )
            .selectExpr(
                "envelope_id",
                "kind",
                """CASE WHEN kind = 'NONE' THEN 'IGNORED' WHEN fault IS NOT NULL THEN fault
                        WHEN landed THEN 'LANDED' ELSE 'DUPLICATE' END AS outcome""",
                "record_ts",
            )
        )


def _insert_missing(
    df: DataFrame, table: SegmentedTable, key_columns: Sequence[str]
) -> None:
    table.append(
        find_missing_rows(df, table.read(), key_columns) if table.segments() else df
    )
