"""Default replay settings shared by the jobs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from backspool.functions.grid import IntervalGrid
from backspool.functions.time import HOUR
from backspool.model import Consumer
from backspool.settings import ReplaySettings
from backspool.sources.parquet import write_table
from backspool.sources.scratch import new_folder

START = datetime(2024, 3, 4, 0, 30, tzinfo=UTC)
END = datetime(2024, 3, 5, 22, 50, tzinfo=UTC)
AS_OF = datetime(2024, 3, 6, tzinfo=UTC)
HORIZON = AS_OF - HOUR
BATCH_SIZE = 300

HOURS = IntervalGrid(START, END, HOUR)
UNBOUNDED_HOURLY_GRID = IntervalGrid(START, None, HOUR)

AUDIT_CONSUMER = Consumer("audit", "1.0", "EVENTS")
RECON_CONSUMER = Consumer("recon", "1.0", "MESSAGES")

EVENT_BACKFILL = ReplaySettings("audit-backfill", START, END)
MESSAGE_BACKFILL = ReplaySettings("recon-backfill", START, END, data_type="MESSAGES")


def output_folder(spark: SparkSession, output: str | None) -> str:
    return output or new_folder(spark, "output")


def write_ledger(ledger_df: DataFrame, output: str | None) -> DataFrame:
    """Write the full ledger under the table name that jobs expect, and return a DataFrame that reads it."""
    return write_table(
        ledger_df,
        f"{output_folder(ledger_df.sparkSession, output)}/interval_ledger.parquet",
    )
