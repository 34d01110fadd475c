"""Jobs that read stored records by time range or cursor position."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backspool.functions.time import instant, within
from backspool.jobs.defaults import BATCH_SIZE, END, START
from backspool.model import EVENTS, MESSAGES
from backspool.operators import scans
from backspool.sources.store import Store


def scan_events(
    spark: SparkSession, data_dir: str, *, start: datetime = START, end: datetime = END
) -> DataFrame:
    """Read the distinct events that start in a half-open range, with their full bodies."""
    return scans.scan_records(
        Store(spark, data_dir).records(EVENTS), EVENTS, start, end
    )


def scan_messages(
    spark: SparkSession, data_dir: str, *, start: datetime = START, end: datetime = END
) -> DataFrame:
    """Read the distinct messages in a half-open range, across all sessions and both directions."""
    return scans.scan_records(
        Store(spark, data_dir).records(MESSAGES), MESSAGES, start, end
    )


def seek_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    session_alias: str = "gateway-main",
    direction: str = "IN",
    before: datetime = datetime(2024, 3, 5, 9, tzinfo=UTC),
    start: datetime = START,
    end: datetime = END,
) -> DataFrame:
    """Read messages from all sessions, resuming after one session's last message before a cutoff time.

    The last message is the one with the highest sequence number. If there is none, the full range is read.
    """
    messages = Store(spark, data_dir).records(MESSAGES).drop("stored_at")
    candidates = messages.filter(
        (F.col("session_alias") == session_alias)
        & (F.col("direction") == direction)
        & (F.col("ts") < instant(before))
    )
    position = scans.find_position(candidates, MESSAGES, by="sequence")
    return scans.scan_records(
        scans.seek(messages, MESSAGES, position), MESSAGES, start, end
    )


def read_page(
    spark: SparkSession,
    data_dir: str,
    *,
    after: tuple[datetime, str] | None = (
        datetime(2024, 3, 4, 14, tzinfo=UTC),
        "chk-8",
    ),
    limit: int = BATCH_SIZE,
    start: datetime = START,
    end: datetime = END,
) -> DataFrame:
    """Fetch the next page of events after a cursor, within a time range."""
    events = (
        Store(spark, data_dir).records(EVENTS).filter(within("start_ts", start, end))
    )
    page = scans.read_page(events, EVENTS, after, limit)
    return page.select("row_no", "event_id", "start_ts", "event_type", "body")
