"""Jobs that flatten the wire-format search feed into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backspool.jobs.defaults import output_folder
from backspool.model import EVENTS, MESSAGES
from backspool.operators import feed
from backspool.plans.landing import LandingZone
from backspool.sources.parquet import write_table
from backspool.sources.store import Store


def unwrap_event_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the events in the mixed feed, including duplicate and invalid records."""
    envelopes = Store(spark, data_dir).table("feed_envelopes")
    return feed.unwrap_envelopes(envelopes, EVENTS).drop("received_at", "nanos")


def unwrap_message_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the messages in the mixed feed, including duplicate and invalid records."""
    envelopes = Store(spark, data_dir).table("feed_envelopes")
    return feed.unwrap_envelopes(envelopes, MESSAGES).drop("received_at", "nanos")


def land_feed(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Split the feed into ``events``, ``messages`` and ``quarantine``, and return each envelope's outcome.

    The job is idempotent: rerunning it with the same output adds no rows.
    """
    envelopes = Store(spark, data_dir).table("feed_envelopes")
    landing_zone = LandingZone(spark, output_folder(spark, output))
    landing_zone.land(envelopes)
    return landing_zone.outcomes(envelopes)


def merge_feed_into_store(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a copy of the message store with new feed messages inserted; existing rows take precedence."""
    store = Store(spark, data_dir)
    merged = feed.merge_feed_into_store(
        store.records(MESSAGES), store.table("feed_envelopes"), MESSAGES
    )
    return write_table(
        merged, f"{output_folder(spark, output)}/stored_messages.parquet"
    )
