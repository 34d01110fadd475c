"""Streaming ingestion of the wire feed into the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backspool.functions.ordering import format_record_id
from backspool.operators.feed import ENVELOPE_KINDS
from backspool.operators.rows import union_all
from backspool.plans.landing import LandingZone
from backspool.streaming.runner import StreamJob
from backspool.streaming.slices import SLICE_RECORDS, StreamSource, Slicer, as_stream


def live_landing(
    envelopes: StreamSource, folder: str, slice_records: int = SLICE_RECORDS
) -> StreamJob:
    """Build a job that ingests a stream of envelopes into a :class:`LandingZone` in ``envelope_id`` order.

    A backlog is processed in slices. The job's result contains the ingested events and messages.
    """
    spark = as_stream(envelopes).sparkSession
    zone = LandingZone(spark, folder)

    def read_ingested_records() -> DataFrame:
        return union_all(
            zone.records(kind).select(
                "envelope_id",
                F.lit(name).alias("kind"),
                format_record_id(kind).alias("record_id"),
                F.col(kind.time).alias("record_ts"),
                "body",
            )
            for kind, name in ENVELOPE_KINDS.items()
        )

    writer = Slicer(envelopes, "envelope_id", folder, slice_records).writer(
        lambda rows, _: zone.land(rows)
    )
    return StreamJob(spark, writer, folder, read_ingested_records)
