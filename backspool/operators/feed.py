"""Parse and validate wire-format search results: envelopes holding an event, a message or neither."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backspool.functions.wire import wire_nanos, wire_timestamp
from backspool.model import EVENTS, MESSAGES, RecordKind
from backspool.operators.rows import first_per_key, union_all

# Events read directly from the feed use nanoseconds as a tiebreaker before their ids.
WIRE_EVENTS = replace(EVENTS, fine_time=("nanos",))

ENVELOPE_KINDS = {EVENTS: "EVENT", MESSAGES: "MESSAGE"}

_FIELDS = {EVENTS: "event", MESSAGES: "message"}
_IDS = {
    EVENTS: {"event_id": "event.event_id.id"},
    MESSAGES: {
        "session_alias": "message.message_id.connection_id.session_alias",
        "direction": "message.message_id.direction",
        "sequence": "message.message_id.sequence",
    },
}
_PAYLOADS = {
    EVENTS: ["event_name", "event_type", "successful", "body"],
    MESSAGES: ["message_type", "body"],
}


def _wire_time(kind: RecordKind) -> Column:
    return F.col(f"{_FIELDS[kind]}.{kind.time}")


def _all_non_empty(columns: Iterable[str]) -> str:
    return " AND ".join(f"coalesce(string({column}), '') != ''" for column in columns)


def _earliest_per_id(records: DataFrame, kind: RecordKind, order_by: str) -> DataFrame:
    # The last id column has the highest cardinality, so sorting by it first is cheapest.
    return first_per_key(records, kind.ids[::-1], order_by)


def unwrap_envelopes(envelopes: DataFrame, kind: RecordKind) -> DataFrame:
    """Flatten the envelopes that contain a record of ``kind`` and drop the rest.

    Out-of-range timestamps become null. The output also includes ``envelope_id``, ``received_at``
    and the timestamp's ``nanos``.
    """
    field = _FIELDS[kind]
    return envelopes.filter(f"{field} IS NOT NULL").select(
        "envelope_id",
        *(F.col(path).alias(name) for name, path in _IDS[kind].items()),
        wire_timestamp(_wire_time(kind)).alias(kind.time),
        *(f"{field}.{name}" for name in _PAYLOADS[kind]),
        "received_at",
        wire_nanos(_wire_time(kind)).alias("nanos"),
    )


def valid_records(envelopes: DataFrame, kind: RecordKind) -> DataFrame:
    """Return records with a complete id and a valid timestamp, as required for ordering and acking."""
    is_valid = f"{_all_non_empty(kind.ids)} AND {kind.time} IS NOT NULL"
    return unwrap_envelopes(envelopes, kind).filter(is_valid)


def first_valid_records(envelopes: DataFrame, kind: RecordKind) -> DataFrame:
    """Deduplicate valid records by id, keeping the first occurrence in the feed."""
    return _earliest_per_id(valid_records(envelopes, kind), kind, "envelope_id")


def validate_envelopes(envelopes: DataFrame) -> DataFrame:
    """Add each envelope's ``kind``, a ``fault`` for invalid records and ``record_ts`` for valid ones.

    An envelope that holds both an event and a message counts as an event.
    """
    is_event = F.expr("event IS NOT NULL")
    has_id = F.when(is_event, F.expr(_all_non_empty(_IDS[EVENTS].values()))).otherwise(
        F.expr(_all_non_empty(_IDS[MESSAGES].values()))
    )
    record_ts = wire_timestamp(
        F.when(is_event, _wire_time(EVENTS)).otherwise(_wire_time(MESSAGES))
    )
    kind = (
        F.when(is_event, "EVENT")
        .when(F.expr("message IS NOT NULL"), "MESSAGE")
        .otherwise("NONE")
    )
    error_code = (
        F.when(kind == "NONE", None)
        .when(~has_id, "NO_ID")
        .when(record_ts.isNull(), "BAD_TIME")
    )
    return envelopes.withColumns(
        {"kind": kind, "fault": error_code, "record_ts": F.when(has_id, record_ts)}
    )


def merge_feed_into_store(
    stored: DataFrame, envelopes: DataFrame, kind: RecordKind
) -> DataFrame:
    """Return the stored records plus valid feed records not yet stored, tagged with their ``origin``."""
    combined = union_all(
        [
            stored.selectExpr("*", "'STORE' AS origin"),
            valid_records(envelopes, kind).selectExpr(
                "*", "received_at AS stored_at", "'FEED' AS origin"
            ),
        ]
    ).select(*stored.columns, "origin", "envelope_id")
    return _earliest_per_id(
        combined, kind, "struct(origin = 'FEED', envelope_id)"
    ).drop("envelope_id")
