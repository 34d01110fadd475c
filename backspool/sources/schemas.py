"""Explicit schemas for the platform's tables. Streaming reads require them; batch reads skip inference."""

MESSAGE_ID = "STRUCT<session_alias STRING, direction STRING, sequence BIGINT>"
CURSOR = "STRUCT<start_ts TIMESTAMP, event_id STRING>"
SESSIONS = "ARRAY<STRUCT<session_alias STRING, direction STRING, sequence BIGINT, ts TIMESTAMP>>"
WIRE_TIME = "STRUCT<seconds BIGINT, nanos INT>"

STORED_EVENTS = """
    event_id STRING, start_ts TIMESTAMP, end_ts TIMESTAMP, parent_event_id STRING,
    event_name STRING, event_type STRING, successful BOOLEAN, body STRING, stored_at TIMESTAMP"""

STORED_MESSAGES = """
    session_alias STRING, direction STRING, sequence BIGINT, ts TIMESTAMP,
    message_type STRING, body STRING, stored_at TIMESTAMP"""

FEED_ENVELOPES = f"""
    envelope_id BIGINT, received_at TIMESTAMP,
    event STRUCT<
        event_id STRUCT<id STRING>, start_ts {WIRE_TIME},
        event_name STRING, event_type STRING, successful BOOLEAN, body STRING>,
    message STRUCT<
        message_id STRUCT<
            connection_id STRUCT<session_alias STRING>, direction STRING, sequence BIGINT>,
        ts {WIRE_TIME}, message_type STRING, body STRING>"""

LEDGER = f"""
    processor_name STRING, processor_version STRING, data_type STRING,
    interval_start TIMESTAMP, interval_end TIMESTAMP, processed BOOLEAN, last_update TIMESTAMP,
    last_event {CURSOR}, last_messages {SESSIONS}, n_events BIGINT, n_messages BIGINT"""

LEDGER_UPDATES = f"update_id BIGINT, {LEDGER}, previous_update TIMESTAMP"

_RESPONSES_TEMPLATE = """
    processor_name STRING, processor_version STRING, interval_start TIMESTAMP, batch_no BIGINT,
    first_id {id}, last_id {id}, n_records INT, ack_id {id}, handshake_required BOOLEAN,
    sent_at TIMESTAMP, responded_at TIMESTAMP"""

PROCESSOR_IDENTITIES = """
    processor_name STRING, processor_version STRING, data_type STRING, interval_start TIMESTAMP,
    new_name STRING, new_version STRING"""

JOB_SETTINGS = """
    job_id BIGINT, job_name STRING, processor_name STRING, processor_version STRING,
    data_type STRING, from_text STRING, to_text STRING, length_text STRING, batch_size INT,
    lag_amount INT, lag_unit STRING, stale_amount INT, stale_unit STRING, delay_seconds INT"""

TABLES = {
    "stored_events": STORED_EVENTS,
    "stored_messages": STORED_MESSAGES,
    "feed_envelopes": FEED_ENVELOPES,
    "interval_ledger": LEDGER,
    "ledger_updates": LEDGER_UPDATES,
    "event_responses": _RESPONSES_TEMPLATE.format(id="STRING"),
    "message_responses": _RESPONSES_TEMPLATE.format(id=MESSAGE_ID),
    "processor_identities": PROCESSOR_IDENTITIES,
    "job_settings": JOB_SETTINGS,
}
