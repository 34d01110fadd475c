"""Streaming upserts of checkpoints and the ledger from input that may arrive out of order.

The output table is the only state. Its precedence expression resolves conflicts per key, so a
late or duplicate row never overwrites newer state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from backspool.model import LEDGER_KEY, PASS_KEY, RecordKind
from backspool.operators.acks import explode_response_ids, resolve_acks
from backspool.operators.checkpoints import event_checkpoints, session_checkpoints
from backspool.operators.rows import last_per_key
from backspool.operators.updates import WRITE_PRECEDENCE
from backspool.sources.id_index import IdIndex
from backspool.sources.revisions import KeyedTable
from backspool.sources.schemas import CURSOR, LEDGER
from backspool.sources.scratch import materialize
from backspool.streaming.runner import StreamJob, upsert_job

_PASS_KEY_SCHEMA = (
    "processor_name STRING, processor_version STRING, interval_start TIMESTAMP"
)


def live_checkpoints(
    responses: DataFrame, records: DataFrame, kind: RecordKind, folder: str
) -> StreamJob:
    """Build a job that upserts each pass's event cursor or per-session checkpoints from ``responses``.

    Ids are looked up in an :class:`IdIndex` to avoid scanning ``records`` or shuffling its keys per micro-batch.
    """
    index = IdIndex(records, kind, f"{folder}/ids")

    def compute_checkpoints(batch: DataFrame, batch_id: int) -> DataFrame:
        batch_responses = materialize(batch, "responses").read()
        acks = resolve_acks(
            batch_responses,
            index.narrowed_to(explode_response_ids(batch_responses, kind)),
            kind,
        )
        if kind.resumable:
            return event_checkpoints(acks, PASS_KEY, kind=kind)
        return session_checkpoints(acks, PASS_KEY)

    if kind.resumable:
        key = PASS_KEY
        schema = f"{_PASS_KEY_SCHEMA}, batch_no BIGINT, cursor {CURSOR}"
    else:
        session_schema = (
            "session_alias STRING, direction STRING, sequence BIGINT, ts TIMESTAMP"
        )
        key = [*PASS_KEY, "session_alias"]
        schema = f"{_PASS_KEY_SCHEMA}, {session_schema}, batch_no BIGINT"
    table = KeyedTable(
        responses.sparkSession, f"{folder}/table", schema, key, "batch_no"
    )
    return upsert_job(responses, table, folder, compute_checkpoints)


def live_ledger(updates: DataFrame, ledger: DataFrame, folder: str) -> StreamJob:
    """Seed a table from ``ledger`` and build a job that upserts the latest update per key as a full row."""
    schema = f"{LEDGER}, update_id BIGINT"
    table = KeyedTable(
        ledger.sparkSession, f"{folder}/table", schema, LEDGER_KEY, WRITE_PRECEDENCE
    )
    table.seed(ledger)

    def get_latest_updates(batch: DataFrame, batch_id: int) -> DataFrame:
        return last_per_key(
            batch.select(*ledger.columns, "update_id"), LEDGER_KEY, WRITE_PRECEDENCE
        )

    return upsert_job(updates, table, folder, get_latest_updates)
