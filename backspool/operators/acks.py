"""Validation of delivery log acks against the batches they acknowledge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backspool.functions.ordering import unpack_record_id
from backspool.model import PASS_KEY, RecordKind
from backspool.operators.batching import running_counts
from backspool.operators.scans import lookup_record_keys
from backspool.sources.scratch import materialize_lookup_table

_BATCH_COLUMNS = [*PASS_KEY, "batch_no", "n_records"]
_ROLES = ("first_id", "ack_id", "last_id")


def resolve_acks(
    responses: DataFrame, records: DataFrame, kind: RecordKind
) -> DataFrame:
    """Return one row per distinct response, with its ``status`` and the ``acked`` record's sort key.

    The status is ``RESOLVED`` if the ack references a stored record within the batch's inclusive range,
    ``IGNORED`` if it references anything else, ``HANDSHAKE`` if the response requests a handshake (the ack
    is discarded), or ``NO_ACK`` if there is no ack. ``acked`` is null unless the ack is resolved.

    All three ids of a response are looked up in one join, so the store's keys are scanned once.
    """
    record_keys = lookup_record_keys(
        records,
        kind,
        explode_response_ids(responses, kind),
        len(_ROLES) * responses.count(),
    )
    response_ids = explode_response_ids(
        responses.select(*_BATCH_COLUMNS, *_ROLES, "handshake_required").distinct(),
        kind,
    )
    sort_key = f"struct({', '.join(kind.order)})"
    positions = (
        response_ids.filter("role IS NOT NULL")
        .join(materialize_lookup_table(record_keys, "located"), list(kind.ids), "left")
        .unionByName(response_ids.filter("role IS NULL"), allowMissingColumns=True)
        .groupBy(*_BATCH_COLUMNS, "unchecked")
        .agg(
            *(
                F.expr(
                    f"first({sort_key}) FILTER (WHERE role = {i} AND {kind.time} IS NOT NULL) AS {role}"
                )
                for i, role in enumerate(_ROLES)
            )
        )
    )
    ack_in_batch = "ack_id BETWEEN first_id AND last_id"
    return positions.selectExpr(
        *_BATCH_COLUMNS,
        f"coalesce(unchecked, if({ack_in_batch}, 'RESOLVED', 'IGNORED')) AS status",
        f"if({ack_in_batch}, ack_id, NULL) AS acked",
    )


def explode_response_ids(responses: DataFrame, kind: RecordKind) -> DataFrame:
    """Explode each response into one row per id with its ``role``, or one row with a skip reason in ``unchecked``."""
    skip_reason = "CASE WHEN handshake_required THEN 'HANDSHAKE' WHEN ack_id IS NULL THEN 'NO_ACK' END"
    return (
        responses.selectExpr("*", f"{skip_reason} AS unchecked")
        .selectExpr(
            "*",
            f"posexplode_outer(if(unchecked IS NULL, array({', '.join(_ROLES)}), NULL)) AS (role, id)",
        )
        .select(
            *_BATCH_COLUMNS, "unchecked", "role", *unpack_record_id(kind, F.col("id"))
        )
    )


def resolve_delivery_log(
    responses: DataFrame, records: DataFrame, kind: RecordKind
) -> DataFrame:
    """Return the delivery log with the resolved acks and running counts used to build checkpoints."""
    batches = running_counts(
        resolve_acks(responses, records, kind), PASS_KEY, sized_like=responses
    )
    return batches.withColumn("data_type", F.lit(kind.data_type))
