"""Record ordering: keyset predicates, record IDs and ledger cursor serialization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from backspool.model import RecordKind

HAS_CURSOR = "last_event.start_ts IS NOT NULL AND last_event.event_id IS NOT NULL"

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def sorts_after(sort_cols: Sequence[str], position: Sequence[Column]) -> Column:
    """Build a predicate for rows that sort strictly after ``position``.

    Columns are compared individually because struct comparisons are not pushed down to scans.
    """
    first_col = F.col(sort_cols[0])
    if len(sort_cols) == 1:
        return first_col > position[0]
    return (first_col >= position[0]) & (
        (first_col > position[0]) | sorts_after(sort_cols[1:], position[1:])
    )


def next_string(text: Column) -> Column:
    """Return the smallest string greater than ``text``, to make an exclusive bound inclusive."""
    return F.concat(text, F.lit("\0"))


def format_record_id(kind: RecordKind) -> Column:
    """Format a record ID for display by joining its columns with colons, without escaping."""
    return F.concat_ws(":", *kind.ids)


def unpack_record_id(kind: RecordKind, record_id: Column) -> list[Column]:
    """Unpack a logged ID, either a scalar or a composite struct, into its ID columns."""
    if len(kind.ids) == 1:
        return [record_id.alias(kind.ids[0])]
    return [record_id[name].alias(name) for name in kind.ids]


def to_cursor(kind: RecordKind, schema: StructType, position: Column) -> Column:
    """Serialize a struct of a record's sort columns as the ledger's ``last_event`` cursor.

    The ledger stores all timestamp tie-breakers in one string field. A single string or
    integer ID is cast to a string; anything else is encoded as JSON.
    """
    key_schema = _tie_breaker_schema(kind, schema)
    values = [
        position[name].alias(field.name)
        for name, field in zip(kind.tie_breakers, key_schema)
    ]
    encoded = (
        values[0].cast("string")
        if _is_simple_key(key_schema)
        else F.to_json(F.struct(values), _LOSSLESS_JSON_OPTIONS)
    )
    return F.struct(position[kind.time].alias("start_ts"), encoded.alias("event_id"))


def from_cursor(kind: RecordKind, schema: StructType, cursor: Column) -> list[Column]:
    """Deserialize a cursor into one typed value per sort column. Inverse of :func:`to_cursor`."""
    key_schema = _tie_breaker_schema(kind, schema)
    if _is_simple_key(key_schema):
        return [cursor["start_ts"], cursor["event_id"].cast(key_schema[0].dataType)]
    parsed = F.from_json(cursor["event_id"], key_schema, _LOSSLESS_JSON_OPTIONS)
    return [cursor["start_ts"], *(parsed[field.name] for field in key_schema)]


def _tie_breaker_schema(kind: RecordKind, schema: StructType) -> StructType:
    return StructType(
        [
            StructField(f"key_{i}", schema[name].dataType)
            for i, name in enumerate(kind.tie_breakers)
        ]
    )


def _is_simple_key(key_schema: StructType) -> bool:
    return len(key_schema) == 1 and isinstance(
        key_schema[0].dataType, (StringType, IntegralType)
    )
