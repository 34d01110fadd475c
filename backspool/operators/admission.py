"""Input validation to ensure that the rows of an arbitrary table can be ordered and acked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, TimestampNTZType, TimestampType

from backspool.functions.equality import comparable_row
from backspool.functions.time import ntz_to_utc
from backspool.model import RecordKind
from backspool.operators.scans import with_positional_names
from backspool.sources.parquet import write_table
from backspool.sources.scratch import materialize_lookup_table, new_folder

REJECTION_REASON_COLUMN = "rejection_reason"


def validate_rows(table: DataFrame, kind: RecordKind) -> tuple[DataFrame, DataFrame]:
    """Split a table into accepted and rejected rows, adding ``rejection_reason`` to the rejected rows.

    Exact duplicates are removed. Rows with a null timestamp or id are rejected as ``NO_TIME`` or ``NO_ID``,
    then all remaining rows that share an id are rejected as ``AMBIGUOUS_ID``. Timestamps without a time zone
    are interpreted as UTC. Other columns may be of any type, including maps and variants. If the table already
    has a ``rejection_reason`` column, the new column is prefixed with underscores until its name is unique.

    Raises:
        ValueError: A required column is missing or has an unsupported type.
    """
    types = {field.name: field.dataType for field in table.schema}
    if missing := [name for name in kind.order if name not in types]:
        raise ValueError(f"the table has no column {missing}")
    if not isinstance(types[kind.time], (TimestampType, TimestampNTZType)):
        raise ValueError(
            f"{kind.time} must be a timestamp, not {types[kind.time].simpleString()}"
        )
    if not kind.tie_breakers or not all(
        isinstance(types[n], AtomicType) for n in kind.order
    ):
        raise ValueError(
            "name at least one id column besides the time, and none that is nested"
        )

    df, positional_kind = with_positional_names(table, kind)
    time_col = positional_kind.time
    id_cols = list(positional_kind.ids)
    if isinstance(types[kind.time], TimestampNTZType):
        df = df.withColumn(time_col, ntz_to_utc(F.col(time_col)))
    df = write_table(_deduplicate_rows(df), new_folder(table.sparkSession, "distinct"))

    has_null_id = " OR ".join(
        f"{name} IS NULL" for name in positional_kind.tie_breakers
    )
    null_reason = f"CASE WHEN {time_col} IS NULL THEN 'NO_TIME' WHEN {has_null_id} THEN 'NO_ID' END"
    ambiguous_ids = (
        df.filter(f"{null_reason} IS NULL")
        .groupBy(*id_cols)
        .count()
        .filter("count > 1")
        .selectExpr(*id_cols, "'AMBIGUOUS_ID' AS clash")
    )
    validated = df.join(
        materialize_lookup_table(ambiguous_ids, "ambiguous"), id_cols, "left"
    ).selectExpr(*df.columns, f"coalesce({null_reason}, clash) AS reason")
    reason_col = REJECTION_REASON_COLUMN
    while reason_col in map(str.lower, table.columns):
        reason_col = f"_{reason_col}"
    accepted = validated.filter("reason IS NULL").drop("reason")
    rejected = validated.filter("reason IS NOT NULL")
    return accepted.toDF(*table.columns), rejected.toDF(*table.columns, reason_col)


def _deduplicate_rows(df: DataFrame) -> DataFrame:
    if not any(
        type_name in df.schema.simpleString() for type_name in ("map<", "variant")
    ):
        return df.distinct()
    return (
        df.withColumn("content", comparable_row(df))
        .dropDuplicates(["content"])
        .drop("content")
    )
