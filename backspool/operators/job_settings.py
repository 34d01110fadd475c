"""Parse and validate user-supplied job settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backspool.functions.iso8601 import (
    amount_in_millis,
    parse_duration_seconds,
    parse_instant,
)
from backspool.functions.time import floor_div, micros_between
from backspool.model import KINDS, PROCESSOR_KEY

# Default values for settings that a job omits.
DEFAULTS = {
    "data_type": "EVENTS",
    "length_text": "PT1H",
    "batch_size": 300,
    "lag_amount": 1,
    "lag_unit": "HOURS",
    "stale_amount": 1,
    "stale_unit": "HOURS",
    "delay_seconds": 10,
}

RESOLVED_COLUMNS = [
    "data_type",
    "range_start",
    "range_end",
    "length_seconds",
    "batch_size",
    "lag_ms",
    "stale_ms",
]


def validate_job_settings(job_settings: DataFrame) -> DataFrame:
    """Return one row per job with its first validation ``error``, or its resolved settings if valid."""
    parsed = job_settings.fillna(DEFAULTS).withColumns(
        {
            "range_start": parse_instant(F.col("from_text")),
            "range_end": parse_instant(F.col("to_text")),
            "length_seconds": parse_duration_seconds(F.col("length_text")),
            "lag_ms": amount_in_millis(F.col("lag_amount"), F.col("lag_unit")),
            "stale_ms": amount_in_millis(F.col("stale_amount"), F.col("stale_unit")),
        }
    )
    range_seconds = floor_div(micros_between("range_start", "range_end"), 1_000_000)
    error_conditions = {
        "NAME": F.expr("job_name IS NULL"),
        "FROM": F.expr("range_start IS NULL"),
        "TO": F.expr("range_end IS NULL AND to_text IS NOT NULL"),
        "LENGTH": F.expr("coalesce(length_seconds, 0) = 0"),
        "TYPE": ~F.col("data_type").isin(*KINDS),
        "RANGE": range_seconds < F.col("length_seconds"),
        "BATCH": F.expr("batch_size <= 0"),
        "UNIT": F.expr("lag_ms IS NULL OR stale_ms IS NULL"),
    }
    error = F.coalesce(
        *(F.when(condition, code) for code, condition in error_conditions.items())
    )
    return parsed.withColumn("error", error).selectExpr(
        "job_id",
        "job_name",
        *PROCESSOR_KEY,
        "error",
        *(
            f"if(error IS NULL, {name}, NULL) AS {name}"
            for name in [*RESOLVED_COLUMNS, "delay_seconds"]
        ),
    )
