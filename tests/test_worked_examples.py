"""Operator tests with inputs small enough to verify by hand."""

from backspool.functions.grid import IntervalGrid
from backspool.functions.time import HOUR, MINUTE, micros
from backspool.model import EVENTS
from backspool.operators.coverage import version_coverage
from backspool.operators.intervals import extend_grid
from backspool.operators.job_settings import validate_job_settings
from backspool.operators.responses import pass_outcomes
from backspool.operators.sizing import split_heavy_intervals
from backspool.sources.schemas import JOB_SETTINGS, LEDGER, PROCESSOR_IDENTITIES
from tests.builders import at, table, values

AUDIT_KEY = "audit", "1.0", "EVENTS"


def test_pass_outcome_depends_on_first_handshake_identity(spark):
    schema = """processor_name STRING, processor_version STRING, data_type STRING, interval_start TIMESTAMP,
        batch_no BIGINT, handshake_required BOOLEAN"""
    handshake_flags = {
        "10:00": [False, None],
        "11:00": [False, True, True],
        "12:00": [True],
        "13:00": [True],
    }
    calls = [
        (*AUDIT_KEY, at(hour), *call)
        for hour, flags in handshake_flags.items()
        for call in enumerate(flags)
    ]
    processor_names = {"10:00": "other", "11:00": "audit", "12:00": "Audit"}
    identities = [
        (*AUDIT_KEY, at(hour), name, "1.0") for hour, name in processor_names.items()
    ]
    outcomes = pass_outcomes(
        table(spark, schema, calls), table(spark, PROCESSOR_IDENTITIES, identities)
    )
    assert values(
        outcomes, "interval_start", "n_batches", "handshake_batch_no", "outcome"
    ) == [
        (at("10:00"), 2, None, "NONE"),
        (at("11:00"), 3, 1, "CONTINUE"),
        (at("12:00"), 1, 0, "STOP"),
        (at("13:00"), 1, 0, "FAILED"),
    ]


def test_extend_grid_adds_partial_interval_only_for_ended_ranges(spark):
    schema = "job STRING, frontier TIMESTAMP, range_end TIMESTAMP, horizon TIMESTAMP, length_micros BIGINT"
    ends = {
        "ended": at("11:30"),
        "running": at("12:50"),
        "endless": None,
        "done": at("10:10"),
    }
    frontiers = table(
        spark,
        schema,
        [
            (job, at("10:10"), end, at("12:10"), micros(HOUR))
            for job, end in ends.items()
        ],
    )
    assert values(extend_grid(frontiers), "job", "interval_end") == [
        ("ended", at("11:10")),
        ("ended", at("11:30")),
        ("endless", at("11:10")),
        ("endless", at("12:10")),
        ("running", at("11:10")),
        ("running", at("12:10")),
    ]


def test_version_coverage_compares_processed_time_ranges(spark):
    rows = [
        ("audit", "1.0", "EVENTS", at("10:00"), at("11:00"), True),
        ("audit", "1.0", "EVENTS", at("10:30"), at("12:00"), True),
        ("audit", "2.0", "EVENTS", at("10:00"), at("11:30"), False),
        ("audit", "2.0", "EVENTS", at("11:30"), at("12:15"), True),
    ]
    coverage = values(version_coverage(table(spark, LEDGER, rows)))
    assert [
        [duration // micros(MINUTE) for duration in row[3:6]] for row in coverage
    ] == [[120, 15, 90], [45, 90, 15]]


def test_heavy_interval_is_bisected_until_within_record_limit(spark):
    times = ["10:01", "10:02", "10:20", "10:21", "11:10"]
    records = table(
        spark,
        "event_id STRING, start_ts TIMESTAMP",
        [(time, at(time)) for time in times * 2],
    )
    splits = split_heavy_intervals(
        records,
        EVENTS,
        IntervalGrid(at("10:00"), at("12:00"), HOUR),
        min_limit=2,
        n_shares=100,
    )
    assert values(splits, "interval_end", "depth", "n_records") == [
        (at("10:15"), 2, 2),
        (at("10:30"), 2, 2),
        (at("11:00"), 1, 0),
        (at("12:00"), 0, 1),
    ]


def test_settings_validation_applies_defaults_or_reports_first_error(spark):
    start = "2021-06-16T12:00:00Z"
    end = "2021-06-16T13:00:00Z"
    jobs = [
        ("job", None, start),
        ("job", "MESSAGES", start, end, "PT30M", 7, 90, "SECONDS"),
        (None, "events", "soon"),
        ("job", "events", "2021-06-16 12:00"),
        ("job", "events", start),
        ("job", None, start, end, "PT61M"),
        ("job", None, start, end, "1 hour"),
        ("job", None, start, None, None, 0),
        ("job", None, start, None, None, None, 1, "hours"),
    ]
    rows = [
        (job_id, name, "audit", "1.0", *rest)
        for job_id, (name, *rest) in enumerate(jobs)
    ]
    validated_df = validate_job_settings(table(spark, JOB_SETTINGS, rows))
    resolved = values(
        validated_df,
        "job_id",
        "error",
        "data_type",
        "length_seconds",
        "batch_size",
        "lag_ms",
    )
    assert resolved[:2] == [
        (0, None, "EVENTS", 3600, 300, 3_600_000),
        (1, None, "MESSAGES", 1800, 7, 90_000),
    ]
    assert [row[1] for row in resolved[2:]] == [
        "NAME",
        "FROM",
        "TYPE",
        "RANGE",
        "LENGTH",
        "BATCH",
        "UNIT",
    ]
