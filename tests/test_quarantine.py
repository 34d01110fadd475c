"""Tests for quarantining records that cause processor errors while delivering the rest."""

from dataclasses import replace

import pytest
from pyspark.errors import PythonException

from backspool import (
    EVENTS,
    MESSAGES,
    FindingsTable,
    FunctionProcessor,
    Quarantine,
    Replay,
    ReplayFailed,
    Response,
)
from backspool.functions.time import HOUR
from backspool.plans.retries import QuarantineRetries
from backspool.processors import samples
from backspool.processors.external import PYTHON_PLACEHOLDER, ExternalProcessor
from tests.builders import (
    EVENING,
    MESSAGE_SETTINGS,
    SETTINGS,
    events,
    numbered_messages,
    values,
)

# Truncated bodies are deliberately placed at both ends of a batch, consecutively, and throughout one interval.
BODIES = ["{", "{}", None, "", "{} ", "{}", "{cut", "{off"]

VALIDATING_PROGRAM = """
import json, sys
while line := sys.stdin.buffer.readline():
    payload = sys.stdin.buffer.read(json.loads(line).get("n_bytes", 0))
    import pyarrow.ipc
    ids = pyarrow.ipc.open_stream(payload).read_all()["event_id"].to_pylist() if payload else None
    reply = {"name": "picky", "version": "1"} if ids is None else {"error": "no"} if "e04" in ids else {"ack": ids[-1]}
    print(json.dumps(reply), flush=True)
"""


def make_failing_processor(**errors: BaseException) -> FunctionProcessor:
    def process_batch(batch):
        for event_id in batch.records["event_id"].to_pylist():
            if event_id in errors:
                raise errors[event_id]
        return Response(batch.id_at(-1))

    return FunctionProcessor("audit", "1.0", process_batch)


@pytest.mark.parametrize("leg_records", [4, 1000])
def test_invalid_records_are_quarantined_once_with_all_columns(
    spark, folder, leg_records
):
    messages_df = numbered_messages(spark, range(8), BODIES)
    quarantine = Quarantine(f"{folder}/quarantine")
    findings = FindingsTable(
        f"{folder}/accepted", samples.StrictReader.FINDINGS, MESSAGES.ids
    )
    settings = replace(MESSAGE_SETTINGS, batch_size=4)
    reader = samples.StrictReader("strict", "1")
    replay = Replay(
        spark,
        settings,
        reader,
        folder,
        findings=findings,
        quarantine=quarantine,
        leg_records=leg_records,
    )
    first_report = replay.run(messages_df, EVENING)
    assert values(
        first_report.ledger(), "processed", "n_messages", "last_messages[0].sequence"
    ) == [
        (True, 0, None),
        (True, 2, None),
        (True, 6, 5),
    ]
    assert replay.run(messages_df, EVENING).responses().isEmpty()
    assert replay.run(messages_df, EVENING + 2 * HOUR).passes[0].n_completed == 3

    assert values(findings.read(spark), "accepted_no", "sequence", "batch_no") == [
        (1, 1, 0),
        (2, 2, 0),
        (3, 5, 1),
    ]
    quarantined_df = quarantine.read(messages_df, MESSAGES)
    assert values(quarantined_df, "record.*") == values(
        messages_df.filter("sequence NOT IN (1, 2, 5)").distinct()
    )
    assert set(values(quarantined_df, "error")) == {"ValueError: a body is cut off"}


def test_outage_stops_interval_instead_of_quarantining_records(spark, folder):
    quarantine = Quarantine(f"{folder}/quarantine")
    processor = make_failing_processor(e01=KeyError(), e04=ConnectionError("down"))
    replay = Replay(
        spark, replace(SETTINGS, batch_size=9), processor, folder, quarantine=quarantine
    )
    with pytest.raises(ReplayFailed, match="down") as exc_info:
        replay.run(events(spark), EVENING)
    assert values(quarantine.read(events(spark), EVENTS), "record_id.event_id") == [
        "e01"
    ]
    unprocessed_df = exc_info.value.report.ledger().filter("NOT processed")
    assert values(unprocessed_df, "last_event.event_id", "n_events") == [("e02", 2)]


def test_record_rejected_before_crash_is_in_quarantine_after_restart(spark, folder):
    quarantine = Quarantine(f"{folder}/quarantine")
    with pytest.raises(PythonException):
        crashing_processor = make_failing_processor(
            e02=KeyError("odd"), e05=SystemExit()
        )
        Replay(spark, SETTINGS, crashing_processor, folder, quarantine=quarantine).run(
            events(spark), EVENING
        )
    restart_report = Replay(
        spark, SETTINGS, make_failing_processor(), folder, quarantine=quarantine
    ).run(events(spark), EVENING)
    assert values(restart_report.responses(), "first_id") == ["e05", "e06"]
    quarantined_df = quarantine.read(events(spark), EVENTS)
    assert values(quarantined_df, "record.body", "error") == [
        ("body of e02", "KeyError: 'odd'")
    ]


def test_external_processor_error_reply_quarantines_record(spark, folder):
    quarantine = Quarantine(f"{folder}/quarantine")
    processor = ExternalProcessor([PYTHON_PLACEHOLDER, "-c", VALIDATING_PROGRAM])
    report = Replay(spark, SETTINGS, processor, folder, quarantine=quarantine).run(
        events(spark), EVENING
    )
    assert values(
        quarantine.read(events(spark), EVENTS), "record.event_id", "batch_no"
    ) == [("e04", 1)]
    assert values(report.responses().filter("acked IS NOT NULL"), "last_id") == [
        "e02",
        "e03",
        "e05",
        "e07",
    ]


def test_retries_release_accepted_records_and_resume_after_outage(spark, folder):
    def make_replay(**errors: Exception) -> Replay:
        return Replay(
            spark,
            SETTINGS,
            make_failing_processor(**errors),
            folder,
            quarantine=Quarantine(f"{folder}/quarantine"),
        )

    def make_retries(**errors: Exception) -> QuarantineRetries:
        return QuarantineRetries(make_replay(**errors), events(spark).schema)

    def get_retry_status() -> list[tuple]:
        return values(
            make_retries().status(),
            "record.event_id",
            "n_retries",
            "released_by",
            "error",
        )

    assert make_retries().run(EVENING) == 0
    make_replay(e02=KeyError(), e04=KeyError(), e06=KeyError()).run(
        events(spark), EVENING
    )
    with pytest.raises(ReplayFailed, match="down"):
        make_retries(e04=ValueError("still"), e06=ConnectionError("down")).run(EVENING)
    # The first interval is complete, so neither of its records is resent, regardless of elapsed time.
    assert make_retries(e02=ConnectionError("sent twice")).run(EVENING + 9 * HOUR) == 2
    assert get_retry_status() == [
        ("e02", 1, "1.0", None),
        ("e04", 1, None, "ValueError: still"),
        ("e06", 1, "1.0", None),
    ]
    assert make_retries().run(EVENING, give_up_after=1) == 0
    assert make_retries(e02=ConnectionError("sent twice")).run(EVENING) == 1
    assert get_retry_status() == [
        ("e02", 1, "1.0", None),
        ("e04", 2, "1.0", None),
        ("e06", 1, "1.0", None),
    ]
