"""External processors that run as subprocesses and communicate over pipes."""

import pyarrow as pa
import pytest

from backspool import Batch, Identity, Replay, ReplayFailed, Response
from backspool.processors import sample_program
from backspool.processors.external import PYTHON_PLACEHOLDER, ExternalProcessor
from tests.builders import EVENING, SETTINGS, events, values

# Responds to two batches, requests a handshake on the third, and then reports a new version.
UPGRADING_PROGRAM = """
import json, sys
version = "1"
while line := sys.stdin.buffer.readline():
    request = json.loads(line)
    reply = {"name": "remote", "version": version}
    if request["call"] == "process":
        sys.stdin.buffer.read(request["n_bytes"])
        reply = {"ack": "e03", "handshake_required": request["batch_no"] == 2}
        version = "2" if reply["handshake_required"] else version
    print(json.dumps(reply), flush=True)
"""


def test_records_and_large_ids_round_trip():
    records = pa.table(
        {"alias": ["é", "a:b"], "sequence": [1, 2**62 + 1], "body": ["€", None]}
    )
    processor = ExternalProcessor(
        [PYTHON_PLACEHOLDER, sample_program.__file__, "remote", "7"]
    )
    try:
        assert processor.connect("job") == Identity("remote", "7")
        response = processor.process(
            Batch("job", EVENING, 0, False, records, ("alias", "sequence"))
        )
    finally:
        processor.close()
    assert response == Response(
        {"alias": "a:b", "sequence": 2**62 + 1}, report={"body_bytes": 3}
    )


def test_checkpoints_reflect_subprocess_responses(spark, folder):
    replay = Replay(
        spark,
        SETTINGS,
        ExternalProcessor([PYTHON_PLACEHOLDER, "-c", UPGRADING_PROGRAM]),
        folder,
    )
    report = replay.run(events(spark), EVENING)
    assert report.new_identity == Identity("remote", "2")
    assert values(
        report.ledger().filter("NOT processed"), "last_event.event_id", "n_events"
    ) == [("e03", 4)]


def test_subprocess_crash_fails_the_run(spark, folder):
    crashing_program = UPGRADING_PROGRAM.replace(
        'sys.stdin.buffer.read(request["n_bytes"])', "sys.exit(3)"
    )
    with pytest.raises(ReplayFailed, match="exit status 3"):
        Replay(
            spark,
            SETTINGS,
            ExternalProcessor([PYTHON_PLACEHOLDER, "-c", crashing_program]),
            folder,
        ).run(events(spark), EVENING)


def test_subprocess_is_killed_on_timeout():
    processor = ExternalProcessor(
        [PYTHON_PLACEHOLDER, "-c", "import time; time.sleep(60)"], timeout=0.5
    )
    with pytest.raises(ConnectionError, match="no answer"):
        processor.connect("job")
