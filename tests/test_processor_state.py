"""Tests that processor state is transferred between tasks and that the run fails if it cannot be."""

import socket
import sqlite3
import threading

import pytest
from pyspark import cloudpickle

from backspool import (
    MESSAGES,
    FindingsTable,
    Identity,
    Processor,
    Replay,
    ReplayFailed,
    Response,
    StateError,
)
from backspool.operators.delivery import resolve_route, process_batches
from backspool.operators.waves import SplitSize
from backspool.processors import samples
from backspool.processors.external import PYTHON_PLACEHOLDER, ExternalProcessor
from backspool.processors.state import load_state, save_state
from tests.builders import (
    EVENING,
    MESSAGE_SETTINGS,
    at,
    numbered_messages,
    table,
    values,
)

SEQUENCES = [9, 8, 7, 6, 5, 4]
FINDINGS = [(4, 5, 6), (5, 6, 5), (6, 7, 4), (7, 8, 3), (8, 9, 2)]

STATELESS_PROGRAM = """
import json, sys
while line := sys.stdin.buffer.readline():
    sys.stdin.buffer.read(json.loads(line).get("n_bytes", 0))
    print(json.dumps({"name": "forgetful", "version": "1"} if b'"connect"' in line else {}), flush=True)
"""


def make_connected_checker(open_connection, *resource_names: str) -> Processor:
    """Create a sequence checker that requires an open connection and resets its state on connect and close."""

    class ConnectedChecker(samples.SequenceChecker):
        resources = resource_names

        def connect(self, job_name):
            self.connection = open_connection()
            return super().connect(job_name)

        def process(self, batch):
            assert self.connection is not None
            return super().process(batch)

        def close(self):
            self.connection = None
            super().close()

    return ConnectedChecker("check", "1")


@pytest.mark.parametrize(
    ("checker", "leg_records"),
    [
        (make_connected_checker(threading.Lock), 1000),
        (make_connected_checker(threading.Lock), 2),
        (make_connected_checker(lambda: sqlite3.connect(":memory:"), "connection"), 2),
    ],
)
def test_connected_checker_findings_are_independent_of_split_size(
    spark, folder, checker, leg_records
):
    findings = FindingsTable(f"{folder}/findings", checker.FINDINGS, MESSAGES.ids)
    replay = Replay(
        spark,
        MESSAGE_SETTINGS,
        checker,
        folder,
        findings=findings,
        leg_records=leg_records,
    )
    replay.run(numbered_messages(spark, SEQUENCES), EVENING)
    assert (
        values(findings.read(spark), "sequence", "previous_sequence", "n_seen")
        == FINDINGS
    )


@pytest.mark.parametrize(
    "processor",
    [
        make_connected_checker(lambda: sqlite3.connect(":memory:")),
        ExternalProcessor([PYTHON_PLACEHOLDER, "-c", STATELESS_PROGRAM]),
    ],
)
def test_non_transferable_state_fails_run(spark, folder, processor):
    replay = Replay(spark, MESSAGE_SETTINGS, processor, folder, leg_records=4)
    with pytest.raises(ReplayFailed, match="StateError") as exc_info:
        replay.run(numbered_messages(spark, range(7)), EVENING)
    assert values(
        exc_info.value.report.summary(), "interval_start", "processed", "n_sent"
    ) == [
        (at("12:00"), False, 4),
        (at("13:00"), True, 1),
        (at("14:00"), True, 0),
    ]


def test_non_transferable_state_fails_delivery_without_ledger(spark, folder):
    route = resolve_route(
        make_connected_checker(lambda: sqlite3.connect(":memory:")), "job", 2
    )
    intervals_df = table(
        spark,
        "interval_start TIMESTAMP, interval_end TIMESTAMP",
        [(at("12:00"), at("13:00"))],
    )
    with pytest.raises(StateError, match="ConnectedChecker cannot be carried"):
        process_batches(
            numbered_messages(spark, range(4)),
            MESSAGES,
            intervals_df,
            route,
            folder,
            SplitSize(2),
        )


class StatefulCounter(Processor):
    """Counter whose state includes a slot, a bound method, a nested connection reference and a deleted attribute."""

    __slots__ = ("total",)
    resources = ("connection",)

    def connect(self, job_name):
        self.total, self.untouched, self.connection = 0, True, socket.socket()
        self.helpers = {
            "add": self.add,
            "channel": self.connection,
            "lock": threading.RLock(),
        }
        return Identity("tally", "1")

    def add(self, amount):
        self.total += amount

    def process(self, batch):
        vars(self).pop("untouched", None)
        with self.helpers["lock"]:
            self.helpers["add"](batch)
        return Response()

    def close(self):
        self.connection.close()


def test_restored_state_references_new_instance_and_its_resources():
    original = StatefulCounter()
    restored = cloudpickle.loads(cloudpickle.dumps(StatefulCounter()))
    original.connect("job")
    original.process(3)
    saved_state = save_state(original)
    original.close()

    restored.connect("job")
    load_state(restored, saved_state)
    assert not hasattr(restored, "untouched")
    restored.process(4)
    assert (original.total, restored.total) == (3, 7)
    assert (
        restored.helpers["channel"] is restored.connection
        and restored.connection.fileno() >= 0
    )
    restored.close()
