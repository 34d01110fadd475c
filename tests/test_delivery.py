"""Delivery of large intervals in waves, and rebatching of Arrow chunks."""

import itertools
import json
import os
import random
import threading
import time
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType, TimestampType

from backspool import (
    EVENTS,
    MESSAGES,
    FunctionProcessor,
    Identity,
    Processor,
    Replay,
    Response,
)
from backspool.functions.time import MINUTE
from backspool.jobs.defaults import AS_OF, MESSAGE_BACKFILL
from backspool.operators import waves
from backspool.operators.delivery import (
    resolve_route,
    response_schema,
    with_report_columns,
)
from backspool.processors.courier import BatchDispatcher
from backspool.processors.external import PYTHON_PLACEHOLDER, ExternalProcessor
from backspool.sources.scratch import scratch_root
from backspool.sources.store import Store
from tests.builders import EVENING, SETTINGS, acknowledging, at, events, table, values

SMALL_BATCH_SETTINGS = replace(SETTINGS, batch_size=4)


def make_id_reporting_processor(
    handshake_at_id: str | None = None,
) -> FunctionProcessor:
    """Build a processor that reports batch IDs, acks the first, and requests one handshake at ``handshake_at_id``."""

    def process_batch(batch):
        ids = batch.records["event_id"].to_pylist()
        return Response(
            ids[0], handshake_at_id in ids and not batch.redelivery, {"ids": ids}
        )

    return FunctionProcessor("audit", "1.0", process_batch)


@pytest.fixture
def lopsided(spark):
    """Skewed events with duplicates: 30 sharing a timestamp, 12 in the next interval, and 2 in the last."""
    rows = [(f"a{n:02}", at("12:30")) for n in range(30)]
    rows += [(f"b{n:02}", at("13:00") + n * MINUTE) for n in range(12)]
    rows += [("c00", at("14:10")), ("c01", at("14:20")), *[rows[7]] * 25]
    random.Random(1).shuffle(rows)
    return table(spark, "event_id STRING, start_ts TIMESTAMP", rows)


def make_id_batches(prefix: str, numbers: range) -> list[list[str]]:
    ids = [f"{prefix}{n:02}" for n in numbers]
    return [ids[i : i + 4] for i in range(0, len(ids), 4)]


def test_waves_preserve_order_and_stop_on_handshake(
    spark, folder, lopsided, as_if_large
):
    scratch_before = set(Path(scratch_root(spark)).glob("*"))
    report = Replay(
        spark,
        SMALL_BATCH_SETTINGS,
        make_id_reporting_processor("a13"),
        folder,
        leg_records=10,
    ).run(lopsided, EVENING)
    calls_df = with_report_columns(report.responses(), "ids ARRAY<STRING>")

    ordered_batches = [
        ids for _, _, ids in values(calls_df, "interval_start", "sent_at", "ids")
    ]
    assert ordered_batches == [
        *make_id_batches("a", range(16)),
        *make_id_batches("a", range(9, 30)),
        *make_id_batches("b", range(12)),
        *make_id_batches("c", range(2)),
    ]
    split_sizes_df = calls_df.groupBy("pass_no", "wave", "interval_start").sum(
        "n_records"
    )
    assert max(row[-1] for row in values(split_sizes_df)) == 8
    assert values(
        report.intervals(), "pass_no", "n_events", "outcome", "n_sent", "n_batches"
    ) == [
        (1, 2, "NONE", 2, 1),
        (1, 12, "CONTINUE", 16, 4),
        (1, 12, "NONE", 12, 3),
        (2, 30, "NONE", 21, 6),
    ]
    assert set(Path(scratch_root(spark)).glob("*")) == scratch_before


def test_next_split_is_prefetched_during_delivery_and_cache_is_released(
    spark, folder, lopsided, monkeypatch
):
    def get_cached_rdd_ids() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    write_measured = waves.write_measured
    cached_before = get_cached_rdd_ids()

    def write_after_prefetch(df, path, metrics):
        deadline = time.monotonic() + 60
        while path.endswith("wave=0") and get_cached_rdd_ids() <= cached_before:
            assert time.monotonic() < deadline
            time.sleep(0.05)
        return write_measured(df, path, metrics)

    monkeypatch.setattr(waves, "write_measured", write_after_prefetch)
    report = Replay(
        spark,
        SMALL_BATCH_SETTINGS,
        make_id_reporting_processor("a13"),
        folder,
        leg_records=12,
    ).run_pass(lopsided, EVENING)
    assert report.n_to_retry == 1 and get_cached_rdd_ids() <= cached_before


def make_counting_processor(use_lock: bool) -> Processor:
    """Build a processor that asserts it is connected and reports a running record count."""

    class CountingProcessor(Processor):
        n_seen, connection = 0, None

        def connect(self, job_name):
            self.connection = threading.Lock() if use_lock else "open"
            return Identity("audit", "1.0")

        def process(self, batch):
            assert self.connection is not None
            self.n_seen += batch.records.num_rows
            return Response(batch.id_at(-1), report={"n_seen": self.n_seen})

        def close(self):
            self.connection = None

    return CountingProcessor()


COUNTING_PROGRAM = """
import json, sys
n_seen = None
while line := sys.stdin.buffer.readline():
    request = json.loads(line)
    if request["call"] == "connect":
        n_seen, reply = request["state"] or 0, {"name": "audit", "version": "1.0"}
    else:
        import pyarrow.ipc
        n_seen += pyarrow.ipc.open_stream(sys.stdin.buffer.read(request["n_bytes"])).read_all().num_rows
        reply = {"report": {"n_seen": n_seen}}
    print(json.dumps(reply), flush=True)
print(json.dumps({"state": n_seen}))
"""


@pytest.mark.parametrize(
    ("processor", "leg_size", "n_waves"),
    [
        (make_counting_processor(False), {"leg_records": 1000}, 1),
        (make_counting_processor(False), {"leg_records": 2}, 3),
        (make_counting_processor(True), {"leg_bytes": 300}, 2),
        (
            ExternalProcessor([PYTHON_PLACEHOLDER, "-c", COUNTING_PROGRAM]),
            {"leg_records": 20},
            2,
        ),
    ],
)
def test_connected_processor_keeps_per_interval_state_across_splits(
    spark, folder, lopsided, processor, leg_size, n_waves
):
    report = Replay(
        spark, replace(SETTINGS, batch_size=10), processor, folder, **leg_size
    ).run(lopsided, EVENING)
    calls = values(
        with_report_columns(report.responses(), "n_seen INT"),
        "interval_start",
        "batch_no",
        "n_seen",
    )
    assert [n_seen for _, _, n_seen in calls] == [10, 20, 30, 10, 12, 2]
    assert values(report.responses(), "count(DISTINCT wave)") == [n_waves]


def test_ledger_is_written_only_after_waves_that_finish_an_interval(
    spark, folder, lopsided
):
    report = Replay(
        spark, SMALL_BATCH_SETTINGS, acknowledging(), folder, leg_records=12
    ).run(lopsided, EVENING)
    assert (values(report.responses(), "max(wave)"), len(report.passes[0].waves)) == (
        [2],
        2,
    )
    assert values(report.summary(), "n_events", "n_sent", "processed") == [
        (n, n, True) for n in (2, 12, 30)
    ]


def test_worker_processor_with_different_identity_receives_no_batches(spark, folder):
    driver_pid = os.getpid()

    class RedeployedProcessor(Processor):
        def connect(self, job_name):
            return Identity("audit", "1.0" if os.getpid() == driver_pid else "2.0")

        def process(self, batch):
            raise AssertionError("a batch reached the wrong version")

    report = Replay(spark, SETTINGS, RedeployedProcessor(), folder).run(
        events(spark), EVENING
    )
    assert report.new_identity == Identity("audit", "2.0")


def test_acks_are_recovered_after_mid_wave_crash(spark, folder, lopsided):
    def crash_in_second_interval(batch):
        if batch.id_at(0) == "b08":
            raise SystemExit
        return Response(batch.id_at(-1))

    failing_replay = Replay(
        spark,
        SMALL_BATCH_SETTINGS,
        FunctionProcessor("audit", "1.0", crash_in_second_interval),
        folder,
    )
    with pytest.raises(PythonException):
        failing_replay.run(lopsided, EVENING)
    assert (
        values(failing_replay.ledger.read(), "processed", "n_events")
        == [(False, 0)] * 3
    )

    replay = Replay(spark, SMALL_BATCH_SETTINGS, acknowledging(), folder)
    restart_report = replay.run(lopsided, EVENING)
    assert values(restart_report.responses(), "first_id") == ["b08", "c00"]
    assert values(restart_report.ledger(), "processed", "n_events") == [
        (True, 2),
        (True, 12),
        (True, 30),
    ]
    # Acks from the crashed run must not cause a later sweep to skip records.
    assert values(replay.run(lopsided, at("23:00")).intervals(), "n_sent") == [
        2,
        12,
        30,
    ]


def test_crash_between_waves_preserves_completed_splits(
    spark, folder, lopsided, monkeypatch
):
    write_measured = waves.write_measured

    def fail_on_third_wave(df, path, metrics):
        if path.endswith("wave=2"):
            raise ConnectionError("cluster lost")
        return write_measured(df, path, metrics)

    replay = Replay(spark, SMALL_BATCH_SETTINGS, acknowledging(), folder, leg_records=8)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(waves, "write_measured", fail_on_third_wave)
        replay.run(lopsided, EVENING)

    restart_report = replay.run(lopsided, EVENING)
    assert values(restart_report.responses(), "first_id") == [
        "a16",
        "a20",
        "a24",
        "a28",
    ]
    assert values(restart_report.ledger(), "processed", "n_events") == [
        (True, 2),
        (True, 12),
        (True, 30),
    ]


def test_retry_after_worker_crash_does_not_double_count(
    spark, tmp_path, folder, lopsided
):
    marker = tmp_path / "died"

    def crash_once(batch):
        if batch.batch_no == 5 and not marker.exists():
            marker.touch()
            os._exit(1)
        return Response(batch.id_at(-1))

    report = Replay(
        spark,
        SMALL_BATCH_SETTINGS,
        FunctionProcessor("audit", "1.0", crash_once),
        folder,
    ).run(lopsided, EVENING)
    assert marker.exists()
    assert values(report.summary(), "n_events", "n_sent", "processed") == [
        (n, n, True) for n in (2, 12, 30)
    ]


def test_session_checkpoints_are_independent_of_split_size(
    spark, tmp_path, awkward_dir
):
    def replay_and_collect_ledger(leg_records: int) -> list:
        folder = str(tmp_path / str(leg_records))
        replay = Replay(
            spark, MESSAGE_BACKFILL, acknowledging(), folder, leg_records=leg_records
        )
        ledger_df = replay.run(
            Store(spark, awkward_dir).records(MESSAGES), AS_OF
        ).ledger()
        return values(
            ledger_df,
            "interval_start",
            "processed",
            "n_messages",
            "inline_outer(last_messages)",
        )

    assert replay_and_collect_ledger(600) == replay_and_collect_ledger(10**6)


@settings(deadline=None)
@given(
    rows=st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 1), st.sampled_from("abcdefgh"))
    ),
    chunk_size=st.integers(1, 9),
    batch_size=st.integers(1, 5),
)
def test_batches_are_independent_of_arrow_chunk_size(rows, chunk_size, batch_size):
    route = resolve_route(make_id_reporting_processor(), "job", batch_size)
    schema = StructType().add("event_id", StringType()).add("start_ts", TimestampType())
    log_schema = to_arrow_schema(response_schema(EVENTS, schema))
    dispatcher = BatchDispatcher(
        {0: route, 1: route}, schema.names, EVENTS.ids, EVENTS.order, log_schema
    )
    input_rows = []
    for (hour, job_id), group in itertools.groupby(
        sorted(rows), key=lambda row: row[:2]
    ):
        start = at(f"1{hour}:00")
        header = {
            "job_id": job_id,
            "redelivery": False,
            "leg": 0,
            "n_before": 0,
            "n_earlier": 0,
            "more_legs": False,
        }
        input_rows.append(
            {
                "interval_start": start,
                "opener": header,
                "handover": None,
                "event_id": None,
                "start_ts": None,
            }
        )
        input_rows += [
            {"interval_start": start, "event_id": row[2], "start_ts": EVENING}
            for row in group
        ]
    chunks = pa.Table.from_pylist(input_rows).to_batches(chunk_size)
    log = [entry for chunk in dispatcher(chunks) for entry in chunk.to_pylist()]

    expected = []
    for _, group in itertools.groupby(sorted(set(rows)), key=lambda row: row[:2]):
        ids = [row[2] for row in group]
        expected += enumerate(
            ids[i : i + batch_size] for i in range(0, len(ids), batch_size)
        )
    assert [
        (entry["batch_no"], json.loads(entry["report"])["ids"]) for entry in log
    ] == expected
