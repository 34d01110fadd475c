"""Tests that replay passes with a flaky processor match a sequential, batch-by-batch reference model."""

import random
from dataclasses import dataclass, field, replace

import pytest

from backspool import FunctionProcessor, Replay, Response
from backspool.functions.time import HOUR, MINUTE
from backspool.model import KINDS
from tests.builders import EVENING, SETTINGS, table, values

BATCH_SIZE = 5
N_FLAKY_PASSES = 2


@dataclass
class ModelInterval:
    """Reference model of one interval's recovery state. Records are integers in delivery order."""

    records: list[int]
    processed: bool = False
    n_skipped: int = 0
    count: int = 0
    sessions: dict[int, int] = field(default_factory=dict)

    def attempt(self, ack_policy, resumable: bool) -> list[list[int]]:
        sent_batches = []
        for start in range(self.n_skipped, len(self.records), BATCH_SIZE):
            sent_batches.append(batch := self.records[start : start + BATCH_SIZE])
            ack, outcome = ack_policy(batch)
            if outcome != "accept":
                return sent_batches
            if ack in batch:
                self.count = start + len(batch)
                if resumable:
                    self.n_skipped = self.records.index(ack) + 1
                else:
                    self.sessions[ack % 3] = ack
        self.processed, self.count = True, len(self.records)
        return sent_batches


def make_ack_policy(pass_no: int):
    """Return a function that deterministically chooses a batch's ack and outcome from its records."""
    outcomes = ["accept"] * 5 + (
        ["handshake", "error"] if pass_no < N_FLAKY_PASSES else []
    )

    def choose_response(sequences: list[int]) -> tuple[int | None, str]:
        rng = random.Random(f"{pass_no} {sequences}")
        return rng.choice([*sequences, None, 999]), rng.choice(outcomes)

    return choose_response


def make_processor(ack_policy) -> FunctionProcessor:
    def process_batch(batch):
        sequences = batch.records["sequence"].to_pylist()
        ack, outcome = ack_policy(sequences)
        if outcome == "error":
            raise OSError("down")
        if ack is not None:
            message_id = {
                "session_alias": str(ack % 3),
                "direction": "IN",
                "sequence": ack,
            }
            ack = (
                f"{ack % 3}-{ack:03}"
                if batch.id_columns == ("event_id",)
                else message_id
            )
        return Response(ack, outcome == "handshake")

    return FunctionProcessor("audit", "1.0", process_batch)


@pytest.mark.parametrize("data_type", KINDS)
def test_batches_and_ledger_match_model_after_each_pass(spark, folder, data_type):
    kind, rng = KINDS[data_type], random.Random(11)
    settings = replace(
        SETTINGS,
        data_type=data_type,
        end=SETTINGS.start + 4 * HOUR,
        batch_size=BATCH_SIZE,
    )
    minute_offsets = {n: rng.choice([60, rng.randrange(0, 240, 10)]) for n in range(90)}
    rows = [
        (
            f"{n % 3}-{n:03}",
            str(n % 3),
            "IN",
            n,
            *[settings.start + minute * MINUTE] * 2,
        )
        for n, minute in minute_offsets.items()
    ]
    records_df = table(
        spark,
        "event_id STRING, session_alias STRING, direction STRING, sequence BIGINT, ts TIMESTAMP, start_ts TIMESTAMP",
        rows + rows[::4],
    )
    delivery_order = sorted(minute_offsets, key=lambda n: (minute_offsets[n], n % 3, n))
    model = [
        ModelInterval([n for n in delivery_order if minute_offsets[n] // 60 == hour])
        for hour in range(4)
    ]

    for pass_no in range(N_FLAKY_PASSES + 1):
        ack_policy = make_ack_policy(pass_no)
        pending_intervals = [interval for interval in model if not interval.processed]
        assert pending_intervals, "the seed must leave work for every pass"
        batches = [
            batch
            for interval in pending_intervals
            for batch in interval.attempt(ack_policy, kind.resumable)
        ]

        replay = Replay(
            spark, settings, make_processor(ack_policy), folder, leg_records=30
        )
        revision = replay.run_pass(records_df, EVENING).revision

        first_sequence_sql = (
            "int(substr(first_id, 3))" if kind.resumable else "first_id.sequence"
        )
        responses_df = replay.responses(records_df.schema, [revision])
        ledger_df = replay.ledger.read()
        assert values(responses_df, first_sequence_sql, "n_records") == sorted(
            (batch[0], len(batch)) for batch in batches
        )
        state_rows = values(
            ledger_df, "interval_start", "processed", "n_events + n_messages"
        )
        assert [row[1:] for row in state_rows] == [
            (interval.processed, interval.count) for interval in model
        ]
        expected_acks = sorted(
            ack for interval in model for ack in interval.sessions.values()
        )
        assert values(ledger_df, "explode(last_messages.sequence)") == expected_acks
    assert all(interval.processed for interval in model)
