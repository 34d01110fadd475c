"""Generate small versions of the platform's tables, filled with edge cases.

All data is synthetic, including the invalid ids, timestamps and settings.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from backspool.functions.time import HOUR, MICROSECOND, MINUTE, SECOND, micros
from backspool.jobs.defaults import AS_OF, END, START
from backspool.model import LEDGER_KEY, MESSAGES
from backspool.sources.schemas import TABLES

# The last two sort in opposite orders by code point and by UTF-16 code unit.
ALIASES = [
    "gateway-main",
    "Gateway-main",
    "gateway-main ",
    "a:b",
    "",
    "é",
    "é",
    "～",
    "😀",
]
HOT_TIMESTAMP = datetime(2024, 3, 4, 14, tzinfo=UTC)
EVENT_TABLE_SCHEMA = pa.schema(
    {
        "event_id": pa.int64(),
        "ts": pa.timestamp("us"),
        "value": pa.float64(),
        "job_id": pa.string(),
    }
)


class TableGenerator:
    """Generates each table as a list of dicts from a random seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.stored_events = self._events()
        self.stored_messages = self._messages()
        self.interval_ledger = self._ledger()
        self.ledger_updates = self._updates()
        self.event_responses = self._responses("EVENTS")
        self.message_responses = self._responses("MESSAGES")
        self.processor_identities = self._identities()
        self.feed_envelopes = self._envelopes()
        self.job_settings = self._jobs()
        self.events = self._foreign_table()

    def pick(self, *options):
        return self.random.choice(options)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = [
            *rows,
            *self.random.choices(rows, k=len(rows) // 10),
            *[self.pick(*rows)] * 40,
        ]
        self.random.shuffle(rows)
        return rows

    def time(self) -> datetime:
        uniform_ts = (
            START
            + self.random.randrange(-micros(HOUR), micros(49 * HOUR)) * MICROSECOND
        )
        boundary_ts = self.pick(
            START, END, START + self.random.randrange(290) * 10 * MINUTE
        )
        burst_ts = (
            HOT_TIMESTAMP
            + self.random.randrange(-micros(HOUR), micros(HOUR)) * MICROSECOND
        )
        return self.pick(
            uniform_ts,
            boundary_ts + self.pick(-1, 0, 1) * MICROSECOND,
            burst_ts,
            HOT_TIMESTAMP,
        )

    def stored_at(self, ts: datetime) -> datetime:
        length, lag = self.pick((HOUR, HOUR), (10 * MINUTE, 5 * MINUTE))
        deadline = START + ((ts - START) // length + 1) * length + lag
        edge_case_ts = self.pick(
            deadline, deadline + MICROSECOND, ts - HOUR, ts + 7 * HOUR
        )
        return self.pick(ts + SECOND, ts + SECOND, edge_case_ts)

    def payload_type(self) -> str | None:
        if self.random.random() < 0.003:
            return "Restart"
        return self.pick("Heartbeat", "Heartbeat", "restart", "Quote", None)

    def body(self) -> str | None:
        return self.pick(None, "", "{", "ü€😀", "x" * 500)

    def _events(self) -> list[dict]:
        ids = [
            f"{self.pick('chk-', 'Chk-', 'a,b', *ALIASES[-2:])}{n}" for n in range(2600)
        ]
        ids[0], ids[8] = "", "chk-8"
        parent_ids = [
            self.pick(None, "gone", ids[n // 2], ids[n // 3], ids[0])
            for n in range(len(ids))
        ]
        parent_ids[100:170] = [None, *ids[100:169]]
        parent_ids[200:207] = [*ids[201:207], ids[200]]
        parent_ids[210:213] = [ids[210], ids[212], ids[211]]
        return [
            {
                "event_id": event_id,
                "start_ts": (ts := self.time()),
                "end_ts": self.pick(None, ts + SECOND),
                "parent_event_id": parent_id,
                "event_name": self.pick(None, "step"),
                "event_type": self.payload_type(),
                "successful": self.pick(*[True] * 6, None, False),
                "body": self.body(),
                "stored_at": self.stored_at(ts),
            }
            for event_id, parent_id in zip(ids, parent_ids)
        ]

    def _messages(self) -> list[dict]:
        sequences: dict[tuple, int] = {}
        rows = []
        for _ in range(3200):
            session = (self.pick(*ALIASES, ALIASES[0]), self.pick("IN", "OUT"))
            sequences.setdefault(session, self.pick(-70, 65_500, 2**62))
            sequences[session] += self.pick(*[1] * 20, 2, 65_536, 2**40)
            rows.append(
                {
                    **dict(zip(MESSAGES.ids, (*session, sequences[session]))),
                    "ts": (ts := self.time()),
                    "message_type": self.payload_type(),
                    "body": self.body(),
                    "stored_at": self.stored_at(ts),
                }
            )
        return rows

    def _state(self, start: datetime, end: datetime) -> dict:
        interval_events = [
            row for row in self.stored_events if start <= row["start_ts"] < end
        ]
        event = self.pick(*interval_events or self.stored_events)
        cursor = {"start_ts": event["start_ts"], "event_id": event["event_id"]}
        message_cursors = [
            {name: row[name] for name in MESSAGES.order}
            for row in self.random.choices(self.stored_messages, k=5)
        ]
        invalid_cursors = [
            None,
            {**message_cursors[0], "session_alias": None},
            {**message_cursors[1], "ts": None},
        ]
        return {
            "interval_start": start,
            "interval_end": end,
            "processed": self.pick(True, True, False),
            "last_update": self.pick(
                end, AS_OF - HOUR, AS_OF - HOUR - MICROSECOND, AS_OF - MINUTE
            ),
            "last_event": self.pick(
                None,
                cursor,
                cursor,
                {**cursor, "event_id": self.pick("chk-5", None)},
                {**cursor, "start_ts": self.pick(self.time(), None)},
            ),
            "last_messages": self.pick(
                None, [], message_cursors, message_cursors + invalid_cursors
            ),
            "n_events": self.random.randrange(4),
            "n_messages": self.random.randrange(4),
        }

    def _ledger(self) -> list[dict]:
        rows = {}
        for name in ("audit", "Audit", "recon", "idle"):
            for version in ("1.0", "2.0", "2.0 "):
                for data_type in ("EVENTS", "MESSAGES", "events"):
                    start = START + self.pick(-HOUR, 0 * HOUR, 9 * HOUR + MICROSECOND)
                    for _ in range(self.pick(1, 12, 16, 20)):
                        lengths = [HOUR, HOUR, 3 * HOUR, 30 * SECOND]
                        end = start + self.pick(
                            *lengths, *[0 * HOUR, -HOUR] * (name == "idle")
                        )
                        key = (name, version, data_type, start)
                        rows[key] = {
                            **dict(zip(LEDGER_KEY, key)),
                            **self._state(start, end),
                        }
                        start = self.pick(
                            end, end, end, end + 7 * MINUTE, start + 20 * SECOND
                        )
        return list(rows.values())

    def _updates(self) -> list[dict]:
        targets = self.random.sample(self.interval_ledger, 12)
        targets += [{**row, "processor_name": "newcomer"} for row in targets[:4]]
        rows = []
        for update_id in self.random.sample(range(-200_000, 200_000), 400):
            target = self.pick(*targets, *targets[-1:] * 8)
            timestamps = [target["last_update"] + n * SECOND for n in range(-1, 2)]
            rows.append(
                {
                    **target,
                    **self._state(
                        target["interval_start"],
                        target["interval_end"] + update_id * MICROSECOND,
                    ),
                    "update_id": update_id,
                    "last_update": self.pick(*timestamps),
                    "previous_update": self.pick(None, *timestamps),
                }
            )
        return rows

    def _responses(self, data_type: str) -> list[dict]:
        if data_type == "EVENTS":
            sorted_records = sorted(
                self.stored_events, key=lambda row: (row["start_ts"], row["event_id"])
            )
            ids = [row["event_id"] for row in sorted_records]
            unknown_ids = ["gone"]
        else:
            sorted_records = sorted(
                self.stored_messages, key=lambda row: [row[n] for n in MESSAGES.order]
            )
            ids = [{name: row[name] for name in MESSAGES.ids} for row in sorted_records]
            unknown_ids = [{**ids[0], "direction": None}, dict.fromkeys(MESSAGES.ids)]
        interval_keys = {
            (row["processor_name"], row["processor_version"], row["interval_start"])
            for row in self.random.sample(self.interval_ledger, 90)
        }
        rows = []
        for name, version, start in sorted(interval_keys):
            for batch_no in self.random.sample([*range(8), 70_000], self.pick(1, 2, 8)):
                first_idx = self.random.randrange(len(ids) - 9)
                latency = self.random.randrange(-100, 300_000) * MICROSECOND
                rows.append(
                    {
                        "processor_name": name,
                        "processor_version": version,
                        "interval_start": start,
                        "batch_no": batch_no,
                        "first_id": self.pick(*[ids[first_idx]] * 20, *unknown_ids),
                        "last_id": ids[first_idx + 6],
                        "n_records": 7 if name == "Audit" else self.pick(1, 7, 300),
                        "ack_id": self.pick(
                            *ids[first_idx : first_idx + 9],
                            ids[first_idx - 1],
                            None,
                            *unknown_ids,
                        ),
                        "handshake_required": self.pick(*[False] * 8, None, True),
                        "sent_at": AS_OF,
                        "responded_at": (
                            None
                            if version == "2.0 "
                            else self.pick(*[AS_OF + latency] * 9, None)
                        ),
                    }
                )
        return rows

    def _identities(self) -> list[dict]:
        return [
            {
                **{name: row[name] for name in LEDGER_KEY},
                "new_name": self.pick(
                    *[row["processor_name"]] * 3, row["processor_name"].upper()
                ),
                "new_version": self.pick(*[row["processor_version"]] * 3, "9"),
            }
            for row in self.random.sample(
                self.interval_ledger, len(self.interval_ledger) // 2
            )
        ]

    def _wire_time(self) -> dict | None:
        seconds, microseconds = divmod(micros(self.time()), 1_000_000)
        valid_ts = {
            "seconds": seconds,
            "nanos": microseconds * 1000 + self.pick(0, 1, 999),
        }
        edge_case_ts = self.pick(
            None,
            {**valid_ts, "nanos": self.pick(None, -1, 10**9)},
            {
                **valid_ts,
                "seconds": self.pick(
                    None, -1, 0, 253_402_300_799, seconds * 1000, 2**63 - 1
                ),
            },
        )
        return self.pick(*[valid_ts] * 6, edge_case_ts)

    def _envelopes(self) -> list[dict]:
        rows = []
        for envelope_id in range(3000):
            event_id = f"{self.pick(*ALIASES[-2:])}{self.random.randrange(1500)}"
            event = {
                "event_id": self.pick(
                    *[{"id": event_id}] * 12, {"id": ""}, {"id": None}, None
                ),
                "start_ts": self._wire_time(),
                "successful": self.pick(True, False, None),
                "body": self.body(),
            }
            stored_message = self.pick(*self.stored_messages[:400])
            complete_id = {
                "connection_id": {"session_alias": stored_message["session_alias"]},
                "direction": self.pick(stored_message["direction"], "in", " "),
                "sequence": stored_message["sequence"],
            }
            incomplete_id = self.pick(
                None,
                {**complete_id, self.pick(*complete_id): None},
                {**complete_id, "direction": ""},
            )
            message = {
                "message_id": self.pick(*[complete_id] * 5, incomplete_id),
                "ts": self._wire_time(),
                "body": self.body(),
            }
            rows.append(
                {
                    "envelope_id": envelope_id,
                    "received_at": self.time(),
                    "event": self.pick(event, None),
                    "message": self.pick(message, None),
                }
            )
        return rows

    def _jobs(self) -> list[dict]:
        variants = [
            {},
            {},
            {"data_type": "MESSAGES", "length_text": "p0dt1h7M1s", "batch_size": 7},
            {
                "processor_name": "recon",
                "data_type": "MESSAGES",
                "to_text": None,
                "lag_amount": -2,
            },
            {
                "processor_version": "2.0",
                "to_text": None,
                "lag_amount": -1,
                "lag_unit": "NANOS",
            },
            {"processor_name": "Audit", "stale_amount": -1, "batch_size": 2**31 - 1},
            {"lag_amount": 2**31 - 1, "lag_unit": "DAYS"},
            {
                "lag_amount": 3,
                "lag_unit": "HALF_DAYS",
                "stale_amount": 1999,
                "stale_unit": "MICROS",
            },
            {"job_name": "", "to_text": None, "length_text": "P99999999999D"},
            {
                "from_text": "2024-03-04T13:00:00.000000999Z",
                "to_text": "2024-03-04T14:00:00.0Z",
            },
            {
                "from_text": "2024-03-04T13:00:00.000001Z",
                "to_text": "2024-03-04T14:00:00Z",
            },
            {"job_name": None, "batch_size": 0},
            *(
                {"from_text": text}
                for text in (None, "2023-02-29T00:00:00Z", "2024-03-04T24:00:00Z")
            ),
            *(
                {"to_text": f"2024-03-05T00:00:{suffix}"}
                for suffix in ("00Z\n", "00z", "00.Z", "00+00:00")
            ),
            *(
                {"length_text": text}
                for text in ("P", "PT", "P1DT", "PT1.5S", "P0D", "PT1M1H", "PT١H")
            ),
            {"length_text": f"P{10**20}D"},
            {"data_type": "events"},
            {"batch_size": -1, "lag_unit": "WEEKS"},
            {"stale_unit": "hours"},
        ]
        base = {
            "job_name": "job",
            "processor_name": "audit",
            "processor_version": "1.0",
            "from_text": "2024-03-04T00:30:00Z",
            "to_text": "2024-03-05T22:50:00Z",
        }
        return [{**base, "job_id": n, **variant} for n, variant in enumerate(variants)]

    def _foreign_table(self) -> list[dict]:
        base_ts = datetime(2024, 1, 2, 0, 30)
        return [
            {
                "event_id": self.random.randrange(-5, 1500),
                "ts": self.pick(
                    None, *[base_ts + self.random.randrange(-1, 14) * HOUR] * 9
                ),
                "value": self.pick(None, 0.5, float("nan")),
                "job_id": "a name that the library uses too",
            }
            for _ in range(400)
        ]


def write_tables(folder: Path, seed: int = 0, *, empty: bool = False) -> str:
    """Write all tables to ``folder`` as Parquet, with no rows if ``empty``. Requires an active Spark session."""
    generator = TableGenerator(seed)
    schemas = {
        name: to_arrow_schema(StructType.fromDDL(ddl)) for name, ddl in TABLES.items()
    }
    for name, schema in {**schemas, "events": EVENT_TABLE_SCHEMA}.items():
        rows = getattr(generator, name)
        if name not in ("interval_ledger", "job_settings"):
            rows = generator.with_copies(rows)
        pq.write_table(
            pa.Table.from_pylist([] if empty else rows, schema),
            folder / f"{name}.parquet",
        )
    return str(folder)
