"""Sample processors for collecting dry-run metrics and testing recovery through fault injection.

The fault injection processors treat a record of type ``Restart`` as a processor crash at that position.
"""

from __future__ import annotations

import json
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from backspool.processors.protocol import Batch, Identity, Processor, Response
from backspool.processors.shared_folder import SharedFolder


def _body_bytes(batch: Batch) -> pa.ChunkedArray:
    return pc.binary_length(batch.records["body"])


def _total(values: pa.ChunkedArray) -> int:
    return pc.sum(values).as_py() or 0


def _as_list(values: pa.Array | pa.ChunkedArray) -> list:
    return values.to_numpy(zero_copy_only=False).tolist()


def _contains_restart(batch: Batch) -> bool:
    type_column = (
        "event_type" if "event_type" in batch.records.column_names else "message_type"
    )
    return pc.index(batch.records[type_column], "Restart").as_py() >= 0


def ack_last(batch: Batch) -> Response:
    """Ack the whole batch."""
    return Response(batch.id_at(-1))


def ack_last_traffic(batch: Batch) -> Response:
    """Ack the last message that is not a heartbeat, if there is one."""
    non_heartbeat_mask = pc.not_equal(
        batch.records["message_type"], "Heartbeat"
    ).fill_null(True)
    indices = pc.indices_nonzero(non_heartbeat_mask)
    return Response(batch.id_at(indices[-1].as_py()) if len(indices) else None)


def weigh_bodies(batch: Batch) -> Response:
    """Report ``body_bytes``, the total UTF-8 size of the batch's bodies."""
    return Response(batch.id_at(-1), report={"body_bytes": _total(_body_bytes(batch))})


def count_failures(batch: Batch) -> Response:
    """Report ``n_failed``, the number of events where ``successful`` is false."""
    n_failed = _total(pc.invert(batch.records["successful"]))
    return Response(batch.id_at(-1), report={"n_failed": n_failed})


def profile_until_restart(batch: Batch) -> Response:
    """Report ``n_sessions`` and ``body_bytes``; request a handshake on a restart record."""
    report = {
        "n_sessions": len(pc.unique(batch.records["session_alias"])),
        "body_bytes": _total(_body_bytes(batch)),
    }
    return Response(batch.id_at(-1), _contains_restart(batch), report)


def ack_half_and_restart_once(batch: Batch) -> Response:
    """Ack the middle record; request a handshake on a restart record, on the interval's first attempt only."""
    mid = (batch.records.num_rows - 1) // 2
    return Response(batch.id_at(mid), not batch.redelivery and _contains_restart(batch))


def tally_sessions_and_restart_once(batch: Batch) -> Response:
    """Report ``aliases`` and their ``counts``; request a handshake on a restart record, on the first attempt only."""
    aliases, counts = pc.value_counts(batch.records["session_alias"]).flatten()
    report = {"aliases": _as_list(aliases), "counts": _as_list(counts)}
    return Response(
        batch.id_at(-1), not batch.redelivery and _contains_restart(batch), report
    )


def issue_receipts(batch: Batch) -> Response:
    """Report the accepted ``event_ids`` and the ``sizes`` of their bodies."""
    report = {
        "event_ids": _as_list(batch.records["event_id"]),
        "sizes": _as_list(_body_bytes(batch).fill_null(0)),
    }
    return Response(batch.id_at(-1), report=report)


def issue_receipts_or_crash(batch: Batch) -> Response:
    """Like :func:`issue_receipts`, but raise ``ConnectionError`` on a restart record."""
    if _contains_restart(batch):
        raise ConnectionError(f"the processor went down in batch {batch.batch_no}")
    return issue_receipts(batch)


def find_missing_bodies(batch: Batch) -> Response:
    """Ack the whole batch and emit the JSON-encoded ``record_id`` of each record with a null body."""
    null_indices = _as_list(pc.indices_nonzero(batch.records["body"].is_null()))
    return Response(
        batch.id_at(-1),
        findings=[{"record_id": json.dumps(batch.id_at(i))} for i in null_indices],
    )


def find_missing_bodies_or_stall(batch: Batch) -> Response:
    """Like :func:`find_missing_bodies`, but raise ``TimeoutError`` on a restart record."""
    if _contains_restart(batch):
        raise TimeoutError(f"batch {batch.batch_no} was never answered")
    return find_missing_bodies(batch)


class UpgradeOnRestartProcessor(Processor):
    """Acks whole batches. On a restart record, switches to ``next_version`` and requests a handshake."""

    def __init__(self, name: str, version: str, next_version: str) -> None:
        self.identity = Identity(name, version)
        self.next_version = next_version

    def connect(self, job_name: str) -> Identity:
        return self.identity

    def process(self, batch: Batch) -> Response:
        restarted = _contains_restart(batch)
        if restarted:
            self.identity = Identity(self.identity.name, self.next_version)
        return Response(batch.id_at(-1), restarted)


class ReceiptRecorder(Processor):
    """Writes the ids and order of each batch's events to ``receipts_folder``, then acks the whole batch.

    Receiving the event with id ``dies_at`` aborts the run: every instance exits on any further batch.
    """

    def __init__(
        self,
        name: str,
        version: str,
        receipts_folder: SharedFolder,
        dies_at: str | None = None,
    ) -> None:
        self.identity = Identity(name, version)
        self.receipts = receipts_folder
        self.dies_at = dies_at

    def connect(self, job_name: str) -> Identity:
        return self.identity

    def process(self, batch: Batch) -> Response:
        if not self.receipts.has("last"):
            receipt = batch.records.select(["event_id", "start_ts"])
            receipt = receipt.append_column(
                "interval_start", pa.repeat(batch.interval_start, receipt.num_rows)
            )
            should_abort = self.dies_at in _as_list(receipt["event_id"])
            self.receipts.put("last" if should_abort else uuid.uuid4().hex, receipt)
            if not should_abort:
                return ack_last(batch)
        # SystemExit bypasses the dispatcher's error handling and logging, so it fails the task and the run.
        raise SystemExit("the drill ends this run")


class SequenceChecker(Processor):
    """Finds messages whose sequence number is lower than the previous one in the same session and direction."""

    FINDINGS = """
        session_alias STRING, direction STRING, sequence BIGINT, ts TIMESTAMP,
        previous_sequence BIGINT, n_seen BIGINT"""

    def __init__(self, name: str, version: str) -> None:
        self.identity = Identity(name, version)
        self._sessions: dict[tuple[str, str], tuple[int, int]] | None = None

    def connect(self, job_name: str) -> Identity:
        self._sessions = {}
        return self.identity

    def process(self, batch: Batch) -> Response:
        if self._sessions is None:
            return Response(handshake_required=True)
        findings = []
        columns = (
            _as_list(batch.records[name])
            for name in ("session_alias", "direction", "sequence")
        )
        for i, (alias, direction, sequence) in enumerate(zip(*columns)):
            prev_sequence, n_seen = self._sessions.get(
                (alias, direction), (sequence, 0)
            )
            self._sessions[alias, direction] = sequence, n_seen + 1
            if sequence < prev_sequence:
                ts = batch.records["ts"][i].as_py()
                findings.append(
                    {
                        **batch.id_at(i),
                        "ts": ts,
                        "previous_sequence": prev_sequence,
                        "n_seen": n_seen + 1,
                    }
                )
        return Response(batch.id_at(-1), findings=findings)

    def close(self) -> None:
        self._sessions = None


class StrictReader(Processor):
    """Fails any batch containing a body that does not end in a closing brace, without identifying the record.

    Emits a receipt for each accepted message, numbered within the interval.
    """

    FINDINGS = (
        "session_alias STRING, direction STRING, sequence BIGINT, accepted_no BIGINT"
    )

    def __init__(self, name: str, version: str) -> None:
        self.identity = Identity(name, version)
        self._n_accepted = 0

    def connect(self, job_name: str) -> Identity:
        return self.identity

    def check(self, bodies: pa.ChunkedArray) -> None:
        if not pc.all(pc.ends_with(bodies, "}"), min_count=0).as_py():
            raise ValueError("a body is cut off")

    def process(self, batch: Batch) -> Response:
        self.check(batch.records["body"])
        receipt_numbers = self._n_accepted + 1 + np.arange(batch.records.num_rows)
        self._n_accepted += batch.records.num_rows
        receipts = batch.records.select(batch.id_columns).append_column(
            "accepted_no", [receipt_numbers]
        )
        return Response(batch.id_at(-1), findings=receipts)


class LenientReader(StrictReader):
    """A :class:`StrictReader` that accepts truncated bodies but still rejects empty ones."""

    def check(self, bodies: pa.ChunkedArray) -> None:
        if pc.index(bodies, "").as_py() >= 0:
            raise ValueError("a body is empty")


class SessionHistoryProcessor(Processor):
    """Emits each message with its session's running state, for replays in session order.

    Rows are tagged with ``run_no``, which is specific to the run and therefore excluded from the snapshot.
    """

    FINDINGS = """
        session_alias STRING, direction STRING, sequence BIGINT,
        run_no INT, n_seen BIGINT, previous_ts TIMESTAMP, last_out_sequence BIGINT"""

    def __init__(self, name: str, version: str, run_no: int) -> None:
        self.identity = Identity(name, version)
        self.run_no = run_no
        self.restore((0, None, None))

    def connect(self, job_name: str) -> Identity:
        return self.identity

    def process(self, batch: Batch) -> Response:
        columns = [_as_list(batch.records[name]) for name in batch.id_columns]
        findings = []
        for alias, direction, sequence, ts_micros in zip(
            *columns, _as_list(batch.records["ts"].cast(pa.int64()))
        ):
            self._n_seen += 1
            findings.append((alias, direction, sequence, self.run_no, *self.snapshot()))
            self._last_micros = ts_micros
            if direction == "OUT":
                self._last_out = sequence
        return Response(batch.id_at(-1), findings=findings)

    def snapshot(self) -> tuple[int, int | None, int | None]:
        return self._n_seen, self._last_micros, self._last_out

    def restore(self, state: tuple[int, int | None, int | None]) -> None:
        self._n_seen, self._last_micros, self._last_out = state
