"""A processor that runs an external program, written in any language, as a subprocess.

The program is started once per interval and communicates over stdin and stdout:

* request ``{"call": "connect", "job_name": ..., "state": ...}``, always sent first; response
  ``{"name": ..., "version": ...}``;
* request ``{"call": "process", "job_name": ..., "interval_start": ..., "batch_no": ...,
  "redelivery": ..., "id_columns": [...], "n_bytes": N}`` followed by the records as an N-byte
  Arrow IPC stream; response ``{"ack": ..., "handshake_required": ..., "report": ...,
  "findings": [...]}``, in which every field is optional, or ``{"error": ...}`` to fail the call.

Each request and response is one line of JSON. The program exits when stdin reaches EOF. It may
process the records itself or forward them to a remote service.

On exit, the program prints ``{"state": ...}`` with its full state, or null. A very large interval
is processed on several executors in turn, and the next instance receives that ``state`` in a second
``connect``. If the program prints no state, such an interval fails rather than continuing without it.
"""

from __future__ import annotations

import contextlib
import json
import subprocess
import sys
import threading
from collections.abc import Sequence
from typing import Any

import pyarrow as pa

from backspool.processors.protocol import (
    Batch,
    Identity,
    Processor,
    Response,
    StateError,
)

# Replaced in a command with the path of the Python interpreter on the host that runs it.
PYTHON_PLACEHOLDER = "{python}"


class ExternalProcessor(Processor):
    """Forwards calls to a subprocess running ``command``, and kills it if a call exceeds ``timeout`` seconds."""

    def __init__(self, command: Sequence[str], timeout: float = 300) -> None:
        self.command = list(command)
        self.timeout = timeout
        self._program: subprocess.Popen | None = None
        self._job_name: str | None = None

    def connect(self, job_name: str) -> Identity:
        self._job_name = job_name
        response = self._ask({"call": "connect", "job_name": job_name, "state": None})
        return Identity(response["name"], response["version"])

    def process(self, batch: Batch) -> Response:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.records.schema) as writer:
            writer.write_table(batch.records)
        payload = sink.getvalue()
        request = {
            "call": "process",
            "job_name": batch.job_name,
            "interval_start": batch.interval_start.isoformat(),
            "batch_no": batch.batch_no,
            "redelivery": batch.redelivery,
            "id_columns": batch.id_columns,
            "n_bytes": payload.size,
        }
        response = self._ask(request, payload)
        if "error" in response:
            raise ValueError(response["error"])
        return Response(**response)

    def close(self) -> None:
        self._end()

    def snapshot(self) -> Any:
        if not (final_output := self._end()):
            raise StateError("the program printed no state as it ended")
        return json.loads(final_output)["state"]

    def restore(self, state: Any) -> None:
        self._ask({"call": "connect", "job_name": self._job_name, "state": state})

    def _end(self) -> bytes:
        """Stop the subprocess and return its remaining stdout if it exited successfully."""
        proc, self._program, final_output = self._program, None, b""
        if proc is None:
            return final_output
        with contextlib.suppress(subprocess.TimeoutExpired):
            final_output, _ = proc.communicate(timeout=self.timeout)
        proc.kill()
        return final_output.strip() if proc.wait() == 0 else b""

    def _ask(self, request: dict, payload: bytes | pa.Buffer = b"") -> dict:
        if self._program is None:
            self._program = subprocess.Popen(
                [
                    sys.executable if arg == PYTHON_PLACEHOLDER else arg
                    for arg in self.command
                ],
                stdin=subprocess.PIPE,
                stdout=subprocess.PIPE,
            )
        proc, response_line = self._program, b""
        watchdog = threading.Timer(self.timeout, proc.kill)
        watchdog.start()
        try:
            with contextlib.suppress(BrokenPipeError):
                proc.stdin.writelines([json.dumps(request).encode(), b"\n", payload])
                proc.stdin.flush()
                response_line = proc.stdout.readline()
        finally:
            watchdog.cancel()
        if not response_line:
            self.close()
            raise ConnectionError(
                f"the program gave no answer (exit status {proc.returncode})"
            )
        return json.loads(response_line)
