"""A template for a standalone processor program that acks whole batches and reports their total body size.

Usage: ``python sample_program.py NAME VERSION``. Requires only pyarrow.
"""

import json
import sys

import pyarrow as pa
import pyarrow.compute as pc


def answer(request: dict, records: pa.Table) -> dict:
    last_id = {name: records[name][-1].as_py() for name in request["id_columns"]}
    body_bytes = pc.sum(pc.binary_length(records["body"])).as_py() or 0
    return {
        "ack": last_id if len(last_id) > 1 else next(iter(last_id.values())),
        "report": {"body_bytes": body_bytes},
    }


def main(name: str, version: str) -> None:
    while line := sys.stdin.buffer.readline():
        request = json.loads(line)
        if request["call"] == "connect":
            response = {"name": name, "version": version}
        else:
            payload = sys.stdin.buffer.read(request["n_bytes"])
            response = answer(request, pa.ipc.open_stream(payload).read_all())
        print(json.dumps(response), flush=True)
    print(json.dumps({"state": None}))


if __name__ == "__main__":
    main(*sys.argv[1:])
