"""Conversion of delivery log and journal entries to Arrow."""

import timeit
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from backspool import EVENTS, FunctionProcessor, Response
from backspool.operators.delivery import resolve_route, response_schema
from backspool.processors.courier import BatchDispatcher, DispatchOptions
from tests.builders import EVENING


def make_delivery_fn(batch_findings: list):
    """Build a function that dispatches one batch per item and returns the delivery log and journal.

    Each batch emits the corresponding item of ``batch_findings``.
    """
    schema = StructType().add("event_id", "string").add("start_ts", "timestamp")
    log_schema = to_arrow_schema(
        response_schema(EVENTS, schema, "number BIGINT, note STRING")
    )
    processor = FunctionProcessor(
        "audit", "1.0", lambda batch: Response(findings=batch_findings[batch.batch_no])
    )
    journal_entries = {}
    options = DispatchOptions(journal=SimpleNamespace(put=journal_entries.__setitem__))
    dispatcher = BatchDispatcher(
        {0: resolve_route(processor, "job", 1)},
        schema.names,
        EVENTS.ids,
        EVENTS.order,
        log_schema,
        options,
    )
    header = {
        "job_id": 0,
        "redelivery": False,
        "leg": 0,
        "n_before": 0,
        "n_earlier": 0,
        "more_legs": False,
    }
    rows = [
        {
            "interval_start": EVENING,
            "opener": header,
            "handover": None,
            "event_id": None,
            "start_ts": None,
        }
    ]
    rows += [
        {"interval_start": EVENING, "event_id": str(n), "start_ts": EVENING}
        for n in range(len(batch_findings))
    ]
    chunks = pa.Table.from_pylist(rows).to_batches()
    return lambda: (
        pa.Table.from_batches(dispatcher(chunks)),
        pa.concat_tables(journal_entries.values()),
    )


@pytest.mark.usefixtures("spark")
def test_findings_in_any_format_are_logged_with_their_call():
    sliced_table = pa.table(
        {"note": ["x", "b", None], "number": pa.array([0, 2, 3], pa.int32())}
    )[1:]
    log, journal = make_delivery_fn(
        [(), [(1, "a")], (), sliced_table, [{"number": 4}]]
    )()
    expected = [[(1, "a")], [(2, "b"), (3, None)], [(4, None)]]
    first, second, third = (
        [{"number": number, "note": note} for number, note in rows] for rows in expected
    )
    assert log["findings"].to_pylist() == [None, first, None, second, third]
    assert journal["findings"].to_pylist() == [first, second, third]


@pytest.mark.usefixtures("spark")
def test_logging_and_journalling_findings_is_faster_than_one_elementwise_copy():
    findings = pa.table({"number": range(200_000), "note": ["late"] * 200_000})
    list_array = pa.ListArray.from_arrays(
        [0, findings.num_rows], findings.to_struct_array().combine_chunks()
    )
    copy_seconds = min(
        timeit.repeat(
            lambda: pa.array([list_array[0]], list_array.type), number=1, repeat=5
        )
    )
    assert (
        min(timeit.repeat(make_delivery_fn([findings]), number=1, repeat=5))
        < copy_seconds
    )
