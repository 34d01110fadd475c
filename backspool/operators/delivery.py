"""Deliver records to processors on the executors, preserving order within each interval.

Oversized intervals are split across :mod:`waves`, each of which reads only its splits' time ranges.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from backspool.functions.equality import estimate_row_bytes
from backspool.model import WORK_KEY, RecordKind
from backspool.operators.lanes import RunPartitioner
from backspool.operators.owed import pending_records
from backspool.operators.range_join import IntervalStats
from backspool.operators.rows import union_all
from backspool.operators.scans import with_positional_names
from backspool.operators.waves import (
    SINGLE_SPLIT_COLUMNS,
    SplitSize,
    WaveRunner,
    plan_splits,
    is_in_split,
    count_later_wave_splits,
    split_time_bounds,
)
from backspool.processors import Identity, Processor, StateError
from backspool.processors.courier import BatchDispatcher, DispatchOptions, Route
from backspool.processors.cutting import PROCESSOR_STATE_COLUMN
from backspool.sources.parquet import WriteResult
from backspool.sources.schemas import CURSOR
from backspool.sources.scratch import materialize, scratch_scope


def resolve_route(processor: Processor, job_name: str, batch_size: int) -> Route:
    """Build a route with the processor's identity, then close the processor so it can be serialized to tasks."""
    try:
        return Route(
            job_name, batch_size, Identity(*processor.connect(job_name)), processor
        )
    finally:
        processor.close()


def response_schema(
    kind: RecordKind,
    record_schema: StructType,
    findings: str | None = None,
    rejections: bool = False,
) -> StructType:
    """Build the delivery log schema, a superset of the platform's response table schema.

    ``running_count`` is the attempt's cumulative record count, and ``n_counted`` also includes the records it
    skipped. ``acked`` is the acked record's sort key if the ack is valid. ``new_name`` and ``new_version`` hold
    the handshake response. ``finished`` marks the call that completes its interval, and ``handover`` is the
    processor state passed to the next split. If ``findings`` gives a DDL schema, an array column of that type
    is added. With ``rejections``, ``rejected`` holds a record that failed in isolation, and its error.
    """

    def project_schema(names: Sequence[str]) -> StructType:
        return StructType(
            [StructField(name, record_schema[name].dataType) for name in names]
        )

    id_type = (
        project_schema(kind.ids)
        if len(kind.ids) > 1
        else record_schema[kind.ids[0]].dataType
    )
    field_types = {
        "job_id": LongType(),
        "processor_name": StringType(),
        "processor_version": StringType(),
        "interval_start": TimestampType(),
        "batch_no": LongType(),
        "first_id": id_type,
        "last_id": id_type,
        "n_records": IntegerType(),
        "ack_id": id_type,
        "handshake_required": BooleanType(),
        "sent_at": TimestampType(),
        "responded_at": TimestampType(),
        "running_count": LongType(),
        "acked": project_schema(kind.order),
        "new_name": StringType(),
        "new_version": StringType(),
        "error": StringType(),
        "report": StringType(),
        "n_counted": LongType(),
        "finished": BooleanType(),
        PROCESSOR_STATE_COLUMN: BinaryType(),
    }
    if rejections:
        field_types["rejected"] = (
            StructType()
            .add("error", StringType())
            .add("record", project_schema(record_schema.names))
        )
    if findings:
        field_types["findings"] = ArrayType(StructType.fromDDL(findings))
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def with_report_columns(responses: DataFrame, schema: str) -> DataFrame:
    """Parse the processors' JSON reports with ``schema`` and flatten the fields into columns."""
    parsed = responses.withColumn("report", F.from_json("report", schema))
    return parsed.select("*", "report.*").drop("report")


def deliver(
    records: DataFrame,
    kind: RecordKind,
    work_items: DataFrame,
    routes: Mapping[int, Route],
    log_dir: str,
    *,
    extent: IntervalStats | None = None,
    leg_size: SplitSize = SplitSize(),
    duties: DispatchOptions = DispatchOptions(),
    findings: str | None = None,
) -> Iterator[WriteResult]:
    """Send the pending records of each interval in ``work_items``, stopping at a handshake request or an error.

    ``work_items`` has ``job_id``, the interval bounds, ``last_event``, ``n_before`` and ``redelivery``. Yields
    each wave's responses, written under ``log_dir``; see :class:`WaveRunner`.
    """
    extent = extent or IntervalStats.measure(work_items)
    renamed, renamed_kind = with_positional_names(records, kind)
    schema = response_schema(kind, records.schema, findings, duties.isolate)
    dispatcher = BatchDispatcher(
        routes, records.columns, kind.ids, kind.order, to_arrow_schema(schema), duties
    )
    pending = pending_records(renamed, renamed_kind, work_items, extent).withColumn(
        "n_bytes", estimate_row_bytes(renamed)
    )
    sizes = pending.groupBy(*WORK_KEY).agg(leg_size.load())
    # When a task's log is the only record of its progress, intervals should not block each other.
    partitioner = RunPartitioner.plan(
        sizes, extent.n_intervals, leg_size.records, apart=duties.log_is_journal
    )
    runner = WaveRunner(
        partitioner, renamed.columns, renamed_kind.order, dispatcher, schema, log_dir
    )
    unsplit_inputs = work_items.selectExpr("*", *SINGLE_SPLIT_COLUMNS), pending
    if partitioner.largest <= leg_size.records:
        return runner.send(lambda wave_no: unsplit_inputs)

    oversized = partitioner.above(sizes, leg_size.records)
    batch_sizes = ", ".join(
        f"{job_id}L, {route.batch_size}L" for job_id, route in routes.items()
    )
    batch_size = F.expr(f"map({batch_sizes})[job_id]")
    split_plan = plan_splits(
        pending.join(oversized, WORK_KEY, "left_semi"),
        WORK_KEY,
        renamed_kind,
        batch_size,
        leg_size,
        partitioner,
    )
    # Temporarily replace the interval bounds with the split's own time range to match records to it.
    split_bounds = {
        "origin": F.col("interval_start"),
        **split_time_bounds(renamed_kind),
    }
    splits = materialize(
        split_plan.join(work_items, WORK_KEY).withColumns(split_bounds), "legs"
    ).read()
    wave_stats = IntervalStats.measure_each(splits, "leg")

    def build_wave_inputs(wave_no: int) -> tuple[DataFrame, ...]:
        wave_splits = splits.where(f"leg = {wave_no}")
        wave_records = pending_records(
            renamed, renamed_kind, wave_splits, wave_stats[wave_no]
        ).where(is_in_split(renamed_kind))
        inputs = tuple(
            df.withColumn("interval_start", F.col("origin"))
            for df in (wave_splits, wave_records)
        )
        if wave_no:
            return inputs
        return tuple(
            union_all([df, unsplit.join(oversized, WORK_KEY, "left_anti")])
            for df, unsplit in zip(inputs, unsplit_inputs)
        )

    return runner.send(build_wave_inputs, count_later_wave_splits(wave_stats))


def process_batches(
    records: DataFrame,
    kind: RecordKind,
    intervals: DataFrame,
    route: Route,
    log_dir: str,
    leg_size: SplitSize = SplitSize(),
) -> DataFrame:
    """Run a processor once over the given intervals, without a ledger, and return the delivery log.

    Raises:
        StateError: An interval stopped between splits because its processor state could not be transferred.
    """
    work_items = intervals.selectExpr(
        "*",
        "0L AS job_id",
        f"CAST(NULL AS {CURSOR}) AS last_event",
        "0L AS n_before",
        "false AS redelivery",
    )
    with scratch_scope(records.sparkSession):
        wave_results = list(
            deliver(records, kind, work_items, {0: route}, log_dir, leg_size=leg_size)
        )
    if state_error := next(
        filter(None, (result.metrics["state_error"] for result in wave_results)), None
    ):
        raise StateError(state_error)
    return records.sparkSession.read.schema(wave_results[-1].schema).parquet(log_dir)
