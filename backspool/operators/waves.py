"""Deliver arbitrarily long ordered runs of records using tasks of bounded size.

The calls of a run (an interval or a session) must be sequential, but need not come from a single task.
The keys of a large run are numbered across the cluster to divide it into **splits** of whole batches,
which are delivered in successive **waves**. Processor state is passed from each split to the next. This
bounds the work per task, and losing an executor repeats at most one split. Small runs all go in the first wave.

While a wave is being delivered, the following waves are prefetched: read, shuffled, sorted and cached on
executor disk. Only the state has to be transferred between splits. If a task would have too many records
to sort, they are packed into blocks (see :mod:`parcels`).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backspool.functions.time import add_micros
from backspool.model import RecordKind
from backspool.operators.lanes import RunPartitioner
from backspool.operators.parcels import (
    BLOCK_COLUMN,
    BLOCK_NO_COLUMN,
    pack_blocks,
    unpack_blocks,
)
from backspool.operators.range_join import IntervalStats
from backspool.operators.ranking import number_rows
from backspool.operators.rows import fits_one_task, repartition_by_key, union_all
from backspool.operators.running import with_preceding_aggregates
from backspool.processors.courier import BatchDispatcher
from backspool.processors.cutting import (
    PROCESSOR_STATE_COLUMN,
    CONTROL_COLUMNS,
    SPLIT_HEADER_COLUMN,
    SplitHeader,
)
from backspool.session import SparkThreadPool
from backspool.sources.parquet import WriteResult, write_measured
from backspool.sources.scratch import is_small, materialize_lookup_table, materialize

# Number of waves to prefetch ahead of the one being delivered.
WAVE_LOOKAHEAD = 2

# Matches calls that pass processor state on to a later split.
CONTINUES = f"{PROCESSOR_STATE_COLUMN} IS NOT NULL AND NOT finished"
# Split metadata for a run that consists of a single split.
SINGLE_SPLIT_COLUMNS = ("0L AS leg", "0L AS n_earlier", "false AS more_legs")

_WAVE_METRICS = {
    "n_continuing": f"count_if({CONTINUES})",
    "state_bytes": f"coalesce(sum(if({CONTINUES}, length({PROCESSOR_STATE_COLUMN}), 0)), 0)",
    "state_error": "min(if(startswith(error, 'StateError: '), error, NULL))",
}
# Commit each task's output as soon as the task finishes, so it survives a job failure.
_TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


class SplitSize(NamedTuple):
    """Maximum amount of one run that a single task delivers, to within one batch."""

    records: int = 4_000_000
    bytes: int = 1 << 30

    def load(self) -> Column:
        """Return an aggregate: the greater of the row count and total ``n_bytes`` scaled by ``records / bytes``."""
        return F.greatest(
            F.count("*"), F.ceil(F.sum("n_bytes") / self.bytes * self.records)
        ).alias("count")


def plan_splits(
    pending: DataFrame,
    key: Sequence[str],
    kind: RecordKind,
    batch_size: Column,
    leg_size: SplitSize,
    partitioner: RunPartitioner,
) -> DataFrame:
    """Return one row per ``key`` and split (``leg``), covering whole batches from ``first_key`` to ``last_key``.

    No batch spans two intervals. Only the sort keys and ``n_bytes`` of the ``pending`` records are shuffled,
    with the partition count sized for the large runs in ``partitioner``.
    """
    group_cols = list(dict.fromkeys([*key, "interval_start"]))
    order_key = F.struct(*kind.order)
    sort_cols = [*group_cols, *kind.order]
    # Partition by a hash: Spark drops constants (e.g. a single job's id) from grouping keys and would shuffle again.
    partitioned = repartition_by_key(
        pending.withColumn("key_hash", F.hash(*sort_cols)),
        ["key_hash"],
        partitioner.heavy_load,
    )
    keys = (
        partitioned.groupBy("key_hash", *sort_cols)
        .agg(F.max("n_bytes").alias("n_bytes"))
        .drop("key_hash")
    )
    batches = _summarize_batches(
        number_rows(keys, group_cols, sort_cols, partitioner.heavy_load),
        group_cols,
        order_key,
        batch_size,
    )
    # A batch uses one slot in a split, or more if its byte size requires it, capped at the whole split.
    slots_per_split = F.greatest(F.floor(leg_size.records / batch_size), F.lit(1))
    slots_used = F.least(
        F.greatest(
            F.ceil(F.col("n_bytes") / leg_size.bytes * slots_per_split), F.lit(1)
        ),
        slots_per_split,
    )
    time_bucket = F.shiftright(F.unix_micros(F.col("first_key")[kind.time]), 26)
    batch_offsets = with_preceding_aggregates(
        batches.withColumn("taken", slots_used),
        key,
        "first_key",
        time_bucket,
        sums={"before": "taken"},
        largest=partitioner.largest,
    )
    splits = batch_offsets.groupBy(
        *key, F.call_function("div", F.col("before"), slots_per_split).alias("leg")
    ).agg(
        F.min("first_key").alias("first_key"),
        F.max("last_key").alias("last_key"),
        F.min_by(F.col("batch_no") * batch_size, "first_key").alias("n_earlier"),
    )
    return splits.withColumn(
        "more_legs", F.col("leg") < F.max("leg").over(Window.partitionBy(*key))
    )


def _summarize_batches(
    numbered: DataFrame,
    group_cols: Sequence[str],
    order_key: Column,
    batch_size: Column,
) -> DataFrame:
    """Return ``first_key``, ``last_key`` and ``n_bytes`` per ``group_cols`` and ``batch_no``.

    Taking the minimum of a struct makes a task sort all its input, and an input partition of narrow keys has millions
    of rows. So only the boundary keys of each batch are aggregated. Bytes are summed separately, which needs no sort.
    """
    batch_key = [*group_cols, "batch_no"]
    row_no = F.col("row_no")
    rows = numbered.withColumn(
        "batch_no", F.call_function("div", row_no - 1, batch_size)
    )
    last_rows = rows.groupBy(*group_cols).agg(
        F.max(row_no).alias("row_no"), F.lit(True).alias("is_last")
    )
    boundary_keys = (
        rows.join(
            materialize_lookup_table(last_rows, "last-rows"),
            [*group_cols, "row_no"],
            "left",
        )
        .filter((row_no % batch_size).isin(0, 1) | F.col("is_last"))
        .select(*batch_key, order_key.alias("end_key"))
    )
    sizes = rows.groupBy(*batch_key).agg(F.sum("n_bytes").alias("n_bytes"))
    batches = (
        union_all([boundary_keys, sizes])
        .groupBy(*batch_key)
        .agg(
            F.min("end_key").alias("first_key"),
            F.max("end_key").alias("last_key"),
            F.sum("n_bytes").alias("n_bytes"),
        )
    )
    return materialize(batches, "batches").read()


def split_time_bounds(kind: RecordKind) -> dict[str, Column]:
    """Return the time bounds of a split's records, so that a wave scans only that range."""
    first, last = (F.col(name)[kind.time] for name in ("first_key", "last_key"))
    return {"interval_start": first, "interval_end": add_micros(last, 1)}


def is_in_split(kind: RecordKind) -> Column:
    return F.struct(*kind.order).between(F.col("first_key"), F.col("last_key"))


@dataclass(frozen=True)
class WaveRunner:
    """Delivers runs identified by ``lanes.key``, sending the records' ``columns`` sorted by ``order``.

    Each wave's responses are written under ``log_folder`` before they are yielded, so reading them never calls
    a processor. Their ``n_continuing`` metric counts the runs that continue in the next wave.
    """

    lanes: RunPartitioner
    columns: Sequence[str]
    order: Sequence[str]
    courier: BatchDispatcher
    log_schema: StructType
    log_folder: str

    def send(
        self,
        load_wave: Callable[[int], tuple[DataFrame, ...]],
        later_split_counts: Sequence[int] = (),
    ) -> Iterator[WriteResult]:
        """Deliver each wave. ``load_wave(number)`` returns its splits, with :class:`SplitHeader` fields, and their records.

        ``later_split_counts`` is the number of splits in each wave after the first.
        """
        first_wave = self._lined_up(*load_wave(0), self.lanes)
        n_waves = 1 + len(later_split_counts)
        cached = {}

        def prefetch(number: int) -> None:
            cached[number] = self._lined_up(
                *load_wave(number),
                self.lanes.after(number, later_split_counts[number - 1]),
            )
            cached[number].persist(StorageLevel.DISK_ONLY).count()

        try:
            with SparkThreadPool(first_wave.sparkSession, WAVE_LOOKAHEAD) as pool:
                futures = deque(
                    pool.submit(prefetch, number)
                    for number in range(1, min(1 + WAVE_LOOKAHEAD, n_waves))
                )
                result = self._write(0, first_wave)
                for number in range(1, n_waves):
                    if not result.metrics["n_continuing"]:
                        break
                    yield result
                    futures.popleft().result()
                    if number + WAVE_LOOKAHEAD < n_waves:
                        futures.append(pool.submit(prefetch, number + WAVE_LOOKAHEAD))
                    result = self._write(
                        number, self._with_states(cached[number], result)
                    )
                    cached.pop(number).unpersist()
        finally:
            for unused in cached.values():
                unused.unpersist()
        yield result

    def _lined_up(
        self, splits: DataFrame, records: DataFrame, partitioner: RunPartitioner
    ) -> DataFrame:
        """Partition and sort the rows so that each split's header is followed by its records."""
        group_cols = list(dict.fromkeys([*partitioner.key, "interval_start"]))
        header = F.struct(
            *(
                name
                for name in SplitHeader._fields
                if name in splits.columns and name not in CONTROL_COLUMNS
            )
        )
        state = (
            F.col(PROCESSOR_STATE_COLUMN)
            if PROCESSOR_STATE_COLUMN in splits.columns
            else F.lit(None).cast("binary")
        )
        headers = splits.select(
            *partitioner.key,
            header.alias(SPLIT_HEADER_COLUMN),
            state.alias(PROCESSOR_STATE_COLUMN),
        )
        records = records.select(*group_cols, *self.columns)
        if self._in_parcels:
            records = pack_blocks(
                records, partitioner.key, self.order, partitioner.load
            )
        return self._sorted(partitioner.shuffle(union_all([headers, records])))

    @property
    def _in_parcels(self) -> bool:
        return not fits_one_task(self.lanes.fullest)

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(
            *self.lanes.key, *([BLOCK_NO_COLUMN] if self._in_parcels else self.order)
        )

    def _with_states(self, prefetched: DataFrame, previous: WriteResult) -> DataFrame:
        """Join the previous wave's states to the headers. Reshuffle records only if the states are too large to broadcast."""
        key = list(self.lanes.key)
        states = previous.read().filter(CONTINUES).select(*key, PROCESSOR_STATE_COLUMN)
        rows = prefetched.drop(PROCESSOR_STATE_COLUMN)
        is_header = F.col(SPLIT_HEADER_COLUMN).isNotNull()
        if is_small(previous.metrics["n_continuing"], previous.metrics["state_bytes"]):
            broadcast_states = F.broadcast(states.withColumn("opens", F.lit(True)))
            return self._sorted(
                rows.withColumn("opens", is_header).join(
                    broadcast_states, [*key, "opens"], "left"
                )
            )
        headers = rows.filter(is_header).join(states, key, "left")
        return self._sorted(
            self.lanes.shuffle(union_all([headers, rows.filter(~is_header)]))
        )

    def _write(self, number: int, rows: DataFrame) -> WriteResult:
        dispatcher = self.courier
        columns = [*CONTROL_COLUMNS, *self.columns]
        if self._in_parcels:
            log = rows.select(*columns, BLOCK_COLUMN).mapInArrow(
                lambda chunks: dispatcher(unpack_blocks(chunks)), self.log_schema
            )
        else:
            log = rows.select(*columns).mapInArrow(dispatcher, self.log_schema)
        options = _TASK_COMMIT_OPTIONS if self.courier.duties.log_is_journal else {}
        return write_measured(
            log, f"{self.log_folder}/wave={number}", _WAVE_METRICS, **options
        )


def count_later_wave_splits(stats_by_wave: Mapping[int, IntervalStats]) -> list[int]:
    """Return the number of splits in each wave after the first, from the waves' interval statistics."""
    return [
        stats_by_wave[number].n_intervals for number in range(1, len(stats_by_wave))
    ]
