"""Balance a delivery's ordered runs (intervals or sessions) across shuffle partitions."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backspool.sources.scratch import materialize_lookup_table

# Only this many of the largest runs are assigned explicitly; the rest are hash-partitioned.
MAX_PLACED = 10_000
# Smaller partitions are not worth the task startup overhead.
MIN_PARTITION_RECORDS = 2_000


@dataclass(frozen=True)
class RunPartitioner:
    """Assigns each run, identified by the ``key`` columns, to a shuffle partition.

    A delivery takes as long as its largest task, and hash partitioning can put several large runs
    in the same one. ``placed`` lists the largest runs with their ``count`` and partition id (``lane``).
    ``load`` is the estimated record count across all partitions, and ``leg_records`` is the maximum
    number of records a run sends in one delivery round.
    """

    key: Sequence[str]
    n_lanes: int
    leg_records: int
    largest: int
    load: int
    placed: pa.Table

    @classmethod
    def plan(
        cls, sizes: DataFrame, n_runs: int, leg_records: int, *, apart: bool = False
    ) -> RunPartitioner:
        """Greedily assign runs, in descending ``count`` order, to the least-loaded partition.

        The partition count defaults to ``spark.sql.shuffle.partitions``. It is reduced for small loads and
        increased if a partition would exceed ``leg_records``. With ``apart``, every explicitly assigned
        run gets its own partition.
        """
        key = [name for name in sizes.columns if name != "count"]
        largest_runs = sizes.orderBy(F.desc("count")).limit(MAX_PLACED).toArrow()
        counts = largest_runs["count"].to_pylist()
        loads = [min(count, leg_records) for count in counts]
        n_hashed = n_runs - len(loads) if len(loads) == MAX_PLACED else 0
        max_total_load = sum(loads) + n_hashed * min(loads, default=0)
        n_default = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_target = max(
            min(n_default, max_total_load // MIN_PARTITION_RECORDS),
            math.ceil(max_total_load / leg_records),
        )
        n_partitions = max(
            1, min(n_target, len(loads) + n_hashed), len(loads) if apart else 0
        )
        assignments = _assign_partitions(
            largest_runs.select([*key, "count"]), loads, n_partitions
        )
        return cls(
            key,
            n_partitions,
            leg_records,
            max(counts, default=0),
            max_total_load,
            assignments,
        )

    @property
    def fullest(self) -> float:
        """Estimated record count of the largest partition, accurate to within a factor of two."""
        return max(min(self.largest, self.leg_records), self.load / self.n_lanes)

    @property
    def heavy_load(self) -> int:
        """Total record count of the explicitly assigned runs that need more than one round."""
        return sum(
            count
            for count in self.placed["count"].to_pylist()
            if count > self.leg_records
        )

    def after(self, n_legs: int, n_runs: int) -> RunPartitioner:
        """Return a rebalanced partitioner for the ``n_runs`` runs remaining after ``n_legs`` rounds."""
        remaining = pc.subtract(self.placed["count"], n_legs * self.leg_records)
        runs = (
            self.placed.select(self.key)
            .append_column("count", remaining)
            .filter(pc.field("count") > 0)
        )
        n_partitions = min(self.n_lanes, n_runs)
        loads = [min(count, self.leg_records) for count in runs["count"].to_pylist()]
        total_load = sum(loads) + max(n_runs - len(loads), 0) * min(
            loads, default=self.leg_records
        )
        return replace(
            self,
            n_lanes=n_partitions,
            load=total_load,
            placed=_assign_partitions(runs, loads, n_partitions),
        )

    def above(self, sizes: DataFrame, limit: int) -> DataFrame:
        """Return the keys of runs larger than ``limit``, reusing the collected counts if they cover all such runs."""
        all_collected = (
            self.placed.num_rows < MAX_PLACED
            or self.placed["count"][-1].as_py() <= limit
        )
        run_sizes = (
            sizes.sparkSession.createDataFrame(self.placed) if all_collected else sizes
        )
        large_runs = run_sizes.filter(F.col("count") > limit).select(*self.key)
        return (
            F.broadcast(large_runs)
            if all_collected
            else materialize_lookup_table(large_runs, "heavy")
        )

    def shuffle(self, rows: DataFrame) -> DataFrame:
        """Shuffle each row to the partition assigned to its run."""
        if self.n_lanes == 1:
            return rows.repartition(1)
        assignments = F.broadcast(
            rows.sparkSession.createDataFrame(self.placed.drop_columns("count"))
        )
        partition_id = F.coalesce("lane", F.pmod(F.hash(*self.key), self.n_lanes))
        return (
            rows.join(assignments, list(self.key), "left")
            .repartitionById(self.n_lanes, partition_id)
            .select(*rows.columns)
        )


def _assign_partitions(runs: pa.Table, loads: Sequence[int], n_lanes: int) -> pa.Table:
    load_heap = [(0, partition_id) for partition_id in range(n_lanes)]
    partition_ids = []
    for load in loads:
        current_load, partition_id = load_heap[0]
        heapq.heapreplace(load_heap, (current_load + load, partition_id))
        partition_ids.append(partition_id)
    return runs.append_column("lane", pa.array(partition_ids, pa.int32()))
