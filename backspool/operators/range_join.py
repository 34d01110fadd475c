"""Range join between records and stored intervals, which may be irregular and may overlap."""

from __future__ import annotations

import heapq
import itertools
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backspool.functions.time import HOUR, micros, within
from backspool.model import RecordKind
from backspool.sources.scratch import is_small

_INTERVAL_LENGTH = (
    "greatest(unix_micros(interval_end) - unix_micros(interval_start), 0)"
)
# An interval's length class sets its bin width to 2 ** class microseconds, which is at most the
# interval's length and more than a sixteenth of it.
_LENGTH_CLASS = f"int(log2({_INTERVAL_LENGTH})) div 4 * 4"
# Up to this many bins in total, all intervals can use the bin width of the shortest one.
_SMALL_BIN_COUNT = 50_000
# The scan filter excludes only the longest gaps; records in other gaps are dropped by the join.
_MAX_GAPS = 8
# Salt values per bin in a shuffle join. Adaptive query execution splits bins further if needed.
_N_SALTS = 16


@dataclass(frozen=True)
class IntervalStats:
    """Summary statistics for a set of intervals: count, plus bounds and lengths in microseconds.

    ``hours`` holds the distinct (start hour, end hour) pairs, so its size is bounded by the time range
    covered rather than by the number of intervals. ``n_bins`` is the number of whole bins that the
    intervals cover when each is binned by its own length class.
    """

    n_intervals: int = 0
    first_start: int = 0
    last_end: int = 0
    total_length: int = 0
    n_bins: int = 0
    length_classes: Sequence[int] = ()
    hours: Sequence[Sequence[int]] = ()

    METRICS: ClassVar[dict[str, str]] = {
        "n_intervals": "count(*)",
        "first_start": "unix_micros(min(interval_start))",
        "last_end": "unix_micros(max(interval_end))",
        "total_length": f"sum(double({_INTERVAL_LENGTH}))",
        "n_bins": f"sum(shiftright({_INTERVAL_LENGTH}, int({_LENGTH_CLASS})))",
        "length_classes": f"collect_set({_LENGTH_CLASS})",
        "hours": "collect_set(array(unix_seconds(interval_start) div 3600, unix_seconds(interval_end) div 3600))",
    }

    @classmethod
    def from_metrics(cls, metrics: Mapping) -> IntervalStats:
        """Build from :attr:`METRICS` observed while the intervals were written."""
        *scalars, classes, hours = (metrics[name] for name in cls.METRICS)
        return cls(*(int(value or 0) for value in scalars), sorted(classes), hours)

    @classmethod
    def measure(cls, intervals: DataFrame) -> IntervalStats:
        aggregates = (f"{sql} AS {name}" for name, sql in cls.METRICS.items())
        return cls.from_metrics(intervals.selectExpr(*aggregates).first())

    @classmethod
    def measure_each(
        cls, intervals: DataFrame, group_col: str
    ) -> Mapping[Any, IntervalStats]:
        """Compute statistics per value of the low-cardinality ``group_col``. Missing keys get empty statistics."""
        metrics = intervals.groupBy(group_col).agg(
            *(F.expr(f"{sql} AS {name}") for name, sql in cls.METRICS.items())
        )
        return defaultdict(
            cls, {row[group_col]: cls.from_metrics(row) for row in metrics.collect()}
        )

    def binning(self) -> tuple[Sequence[int], int]:
        """Return the length classes to bin by and an upper bound on the number of (interval, bin) pairs."""
        min_class = min(self.length_classes, default=0)
        partial_bins = 2 * self.n_intervals
        if self.total_length >> min_class <= max(_SMALL_BIN_COUNT, 2 * self.n_bins):
            return [min_class], (self.total_length >> min_class) + partial_bins
        return self.length_classes, self.n_bins + partial_bins

    def may_hold(self, time_col: str) -> Column:
        """Build a scan filter for the overall time range, excluding the longest gaps between intervals."""
        ranges = sorted((first, max(first, last)) for first, last in self.hours)
        max_ends = itertools.accumulate((last for _, last in ranges), max)
        gaps = [
            (max_end + 1, first)
            for max_end, (first, _) in zip(max_ends, ranges[1:])
            if first > max_end + 1 > 0
        ]
        condition = within(time_col, self.first_start, self.last_end)
        for start, end in heapq.nlargest(
            _MAX_GAPS, gaps, key=lambda gap: gap[1] - gap[0]
        ):
            condition &= ~within(time_col, start * micros(HOUR), end * micros(HOUR))
        return condition


def join_intervals(
    records: DataFrame,
    kind: RecordKind,
    intervals: DataFrame,
    stats: IntervalStats | None = None,
) -> DataFrame:
    """Join records to intervals on ``interval_start <= time < interval_end``.

    Intervals are exploded into time bins, which makes this an equi-join instead of a nested loop join,
    and their bounds are used to filter the scan of ``records``, which may be a stream. The bins are
    broadcast if ``stats`` shows there are few enough. Otherwise the join is salted to handle skew,
    because one bin may hold a large share of the records.

    An interval's bins are never wider than the interval, so a record has few false-positive matches
    even when other intervals are very long. If lengths vary widely, each record probes one bin per
    length class.
    """
    stats = stats or IntervalStats.measure(intervals)
    classes, max_bins = stats.binning()
    class_expr = f"int({_LENGTH_CLASS})" if len(classes) > 1 else classes[0]

    def to_bin(micros_expr: str, length_class: int | str) -> str:
        # A bin's id is its midpoint in half microseconds, which is unique across length classes.
        return f"shiftleft(shiftright({micros_expr}, {length_class}) * 2 + 1, {length_class})"

    first = to_bin("unix_micros(interval_start)", class_expr)
    last = to_bin("unix_micros(interval_end) - 1", class_expr)
    interval_bins = intervals.filter("interval_start < interval_end").selectExpr(
        "*", f"explode(sequence({first}, {last}, shiftleft(2L, {class_expr}))) AS _bin"
    )
    record_bin_exprs = [
        to_bin(f"unix_micros({kind.time})", length_class) for length_class in classes
    ]
    binned = records.filter(stats.may_hold(kind.time)).withColumn(
        "_bin",
        F.expr(
            f"explode(array({', '.join(record_bin_exprs)}))"
            if len(classes) > 1
            else record_bin_exprs[0]
        ),
    )
    if is_small(max_bins):
        joined = binned.join(F.broadcast(interval_bins), "_bin")
    else:
        # Include the partition id in the salt so that duplicates of a record are spread out too.
        salted_records = binned.withColumn(
            "_salt", F.pmod(F.hash(*kind.order, F.spark_partition_id()), _N_SALTS)
        )
        salted_bins = interval_bins.selectExpr(
            "*", f"explode(sequence(0, {_N_SALTS - 1})) AS _salt"
        )
        joined = salted_records.join(salted_bins.hint("merge"), ["_bin", "_salt"])
    in_interval = f"interval_start <= {kind.time} AND {kind.time} < interval_end"
    return joined.filter(in_interval).drop("_bin", "_salt")
