"""Distributed ranking that avoids sorting a whole group in a single task.

Rows are range-partitioned on their full sort key, so skewed data (a burst, a busy session or even
a single hot timestamp) is spread over as many partitions as needed. A row's position is its index
within its partition plus the sizes of all preceding partitions.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backspool.operators.rows import fits_one_task, n_tasks_for, union_all
from backspool.sources.parquet import write_table
from backspool.sources.scratch import materialize_lookup_table, materialize, new_folder


def _with_partition_positions(
    rows: DataFrame, order: Sequence[str], n_rows: int = 0
) -> DataFrame:
    """Add ``_slice`` (the partition id) and ``_place`` (the zero-based row index within the partition).

    Range boundaries are resampled on every evaluation, so the result must be materialized before it is
    reused. They are fixed within one evaluation, so a retried task produces the same indexes.
    """
    # The lower 33 bits of this id hold the row index within the partition.
    row_index = f"monotonically_increasing_id() & {2**33 - 1}"
    partition_args = (
        [] if fits_one_task(n_rows) else [n_tasks_for(rows.sparkSession, n_rows)]
    )
    sorted_rows = rows.repartitionByRange(*partition_args, *order).sortWithinPartitions(
        *order
    )
    return sorted_rows.selectExpr(
        "*", "spark_partition_id() AS _slice", f"{row_index} AS _place"
    )


def number_rows(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], n_rows: int = 0
) -> DataFrame:
    """Add ``row_no``, the one-based row number within each group.

    ``order`` must uniquely identify a row and keep each group's rows contiguous. Sorting by the group
    columns first always keeps them contiguous, as does sorting by time first if groups are time ranges.
    Given an estimate of ``n_rows``, the partition count is increased as needed to keep partitions small.
    """
    indexed = write_table(
        _with_partition_positions(rows, order, n_rows),
        new_folder(rows.sparkSession, "sorted"),
    )
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_preceding = F.coalesce(F.sum("n_rows").over(preceding_window), F.lit(0))
    offsets = (
        indexed.groupBy(*group, "_slice")
        .agg(F.count("*").alias("n_rows"), F.min("_place").alias("first_place"))
        .select(
            *group, "_slice", (n_preceding + 1 - F.col("first_place")).alias("_shift")
        )
    )
    return indexed.join(
        materialize_lookup_table(offsets, "shifts"), [*group, "_slice"]
    ).selectExpr(*rows.columns, "_place + _shift AS row_no")


def count_before(points: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add ``n_before`` to each of the distinct ``bounds``: the number of points that sort strictly before it.

    The columns of ``bounds`` form the sort key. ``points`` must have the same columns plus ``spread``,
    any non-null hash, used as a salt so that tied points can fall into different partitions.
    """
    key = bounds.columns
    # Aggregate each partition's points into one row, so that only the bounds are written individually.
    aggregated = materialize(
        _with_partition_positions(union_all([points, bounds]), [*key, "spread"])
        .groupBy(
            "_slice",
            *(F.expr(f"if(spread IS NULL, {name}, NULL) AS {name}") for name in key),
        )
        .agg(F.expr("min(_place) AS _place"), F.expr("count(spread) AS n_points")),
        "bounds",
        {
            "slice_sizes": "collect_list(if(n_points > 0, array(_slice, n_points), NULL))"
        },
    )
    # Only one count per shuffle partition is collected, regardless of data size.
    sizes = dict(aggregated.metrics["slice_sizes"])
    n_partitions = max(sizes, default=-1) + 1
    offsets = itertools.accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(n_partitions)), initial=0
    )
    base_offset = f"array({', '.join(f'{offset}L' for offset in offsets)})[least(_slice, {n_partitions})]"
    local_offset = (
        "_place - (row_number() OVER (PARTITION BY _slice ORDER BY _place) - 1)"
    )
    return (
        aggregated.read()
        .filter("n_points = 0")
        .selectExpr(*key, f"{base_offset} + {local_offset} AS n_before")
    )


def count_between(
    points: DataFrame,
    ranges: DataFrame,
    lower: Mapping[str, Column],
    upper: Mapping[str, Column],
    name: str,
) -> DataFrame:
    """Add column ``name`` to each range: the number of ``points`` with ``lower <= sort key < upper``.

    ``lower`` and ``upper`` map the sort key columns to non-null expressions over ``ranges``. Ranges may
    overlap: each count is the difference of two :func:`count_before` results, so points are never
    joined to ranges. A reversed range has a count of zero.
    """
    lower_cols, upper_cols = (
        [f"_{side}_{column}" for column in lower] for side in ("low", "high")
    )
    with_bounds = ranges.withColumns(
        dict(zip([*lower_cols, *upper_cols], [*lower.values(), *upper.values()]))
    )
    bounds = (
        with_bounds.selectExpr(f"stack(2, {', '.join([*lower_cols, *upper_cols])})")
        .toDF(*lower)
        .distinct()
    )
    counts = materialize_lookup_table(count_before(points, bounds), "counts")
    return (
        with_bounds.join(counts.toDF(*lower_cols, "_below"), lower_cols)
        .join(counts.toDF(*upper_cols, "_through"), upper_cols)
        .selectExpr(*ranges.columns, f"greatest(_through - _below, 0) AS {name}")
    )
