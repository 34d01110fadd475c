"""Running aggregates that avoid sorting a skewed group in a single task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backspool.sources.scratch import materialize

# Maximum group size to process in a single window partition.
MAX_WINDOW_ROWS = 100_000


def with_preceding_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: str,
    block: Column,
    *,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    sized_like: DataFrame | None = None,
    largest: float = math.inf,
) -> DataFrame:
    """Add running sums and maxima within each group, excluding the current row.

    ``sums`` and ``maxima`` map output column names to SQL expressions; with no preceding rows the results
    are 0 and null respectively. Group columns must not be null. ``order`` must be unique within a group,
    and the integer ``block`` must split it into contiguous ranges.

    Unless ``largest`` shows that every group is small, group sizes are computed first. Pass ``sized_like``
    to count that instead if ``rows`` is expensive to compute. If all groups are small, a single window is
    used. Otherwise a window runs within each block and is combined with the aggregates of the preceding
    blocks, which are computed recursively from the block totals.
    """
    sums, maxima = sums or {}, maxima or {}
    aggs = {name: f"sum({sql})" for name, sql in sums.items()} | {
        name: f"max({sql})" for name, sql in maxima.items()
    }

    def build_window_expr(name: str, partition_cols: Sequence[str]) -> str:
        window_expr = (
            f"{aggs[name]} OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {order} "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        return f"coalesce({window_expr}, 0)" if name in sums else window_expr

    group_sizes = (rows if sized_like is None else sized_like).groupBy(*group).count()
    if (
        largest <= MAX_WINDOW_ROWS
        or group_sizes.filter(f"count > {MAX_WINDOW_ROWS}").isEmpty()
    ):
        return rows.selectExpr(
            "*", *(f"{build_window_expr(name, group)} AS {name}" for name in aggs)
        )

    block_key = [*group, "_block"]
    with_blocks = rows.withColumn("_block", block)
    block_totals = with_blocks.groupBy(*group, F.col("_block").alias("_number")).agg(
        *(F.expr(f"{agg} AS _total_{name}") for name, agg in aggs.items())
    )
    preceding_totals = with_preceding_aggregates(
        materialize(block_totals, "blocks").read(),
        group,
        "_number",
        F.shiftright("_number", 16),
        sums={name: f"_total_{name}" for name in sums},
        maxima={name: f"_total_{name}" for name in maxima},
    ).selectExpr(
        *group, "_number AS _block", *(f"{name} AS _carried_{name}" for name in aggs)
    )
    return with_blocks.join(preceding_totals, block_key).selectExpr(
        *rows.columns,
        *(
            f"{build_window_expr(name, block_key)} + _carried_{name} AS {name}"
            for name in sums
        ),
        *(
            f"greatest({build_window_expr(name, block_key)}, _carried_{name}) AS {name}"
            for name in maxima
        ),
    )
