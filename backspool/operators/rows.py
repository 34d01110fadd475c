"""DataFrame helpers shared by the operators."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Target number of rows per sort or aggregation task, used when the row count is known in advance.
TASK_ROWS = 500_000


def fits_one_task(n_rows: float) -> bool:
    return n_rows <= TASK_ROWS


def n_tasks_for(spark: SparkSession, n_rows: int) -> int:
    """Return the session's shuffle partition count, increased if partitions would exceed ``TASK_ROWS``."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(n_rows / TASK_ROWS),
    )


def repartition_by_key(rows: DataFrame, key: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition large inputs by ``key``, scaling the partition count with the estimated ``n_rows``."""
    return (
        rows
        if fits_one_task(n_rows)
        else rows.repartition(n_tasks_for(rows.sparkSession, n_rows), *key)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def first_per_key(rows: DataFrame, key: Sequence[str], by: str) -> DataFrame:
    """Return the row with the minimum value of the SQL expression ``by`` for each key."""
    return _pick_per_key(rows, key, "min_by", by)


def last_per_key(rows: DataFrame, key: Sequence[str], by: str) -> DataFrame:
    """Return the row with the maximum value of the SQL expression ``by`` for each key."""
    return _pick_per_key(rows, key, "max_by", by)


def _pick_per_key(
    rows: DataFrame, key: Sequence[str], agg_func: str, by: str
) -> DataFrame:
    # Unlike a ranking window, partial aggregation reduces a hot key's rows before the shuffle.
    columns = rows.columns
    value_cols = ", ".join(name for name in columns if name not in key)
    aggregated = rows.groupBy(*key).agg(
        F.expr(f"{agg_func}(struct({value_cols}), {by}) AS picked")
    )
    return aggregated.selectExpr(
        *(name if name in key else f"picked.{name}" for name in columns)
    )
