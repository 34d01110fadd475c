"""Scratch space in the cluster's shared checkpoint folder.

Intermediate tables are materialized there to truncate lineage and survive executor loss.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backspool.sources.files import OwnedFolder
from backspool.sources.parquet import WriteResult, write_measured

# Broadcast threshold in rows, for narrow tables (keys and bounds, no payload).
BROADCAST_ROWS = 200_000
# Broadcast threshold in bytes, for tables whose rows may be wide.
BROADCAST_BYTES = 16 << 20

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@functools.cache
def _local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="backspool-", ignore_cleanup_errors=True)


def scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = _local_root().name
    return f"{checkpoint_dir.rstrip('/')}/backspool-{sc.applicationId}"


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in scratch space."""
    return f"{_scope.get() or scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this block on exit.

    Tables created outside a scope are kept, because a lazy DataFrame may still read them.
    """
    with OwnedFolder(spark, _scope.get() or scratch_root(spark)) as folder:
        token = _scope.set(folder.path)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(
    rows: DataFrame, label: str, metrics: Mapping[str, str] | None = None
) -> WriteResult:
    """Write ``rows`` to a scratch table so they are computed only once."""
    return write_measured(rows, new_folder(rows.sparkSession, label), metrics)


def is_small(n_rows: float, n_bytes: int = 0) -> bool:
    return n_rows <= BROADCAST_ROWS and n_bytes <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is within the threshold; otherwise the join shuffles."""
    return F.broadcast(rows) if is_small(n_rows) else rows


def materialize_lookup_table(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the narrow side of a join and add a broadcast hint if it is small.

    If it is large, both sides of the join are plain shuffles, so AQE can split skewed
    partitions. An aggregate directly below the join would prevent that optimization.
    """
    write_result = materialize(rows, label)
    return broadcast_if_small(write_result.read(), write_result.n_rows)
