"""Helpers for building a Spark session and running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance and output readability, not results.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 encoding has no statistics, which prevents row group skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Every pass runs the same small plans, so cache the generated code to compile them only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Metrics observed during a write are delivered as listener events, which must not be dropped.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "backspool", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``conf``."""
    settings = {**RECOMMENDED_CONF, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


class SparkThreadPool(ThreadPoolExecutor):
    """A thread pool whose tasks inherit the submitting thread's job group and scratch scope."""

    def __init__(self, spark: SparkSession, n_threads: int) -> None:
        super().__init__(n_threads)
        self._spark = spark

    def submit(self, func: Callable[..., Result], /, *args: Any) -> Future[Result]:
        return super().submit(
            copy_context().run, inheritable_thread_target(self._spark)(func), *args
        )


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply ``func`` to a few items, one thread each, and wait for all of them even if one fails."""
    if len(items) < 2:
        return [func(item) for item in items]
    with SparkThreadPool(spark, len(items)) as pool:
        futures = [pool.submit(func, item) for item in items]
    return [future.result() for future in futures]
