"""Scratch space for operators that make multiple passes over a corpus."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from backspool.sources.parquet import write_table
from backspool.sources.scratch import new_folder, scratch_scope

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope that deletes its scratch tables on exit, yielding a function to write tables that outlive it.

    Each pass is materialized in the shared checkpoint directory, so losing an executor recomputes at most part
    of one pass. Spark is configured to clean up each pass's shuffle files as soon as its output is written.
    """
    output_dir = new_folder(spark, label)
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with scratch_scope(spark):
            yield lambda df: write_table(df, f"{output_dir}/{uuid.uuid4().hex}")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_cleanup)
