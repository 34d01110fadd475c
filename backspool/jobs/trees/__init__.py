"""Analyses of complete event trees, which a processor limited to one interval at a time cannot perform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backspool.model import EVENTS
from backspool.operators.trees import find_descendant_failures, trace_roots
from backspool.sources.store import Store


def event_tree_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every event to its root, so that events can be grouped by test run."""
    return trace_roots(Store(spark, data_dir).records(EVENTS))


def propagate_event_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that are not marked as failed but have a failed descendant."""
    return find_descendant_failures(Store(spark, data_dir).records(EVENTS))
