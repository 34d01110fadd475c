"""Traverse event trees, which span interval boundaries and so cannot be rebuilt from a single batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backspool.operators.chains import BinaryLiftingIndex, find_chain_ends
from backspool.sources.scratch import materialize


def _parent_events(events: DataFrame, *columns: str) -> DataFrame:
    """Return the stored events that have children. This keeps leaves, the majority, out of the iteration."""
    parent_ids = events.selectExpr("parent_event_id AS event_id").dropna().distinct()
    distinct_events = events.select("event_id", "parent_event_id", *columns).distinct()
    return materialize(
        distinct_events.join(parent_ids, "event_id", "left_semi"), "parents"
    ).read()


def trace_roots(events: DataFrame) -> DataFrame:
    """Return the topmost stored ancestor and the depth of each distinct event.

    ``status`` is ``ROOTED`` if that ancestor has no parent, ``ORPHANED`` if its parent is not stored,
    and ``CYCLIC``, with null ``top_event_id`` and ``depth``, if the parent chain contains a cycle.
    """
    chain_ends = find_chain_ends(_parent_events(events).toDF("node", "target"))
    # Roots never match. Use their own id as the join key to avoid null-key skew in the shuffle.
    is_parent = F.expr(
        "node = coalesce(parent_event_id, event_id) AND parent_event_id IS NOT NULL"
    )
    return (
        events.select("event_id", "parent_event_id")
        .distinct()
        .join(chain_ends, is_parent, "left")
        .selectExpr(
            "event_id",
            """CASE WHEN NOT ended THEN 'CYCLIC'
                    WHEN if(ended, target, parent_event_id) IS NULL THEN 'ROOTED'
                    ELSE 'ORPHANED' END AS status""",
            "if(NOT ended, NULL, coalesce(end, event_id)) AS top_event_id",
            "if(NOT ended, NULL, int(coalesce(steps + 1, 0))) AS depth",
        )
    )


def find_descendant_failures(events: DataFrame) -> DataFrame:
    """Return the events that have not failed themselves but have failed descendants.

    Each row has the number of failed descendants, their earliest start time and the distance to the nearest.
    """
    parents = _parent_events(events, "successful")
    failed = (
        events.filter("NOT successful")
        .select("event_id", "parent_event_id", "start_ts")
        .distinct()
    )
    index = BinaryLiftingIndex(
        parents.selectExpr("event_id AS node", "parent_event_id AS target").dropna()
    )
    ancestors = index.spread(
        failed.selectExpr("parent_event_id AS node", "start_ts AS stamp").dropna()
    )
    return ancestors.selectExpr(
        "node AS event_id",
        "n_sources AS n_failed",
        "stamp AS first_failure_ts",
        "int(distance + 1) AS distance",
    ).join(parents.filter("successful IS NOT FALSE"), "event_id", "left_semi")
