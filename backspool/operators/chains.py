"""Traverse chains of any depth using O(log depth) joins.

Each node has at most one outgoing edge, such as an event's parent. Chains may merge or end in cycles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backspool.operators.rows import union_all
from backspool.sources.scratch import (
    broadcast_if_small,
    is_small,
    materialize_lookup_table,
    materialize,
)


def find_chain_ends(nodes: DataFrame) -> DataFrame:
    """Find the terminal node, if any, of the chain starting at each row of ``nodes(node, target)``.

    Returns ``node``, its terminal node ``end``, the ``steps`` to it, the terminal node's ``target``
    (null or absent from ``nodes``), and ``ended``, which is false if the chain enters a cycle.

    Pointer jumping doubles the distance covered in each iteration. If an unresolved chain has an end,
    its closest unresolved node always resolves, so the loop stops once an iteration resolves nothing.
    """
    initial = nodes.selectExpr(
        "node", "node AS end", "0L AS steps", "target", "target IS NULL AS ended"
    )
    resolved = [initial.filter("ended")]
    unresolved = initial.filter("NOT ended")
    n_unresolved = math.inf
    while True:
        target_states = union_all([*resolved, unresolved]).selectExpr(
            "node AS target", "struct(end, steps, target, ended) AS onward"
        )
        if is_small(n_unresolved):
            target_states = target_states.join(
                F.broadcast(unresolved), "target", "left_semi"
            )
        updated = materialize(
            unresolved.join(target_states, "target", "left").selectExpr(
                "node",
                "coalesce(onward.end, end) AS end",
                "steps + coalesce(onward.steps + 1, 0) AS steps",
                "if(onward IS NULL, target, onward.target) AS target",
                "onward.ended IS NOT FALSE AS ended",
            ),
            "ends",
            {"n_unsettled": "count_if(NOT ended)"},
        )
        n_unresolved = updated.metrics["n_unsettled"]
        if n_unresolved in (0, updated.n_rows):
            return union_all([*resolved, updated.read()])
        resolved.append(updated.read().filter("ended"))
        unresolved = updated.read().filter("NOT ended")


def _double_jumps(jumps: DataFrame) -> DataFrame:
    next_jumps = jumps.selectExpr("node AS target", "target AS further")
    return jumps.join(next_jumps, "target").selectExpr("node", "further AS target")


class BinaryLiftingIndex:
    """Jump tables for 1, 2, 4, ... hops, built from ``edges(node, target)``.

    Each table holds only nodes whose chain is at least that long, so the tables shrink quickly. All
    are materialized, which truncates lineage and lets adaptive execution split skewed target keys.
    """

    def __init__(self, edges: DataFrame) -> None:
        self._rungs = [materialize(edges.select("node", "target"), "jumps")]
        while not self._reaches_everywhere():
            self._rungs.append(
                materialize(_double_jumps(self._rungs[-1].read()), "jumps")
            )

    def spread(self, sources: DataFrame) -> DataFrame:
        """Return every node reachable from ``sources(node, stamp)`` in zero or more hops.

        Each row has the ``n_sources`` that reach the node and their minimum ``stamp`` and ``distance``.
        Only aggregates are propagated, so (source, node) pairs are never enumerated.
        """
        reachable = self._flow(sources)
        # Only chains that end in a cycle can take the longest jump twice, and they land on that cycle.
        cycle_jumps = _double_jumps(self._rungs[-1].read())
        if cycle_jumps.isEmpty():
            return reachable
        # Propagation goes around cycles repeatedly and overcounts sources, so recount them there. A
        # cycle's id is its minimum node, and every source that enters it reaches all of its nodes.
        cycle_nodes = cycle_jumps.selectExpr(
            "target AS node", "target AS stamp"
        ).distinct()
        cycles = materialize_lookup_table(
            self._flow(cycle_nodes).selectExpr("node", "stamp AS cycle"), "cycles"
        )
        cycle_sources = (
            sources.join(cycle_jumps, "node")
            .selectExpr("target AS node")
            .join(cycles, "node")
        )
        cycle_counts = cycles.join(cycle_sources.groupBy("cycle").count(), "cycle")
        return reachable.join(cycle_counts, "node", "left").selectExpr(
            "node", "coalesce(count, n_sources) AS n_sources", "stamp", "distance"
        )

    def _flow(self, sources: DataFrame) -> DataFrame:
        # Each distance is a unique sum of powers of two, so exactly one combination of jumps yields it.
        totals = sources.selectExpr(
            "node", "1L AS n_sources", "stamp", "0L AS distance"
        )
        for jump_length, jumps in self._longest_first():
            totals = (
                totals.join(jumps, "node", "left")
                .selectExpr(
                    f"stack(2, node, distance, target, distance + {jump_length}) AS (node, distance)",
                    "n_sources",
                    "stamp",
                )
                .filter("node IS NOT NULL")
                .groupBy("node")
                .agg(
                    F.expr("try_sum(n_sources) AS n_sources"),
                    F.expr("min(stamp) AS stamp"),
                    F.expr("min(distance) AS distance"),
                )
            )
        return totals

    def _longest_first(self) -> Iterator[tuple[int, DataFrame]]:
        for level, jump_table in reversed(list(enumerate(self._rungs))):
            yield 2**level, broadcast_if_small(jump_table.read(), jump_table.n_rows)

    def _reaches_everywhere(self) -> bool:
        """Return whether the combined jumps cover every chain up to where it ends or repeats.

        After the longest jump a chain stays within that table's targets, so it suffices that their
        count is at most the jump length. Only cycles stop a table from shrinking, and only then
        is it worth counting distinct targets instead of rows.
        """
        last_table = self._rungs[-1]
        jump_length = 2 ** (len(self._rungs) - 1)
        if last_table.n_rows <= jump_length:
            return True
        stopped_shrinking = (
            len(self._rungs) > 1 and last_table.n_rows == self._rungs[-2].n_rows
        )
        return (
            stopped_shrinking
            and last_table.read().select("target").distinct().count() <= jump_length
        )
