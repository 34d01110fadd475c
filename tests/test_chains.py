"""Tests for the chain traversal operators against sequential reference implementations."""

import random

import pytest

from backspool.model import LEDGER_KEY
from backspool.operators.chains import BinaryLiftingIndex, find_chain_ends
from backspool.operators.updates import apply_accepted_updates, compare_and_set_updates
from backspool.sources.scratch import materialize
from backspool.sources.store import Store
from tests.builders import table, values

LINK_GRAPHS = {
    "no links": {},
    "chain of four": {n: n + 1 for n in range(4)},
    "chain of seven": {n: n + 1 for n in range(7)},
    "ring": {n: (n + 1) % 9 for n in range(9)},
    "star on a loop": dict.fromkeys(range(200), 0),
    "random": dict(enumerate(random.Random(5).choices(range(70), k=66))),
}


def path_from(node: int, links: dict) -> list[int]:
    path = [node]
    while path[-1] in links and links[path[-1]] not in path:
        path.append(links[path[-1]])
    return path


@pytest.mark.parametrize("shape", LINK_GRAPHS)
def test_chain_ends_match_sequential_traversal(spark, shape):
    links = {4: None, 67: None, **LINK_GRAPHS[shape]}
    valid_links = {node: target for node, target in links.items() if target in links}
    paths = [path_from(node, valid_links) for node in sorted(links)]
    ends_df = find_chain_ends(table(spark, "node INT, target INT", list(links.items())))
    assert values(ends_df.filter("NOT ended"), "node") == [
        path[0] for path in paths if path[-1] in valid_links
    ]
    assert values(ends_df.filter("ended"), "node", "end", "steps", "target") == [
        (path[0], path[-1], len(path) - 1, links[path[-1]])
        for path in paths
        if path[-1] not in valid_links
    ]


@pytest.mark.parametrize("shape", LINK_GRAPHS)
def test_binary_lifting_matches_sequential_traversal(spark, shape):
    links = LINK_GRAPHS[shape]
    paths = {node: path_from(node, links) for node in range(0, 70, 2)}
    index = BinaryLiftingIndex(
        table(spark, "node INT, target INT", list(links.items()))
    )
    sources_df = table(spark, "node INT, stamp INT", [(node, -node) for node in paths])

    visits_by_node = {}
    for source, path in paths.items():
        for distance, node in enumerate(path):
            visits_by_node.setdefault(node, []).append((-source, distance))
    assert values(index.spread(sources_df)) == sorted(
        (node, len(visits), *map(min, zip(*visits)))
        for node, visits in visits_by_node.items()
    )


@pytest.mark.parametrize("max_updates_per_task", [10**6, 17, 0])
def test_compare_and_set_matches_sequential_updates(
    spark, awkward_dir, set_conf, max_updates_per_task
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    store = Store(spark, awkward_dir)
    ledger = store.ledger()
    updates = store.table("ledger_updates")

    def index_by_key(rows) -> dict:
        return {tuple(row[name] for name in LEDGER_KEY): row for row in rows}

    state = index_by_key(ledger.toArrow().to_pylist())
    expected = []
    for update in updates.distinct().orderBy("update_id").toArrow().to_pylist():
        update_id = update.pop("update_id")
        previous_update = update.pop("previous_update")
        (key,) = index_by_key([update])
        if key not in state:
            outcome = "CREATED" if previous_update is None else "MISSING"
        elif previous_update is None:
            outcome = "EXISTS"
        else:
            outcome = (
                "APPLIED"
                if previous_update == state[key]["last_update"]
                else "CONFLICT"
            )
        if outcome in ("CREATED", "APPLIED"):
            state[key] = update
        expected.append((update_id, outcome, state.get(key, {}).get("last_update")))

    outcomes_df = materialize(
        compare_and_set_updates(ledger, updates, max_updates_per_task), "verdicts"
    ).read()
    assert values(outcomes_df, "update_id", "outcome", "current_update") == expected
    assert (
        index_by_key(
            apply_accepted_updates(ledger, updates, outcomes_df).toArrow().to_pylist()
        )
        == state
    )
