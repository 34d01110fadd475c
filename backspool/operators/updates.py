"""Apply the ledger updates requested by job instances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backspool.model import CONSUMER_KEY, LEDGER_KEY
from backspool.operators.chains import BinaryLiftingIndex
from backspool.operators.rows import last_per_key, union_all
from backspool.operators.running import with_preceding_aggregates
from backspool.sources.scratch import materialize

# The highest value per key wins: latest last_update, then the existing ledger row, then the last update received.
WRITE_PRECEDENCE = "struct(last_update, update_id IS NULL, update_id)"

# Maximum number of updates per key to process sequentially in a single array.
MAX_UPDATES_PER_TASK = 5_000

# A key's state is its row's last_update in microseconds; this sentinel means the key has no row.
_MISSING_ROW_SENTINEL = -(2**63) + 1


def merge_updates(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest full row per key, with the ``update_id`` it came from, if any."""
    rows = union_all([ledger, updates.select(*ledger.columns, "update_id")])
    return last_per_key(rows, LEDGER_KEY, WRITE_PRECEDENCE)


def consumer_progress(ledger: DataFrame) -> DataFrame:
    """Aggregate ledger rows into progress totals per consumer."""
    return ledger.groupBy(*CONSUMER_KEY).agg(
        F.expr("count(*) AS n_intervals"),
        F.expr("count_if(processed) AS n_processed"),
        F.expr("max(interval_end) AS frontier"),
        F.expr("max(last_update) AS last_update"),
        F.expr("sum(n_events) AS n_events"),
        F.expr("sum(n_messages) AS n_messages"),
    )


def compare_and_set_updates(
    ledger: DataFrame,
    updates: DataFrame,
    max_updates_per_task: int = MAX_UPDATES_PER_TASK,
) -> DataFrame:
    """Compare-and-set each key's updates in ``update_id`` order and return one outcome per update.

    An update without ``previous_update`` is ``CREATED`` unless the key ``EXISTS``. Any other update is
    ``APPLIED`` if ``previous_update`` matches the row's current ``last_update``, a ``CONFLICT`` if not,
    and ``MISSING`` if there is no row. ``current_update`` is the row's resulting ``last_update``.

    Each outcome depends on the preceding ones. Keys with few updates are resolved sequentially. Hot keys,
    with more than ``max_updates_per_task`` updates, use a distributed algorithm with identical results.
    """
    requests = updates.selectExpr(
        *LEDGER_KEY,
        "update_id",
        f"coalesce(unix_micros(previous_update), {_MISSING_ROW_SENTINEL}) AS expected",
        "unix_micros(last_update) AS offered",
    ).distinct()
    initial_states = materialize(
        requests.groupBy(*LEDGER_KEY)
        .agg(F.expr("count(*) AS n_bids"), F.expr("min(update_id) AS first_id"))
        .join(ledger, LEDGER_KEY, "left")
        .selectExpr(
            *LEDGER_KEY,
            "first_id",
            f"coalesce(unix_micros(last_update), {_MISSING_ROW_SENTINEL}) AS initial",
            f"n_bids > {max_updates_per_task} AS hot",
        ),
        "openings",
        {"any_hot": "bool_or(hot)"},
    )
    requests = requests.join(initial_states.read(), LEDGER_KEY)
    resolved = _resolve_sequentially(requests.filter("NOT hot"))
    if initial_states.metrics["any_hot"]:
        resolved = resolved.unionByName(
            _resolve_by_pointer_jumping(
                materialize(requests.filter("hot"), "bids").read()
            )
        )
    return resolved.selectExpr(
        "update_id",
        *LEDGER_KEY,
        f"""CASE WHEN expected = {_MISSING_ROW_SENTINEL} THEN if(found = {_MISSING_ROW_SENTINEL}, 'CREATED', 'EXISTS')
                 WHEN found = {_MISSING_ROW_SENTINEL} THEN 'MISSING'
                 ELSE if(found = expected, 'APPLIED', 'CONFLICT') END AS outcome""",
        f"timestamp_micros(nullif(if(found = expected, offered, found), {_MISSING_ROW_SENTINEL})) AS current_update",
    )


def apply_accepted_updates(
    ledger: DataFrame, updates: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Upsert each key's last update accepted by :func:`compare_and_set_updates` into the ledger."""
    last_accepted = (
        outcomes.filter("outcome IN ('CREATED', 'APPLIED')")
        .groupBy(*LEDGER_KEY)
        .agg(F.max("update_id").alias("update_id"))
    )
    accepted = updates.distinct().join(last_accepted, "update_id", "left_semi")
    rows = union_all([ledger, accepted.select(*ledger.columns, "update_id")])
    return last_per_key(rows, LEDGER_KEY, "update_id IS NOT NULL").drop("update_id")


def _resolve_sequentially(requests: DataFrame) -> DataFrame:
    """Add ``found``, the key's state before each request, by folding over the key's sorted requests."""

    def append_next_state(states: Column, request: Column) -> Column:
        state = F.element_at(states, -1)
        return F.array_append(
            states,
            F.when(request["expected"] == state, request["offered"]).otherwise(state),
        )

    fields = ["update_id", "expected", "offered"]
    grouped = requests.groupBy(*requests.drop(*fields).columns).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("bid")
    )
    folded = grouped.withColumn(
        "found",
        F.slice(
            F.aggregate("bid", F.array("initial"), append_next_state), 1, F.size("bid")
        ),
    )
    exploded = folded.select(
        *requests.drop(*fields).columns, F.inline(F.arrays_zip("bid", "found"))
    )
    return exploded.select("*", "bid.*").select(*requests.columns, "found")


def _resolve_by_pointer_jumping(requests: DataFrame) -> DataFrame:
    """Add ``found`` without a sequential scan.

    After an accepted request, the next accepted one is the first later request whose ``expected`` equals
    its ``offered``. Each request therefore has at most one successor, and the accepted requests form the
    chain starting at the first request that expects the initial state.
    """
    # Complementing the ids reverses the order, turning a lookahead into an aggregate over preceding rows.
    # A request's offered row sorts before its expected row, so it cannot be its own successor.
    unpivoted = requests.selectExpr(
        "first_id",
        "~update_id AS reversed_id",
        "stack(2, offered, 0, expected, 1) AS (state, asks)",
    )
    edges = with_preceding_aggregates(
        unpivoted,
        ["first_id", "state"],
        "reversed_id, asks",
        F.shiftright("reversed_id", 16),
        maxima={"follower": "if(asks = 1, reversed_id, NULL)"},
    ).filter("asks = 0 AND follower IS NOT NULL")
    chain_heads = (
        requests.filter("expected = initial")
        .groupBy("first_id")
        .agg(F.expr("min(update_id) AS node"))
    )
    accepted = BinaryLiftingIndex(
        edges.selectExpr("~reversed_id AS node", "~follower AS target")
    ).spread(chain_heads.selectExpr("node", "true AS stamp"))
    flagged = requests.join(
        accepted.selectExpr("node AS update_id", "stamp AS won"), "update_id", "left"
    )
    return with_preceding_aggregates(
        materialize(flagged, "winners").read(),
        ["first_id"],
        "update_id",
        F.shiftright("update_id", 16),
        maxima={"last_winner": "if(won, struct(update_id, offered), NULL)"},
    ).selectExpr(*requests.columns, "coalesce(last_winner.offered, initial) AS found")
