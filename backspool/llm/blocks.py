"""Distributed n-gram counts and lookups over blocks of documents.

A **block** is a row holding a few megabytes of tokenized documents. A **table** maps integer keys to
values, with one row per hash **partition** (``part``). Both have the columns ``block`` (their ID) and
``data`` (packed columns). They exchange **payloads**: a block sends its deduplicated keys to each
partition, and Spark's shuffle groups them. Even a hot key that occurs in every document reaches its
partition only once per block, and no task holds more than one block or partition.

A block sends at most ``MAX_FAN_OUT`` payloads. If there are more partitions, it targets partition ranges
instead. A **relay** merges about one block's worth of payloads for a range and forwards them as a block
would, and responses return along the same route. Work per task is therefore independent of corpus size,
and the number of shuffles grows logarithmically. Budget about 40 times the block size in memory per
Python worker.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backspool.llm.arrays import (
    hash_rows,
    positions_in_runs,
    rebatch_by_bytes,
    split_words,
)
from backspool.llm.packing import Columns, pack, unpack, unpack_all
from backspool.sources.scratch import materialize

BLOCK_BYTES = 6 << 20
MAX_FAN_OUT = 1024
PAYLOAD_SCHEMA = "block long, part long, data binary"
TABLE_SCHEMA = "block long, data binary"

Block = dict[str, Any]

# Partitions are sized to receive about as many keys as a block has words.
_BYTES_PER_WORD = 6
_MIN_PARTITIONS = 8
_MAX_LEAD_BITS = 19


@dataclass(frozen=True)
class WordBlocks:
    """A tokenized corpus. Each text is followed by an end-of-text marker, the empty word.

    ``rows`` has ``block``, ``ids`` (one per text) and three packed columns: ``words`` (the hash and
    count of each distinct word), ``data`` (each token's index into ``words``) and ``lengths`` (the
    token count of each text).
    """

    rows: DataFrame
    n_blocks: int
    n_texts: int
    n_parts: int


def build_word_blocks(
    texts: DataFrame, normalize: Callable[[pa.Array], pa.Array], block_bytes: int
) -> WordBlocks:
    """Materialize rows of ``id`` and ``text`` as blocks, tokenizing ``normalize(text)`` on whitespace."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block, batch in enumerate(
            rebatch_by_bytes(batches, "text", block_bytes), first_block_id
        ):
            words = split_words(normalize(batch["text"]))
            vocabulary = [
                b"",
                *words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False),
            ]
            hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
            )
            tokens = np.insert(
                words.index.astype(np.int64) + 1, np.cumsum(words.per_text), 0
            )
            yield pa.record_batch(
                {
                    "block": [block],
                    "ids": pa.ListArray.from_arrays([0, batch.num_rows], batch["id"]),
                    "words": [pack([hashes, np.bincount(tokens)])],
                    "data": [pack([tokens])],
                    "lengths": [pack([words.per_text + 1])],
                    "n_tokens": [len(tokens)],
                }
            )
        # Later passes use NumPy, which cannot reuse memory retained by Arrow's allocator.
        pa.default_memory_pool().release_unused()

    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"block long, ids array<{id_type}>, words binary, data binary, lengths binary, n_tokens long"
    metric_exprs = {
        "n_texts": "coalesce(sum(size(ids)), 0)",
        "n_tokens": "coalesce(sum(n_tokens), 0)",
    }
    materialized = materialize(
        texts.select("id", "text").mapInArrow(tokenize_partition, schema),
        "words",
        metric_exprs,
    )
    n_parts = max(
        _MIN_PARTITIONS,
        math.ceil(materialized.metrics["n_tokens"] * _BYTES_PER_WORD / block_bytes),
    )
    return WordBlocks(
        materialized.read(),
        materialized.n_rows,
        materialized.metrics["n_texts"],
        n_parts,
    )


class BlockKeys:
    """The distinct keys in a set of rows from a block, in payload order.

    The order depends only on the rows, so responses can omit the keys. Keys are sorted by partition,
    then approximately by the first column so that it compresses well.
    """

    def __init__(self, columns: Columns, n_parts: int) -> None:
        hashes = hash_rows(columns)
        row_bits = len(hashes).bit_length()
        part_bits = n_parts.bit_length()
        sort_keys = _sort_keys(hashes, columns[0], n_parts, 64 - row_bits - part_bits)
        # Sorting with the row index packed into the low bits is several times faster than argsort.
        sort_keys <<= row_bits
        sort_keys |= np.arange(len(sort_keys), dtype=np.uint64)
        sort_keys.sort()
        self._order = sort_keys.view(np.int64) & ((1 << row_bits) - 1)
        sort_keys >>= row_bits
        sorted_columns = [column.take(self._order) for column in columns]
        # Resolve sort key collisions with the full hash so that equal keys are adjacent.
        collisions = np.unique(
            sort_keys[_run_start_mask(sorted_columns) & ~_run_start_mask([sort_keys])]
        )
        starts = np.searchsorted(sort_keys, collisions)
        lengths = np.searchsorted(sort_keys, collisions, side="right") - starts
        rows = np.repeat(starts, lengths) + positions_in_runs(lengths)
        reordered_rows = rows[np.lexsort((hashes[self._order[rows]], sort_keys[rows]))]
        for column in (self._order, *sorted_columns):
            column[rows] = column[reordered_rows]
        del hashes
        self._starts = np.flatnonzero(_run_start_mask(sorted_columns))
        self.columns = [sorted_columns.pop(0).take(self._starts) for _ in columns]
        self._parts = (
            sort_keys.take(self._starts) >> (64 - row_bits - part_bits)
        ).astype(np.uint32)
        self._n_parts = n_parts

    def counts(self) -> np.ndarray:
        """Return the row count for each key."""
        return np.diff(self._starts, append=len(self._order))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-row integer ``values`` by key."""
        # Differencing a cumulative sum stays exact on overflow and is much cheaper than many small sums.
        prefix_sums = np.cumsum(values.take(self._order))
        return np.diff(
            np.append(prefix_sums.take(self._starts[1:] - 1), prefix_sums[-1:]),
            prepend=0,
        )

    def per_row(self, values: np.ndarray) -> np.ndarray:
        """Expand per-key ``values`` to one value per row, in the original row order."""
        row_values = np.empty(len(self._order), values.dtype)
        row_values[self._order] = np.repeat(values, self.counts())
        return row_values

    def parcels(self, block: int, *values: np.ndarray, stage: int = 0) -> pa.Table:
        """Pack the keys and any per-key ``values`` into one payload per target partition or partition range."""
        columns = [*self.columns, *values]
        targets = self._parts // _partition_spans(self._n_parts)[stage]
        starts = np.flatnonzero(_run_start_mask([targets]))
        slices = itertools.starmap(slice, itertools.pairwise([*starts, len(targets)]))
        data = pa.array(
            [
                pack([column[rows] for column in columns], ascending=True)
                for rows in slices
            ],
            pa.binary(),
        )
        return pa.table(
            {
                "block": np.full(len(data), block),
                "part": targets[starts].astype(np.int64),
                "data": data,
            }
        )


def _partition_spans(n_parts: int) -> list[int]:
    """Return the number of partitions a payload's target covers at each routing stage. The last is always 1."""
    n_stages = next(n for n in itertools.count(1) if MAX_FAN_OUT**n >= n_parts)
    fan_out = next(n for n in itertools.count(1) if n**n_stages >= n_parts)
    return [fan_out**stages_left for stages_left in reversed(range(n_stages))]


def _route_to_relays(payloads: DataFrame, span: int) -> DataFrame:
    """Assign payloads to relays. Each range receives about ``span`` blocks of data, so it gets ``span`` relays."""
    return payloads.withColumn(
        "relay", F.col("part") * span + F.pmod(F.xxhash64("block"), F.lit(span))
    )


def _sort_keys(
    hashes: np.ndarray, lead_column: np.ndarray, n_parts: int, n_bits: int
) -> np.ndarray:
    """Build each row's sort key: its partition ID, then ``n_bits`` bits of ``lead_column`` magnitude and hash."""
    lead_bits = min(_MAX_LEAD_BITS, n_bits // 2)
    # For values from 2 to 2**64, only the low 29 bits of a float32 vary, and they increase monotonically.
    magnitude = (
        (lead_column.view(np.uint64).astype(np.float32) + 2).view(np.uint32)
        << 3
        >> (32 - lead_bits)
    )
    sort_keys = (hashes >> 32) * np.uint64(n_parts) >> 32
    sort_keys <<= lead_bits
    sort_keys |= magnitude
    sort_keys <<= n_bits - lead_bits
    sort_keys |= hashes & ((1 << (n_bits - lead_bits)) - 1)
    return sort_keys


def _run_start_mask(columns: Columns) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always marked."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def answered(responses: pa.Table) -> list[np.ndarray]:
    """Unpack one block's :func:`look_up` responses into value columns, in the block's key order."""
    return unpack_all(responses.sort_by("part")["data"])


def map_blocks(
    blocks: DataFrame, func: Callable[[Block], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each block, or to each partition of a table."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield from func(_row_to_block(batch, row)).to_batches()
        pa.default_memory_pool().release_unused()

    return blocks.mapInArrow(process_batches, schema)


def map_blocks_with_responses(
    blocks: DataFrame,
    responses: DataFrame,
    func: Callable[[Block, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block, cogrouped with its responses."""
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, block_responses: func(_row_to_block(block, 0), block_responses),
        schema,
    )


def _row_to_block(rows: pa.Table | pa.RecordBatch, row: int) -> Block:
    fields = {name: rows[name][row] for name in rows.column_names}
    return {
        name: value.values if isinstance(value, pa.ListScalar) else value.as_py()
        for name, value in fields.items()
    }


def sum_by_key(
    payloads: DataFrame,
    n_keys: int,
    n_parts: int,
    finalize: Callable[[int, Columns], Columns] | None = None,
) -> DataFrame:
    """Sum the blocks' payload values into a table, grouping by the first ``n_keys`` columns."""
    return sum_by_partition(pre_aggregate(payloads, n_keys, n_parts), n_keys, finalize)


def pre_aggregate(payloads: DataFrame, n_keys: int, n_parts: int) -> DataFrame:
    """Merge payloads through relays until each targets a single partition, preserving per-key sums."""
    for stage, span in enumerate(_partition_spans(n_parts)[:-1], start=1):
        payloads = _merge_and_forward(
            _route_to_relays(payloads, span), n_keys, n_parts, stage
        )
    return payloads


def sum_by_partition(
    payloads: DataFrame,
    n_keys: int,
    finalize: Callable[[int, Columns], Columns] | None = None,
) -> DataFrame:
    """Sum single-partition payloads into a table. If given, ``finalize(part, columns)`` transforms each partition."""

    def sum_partition(group: pa.Table) -> pa.Table:
        merged = _MergedPayloads(group, n_keys, 1)
        part = group["part"][0].as_py()
        totals = [*merged.keys.columns, *merged.sums]
        return pa.table(
            {
                "block": [part],
                "data": [
                    pack(finalize(part, totals) if finalize else totals, ascending=True)
                ],
            }
        )

    return payloads.groupBy("part").applyInArrow(sum_partition, TABLE_SCHEMA)


def tally(
    payloads: DataFrame,
    n_keys: int,
    n_parts: int,
    persist: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Sum counts by key and respond to each payload with its keys' totals in the same shuffle.

    Returns the table of positive totals, materialized by ``persist``, and the responses.
    """

    def sum_and_respond(group: pa.Table) -> pa.Table:
        merged = _MergedPayloads(group, n_keys, 1)
        nonzero_idx = np.flatnonzero(*merged.sums)
        totals = pack(
            [
                column.take(nonzero_idx)
                for column in (*merged.keys.columns, *merged.sums)
            ],
            ascending=True,
        )
        return merged.answers(merged.sums).append_column(
            "totals", [[totals, *[None] * (group.num_rows - 1)]]
        )

    def handle_requests(requests: DataFrame) -> DataFrame:
        nonlocal aggregated
        aggregated = persist(
            requests.groupBy("part").applyInArrow(
                sum_and_respond, f"{PAYLOAD_SCHEMA}, totals binary"
            )
        )
        return aggregated.drop("totals")

    aggregated = None
    responses = _scatter_gather(payloads, n_keys, n_parts, handle_requests)
    return aggregated.selectExpr("part AS block", "totals AS data").dropna(), responses


def look_up(
    payloads: DataFrame, table: DataFrame, defaults: tuple[int, ...], n_parts: int
) -> DataFrame:
    """Look up the payloads' keys in ``table`` and materialize the responses. Missing keys get ``defaults``."""
    return _scatter_gather(
        payloads,
        None,
        n_parts,
        lambda requests: _lookup_in_partitions(requests, table, defaults),
    )


class _MergedPayloads:
    """One task's payloads, merged into distinct ``keys`` and the ``sums`` of any remaining columns."""

    def __init__(self, payloads: pa.Table, n_keys: int | None, n_parts: int) -> None:
        block_order = np.argsort(payloads["block"].to_numpy())
        unpacked = [unpack(payloads["data"][row].as_buffer()) for row in block_order]
        self._senders = payloads.select(["block", "part"]).take(block_order)
        self._ends = np.cumsum([len(payload[0]) for payload in unpacked])
        columns = [
            np.concatenate([payload.pop(0) for payload in unpacked])
            for _ in range(len(unpacked[0]))
        ]
        self.keys = BlockKeys(columns[:n_keys], n_parts)
        self.sums = [*map(self.keys.sums, columns[len(self.keys.columns) :])]

    def answers(self, values: Columns) -> pa.Table:
        """Build one response per input payload, containing the ``values`` for its keys."""
        payload_values = zip(
            *(np.split(self.keys.per_row(column), self._ends[:-1]) for column in values)
        )
        return self._senders.append_column(
            "data", pa.array(map(pack, payload_values), pa.binary())
        )


def _merge_and_forward(
    routed: DataFrame, n_keys: int | None, n_parts: int, stage: int
) -> DataFrame:
    def merge_group(group: pa.Table) -> pa.Table:
        merged = _MergedPayloads(group, n_keys, n_parts)
        return merged.keys.parcels(group["relay"][0].as_py(), *merged.sums, stage=stage)

    return routed.groupBy("relay").applyInArrow(merge_group, PAYLOAD_SCHEMA)


def _scatter_gather(
    payloads: DataFrame,
    n_keys: int | None,
    n_parts: int,
    handler: Callable[[DataFrame], DataFrame],
    stage: int = 0,
) -> DataFrame:
    """Route payloads to their partitions, apply ``handler``, and route its responses back to the senders."""
    if (span := _partition_spans(n_parts)[stage]) == 1:
        return handler(payloads)

    def route_responses(requests: pa.Table, relay_responses: pa.Table) -> pa.Table:
        return _MergedPayloads(requests, n_keys, n_parts).answers(
            answered(relay_responses)
        )

    routed = materialize(_route_to_relays(payloads, span), "relayed").read()
    responses = _scatter_gather(
        _merge_and_forward(routed, n_keys, n_parts, stage + 1),
        n_keys,
        n_parts,
        handler,
        stage + 1,
    )
    cogrouped = routed.groupBy("relay").cogroup(responses.groupBy("block"))
    return materialize(
        cogrouped.applyInArrow(route_responses, PAYLOAD_SCHEMA), "answers"
    ).read()


def _lookup_in_partitions(
    payloads: DataFrame, table: DataFrame, defaults: tuple[int, ...]
) -> DataFrame:
    def look_up_keys(requests: pa.Table, partition: pa.Table) -> pa.Table:
        if partition.num_rows:
            columns = unpack_all(partition["data"])
            key_hashes, values = (
                hash_rows(columns[: -len(defaults)]),
                columns[-len(defaults) :],
            )
        else:
            key_hashes, values = np.empty(0, np.uint64), [
                np.empty(0, type(default)) for default in defaults
            ]
        index = pd.Index(key_hashes)
        # get_indexer returns -1 for missing keys, which selects the appended default.
        values = [
            np.append(column, default) for column, default in zip(values, defaults)
        ]
        indexers = (
            index.get_indexer(hash_rows(unpack_all([payload])))
            for payload in requests["data"]
        )
        data = pa.array(
            [pack([column[indexer] for column in values]) for indexer in indexers],
            pa.binary(),
        )
        return pa.table(
            {"block": requests["block"], "part": requests["part"], "data": data}
        )

    cogrouped = payloads.groupBy("part").cogroup(table.groupBy("block"))
    return materialize(
        cogrouped.applyInArrow(look_up_keys, PAYLOAD_SCHEMA), "answers"
    ).read()
