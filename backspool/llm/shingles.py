"""Represent texts as TF-IDF weighted sets of word shingles."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from backspool.llm.arrays import hash_rows, run_indices, positions_in_runs
from backspool.llm.blocks import (
    PAYLOAD_SCHEMA,
    Block,
    BlockKeys,
    sum_by_key,
    answered,
    map_blocks,
    look_up,
    map_blocks_with_responses,
    build_word_blocks,
)
from backspool.llm.columns import text_digest
from backspool.llm.packing import Columns, unpack
from backspool.sources.scratch import materialize

_VECTORS_SCHEMA = (
    "digest binary, shingles binary, weights binary, total double, private double"
)


class ShingleVector(NamedTuple):
    """The shingles a text shares with other documents, in ascending order, with their weights.

    ``total`` also includes the weight of the shingles unique to this text.
    """

    shingles: np.ndarray
    weights: np.ndarray
    total: float

    @classmethod
    def of(cls, row: dict) -> ShingleVector:
        return cls(
            np.frombuffer(row["shingles"], np.uint64),
            np.frombuffer(row["weights"], np.float32),
            row["total"],
        )


class _Postings(NamedTuple):
    """One entry per distinct (text, shingle) pair in a block, ordered by text."""

    keys: BlockKeys
    text: np.ndarray
    key: np.ndarray
    frequency: np.ndarray


def tfidf_vectors(
    docs: DataFrame,
    shingle_size: int,
    idf_floor: float,
    min_shared_ratio: float,
    block_bytes: int,
) -> DataFrame:
    """Return a vector per distinct text that shares at least ``min_shared_ratio`` of its weight with other documents.

    A text's shared ratio is an upper bound on its weighted Jaccard similarity to any other, so this filter
    loses no matches. Shingles unique to one document cannot match, so only their total weight is kept,
    in ``private``.

    A shingle's weight is ``(1 + ln tf) * (idf_floor + (1 - idf_floor) * ln((N + 1) / df) / ln(N + 1))``,
    with ``df`` counted exactly over all N rows. A text of fewer than ``shingle_size`` words is one shingle.
    """
    word_blocks = build_word_blocks(
        docs.select(text_digest().alias("id"), "text"), pc.utf8_lower, block_bytes
    )
    n_partitions = word_blocks.n_parts
    log_n_texts = np.log(word_blocks.n_texts + 1)

    def emit_doc_counts(block: Block) -> pa.Table:
        postings = _build_postings(block, shingle_size, n_partitions)
        return postings.keys.parcels(block["block"], np.bincount(postings.key))

    def filter_shared_shingles(_: int, columns: Columns) -> Columns:
        return [column[columns[-1] > 1] for column in columns]

    def build_lookup_requests(block: Block) -> pa.Table:
        return BlockKeys(
            [_hash_shingles(block, shingle_size)[0]], n_partitions
        ).parcels(block["block"])

    def compute_tfidf(block: Block, block_responses: pa.Table) -> pa.Table:
        keys, text_index, key_index, term_freq = _build_postings(
            block, shingle_size, n_partitions
        )
        (doc_freq,) = answered(block_responses) or [np.empty(0)]
        idf = 1 - (1 - idf_floor) * np.log(doc_freq) / log_n_texts
        weights = ((1 + np.log(term_freq)) * idf[key_index]).astype(np.float32)
        return _build_vectors(
            block["ids"],
            text_index,
            keys.columns[0][key_index],
            weights,
            doc_freq[key_index] > 1,
            min_shared_ratio,
        )

    blocks_without_ids = word_blocks.rows.drop("ids")
    doc_freqs = materialize(
        sum_by_key(
            map_blocks(blocks_without_ids, emit_doc_counts, PAYLOAD_SCHEMA),
            1,
            n_partitions,
            filter_shared_shingles,
        ),
        "df",
    ).read()
    responses = look_up(
        map_blocks(blocks_without_ids, build_lookup_requests, PAYLOAD_SCHEMA),
        doc_freqs,
        (1,),
        n_partitions,
    )
    return map_blocks_with_responses(
        word_blocks.rows, responses, compute_tfidf, _VECTORS_SCHEMA
    ).dropDuplicates(["digest"])


def _hash_shingles(block: Block, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every shingle in the block."""
    (hashes, _), (tokens,), (lengths,) = (
        unpack(block[name]) for name in ("words", "data", "lengths")
    )
    n_words = lengths - 1
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    text_index = run_indices(n_shingles)
    end_marker = (np.cumsum(lengths) - 1)[text_index]
    start = end_marker - n_words[text_index] + positions_in_runs(n_shingles)
    token_hashes = hashes[tokens]
    return (
        hash_rows(
            token_hashes[np.minimum(start + offset, end_marker)]
            for offset in range(shingle_size)
        ),
        text_index,
    )


def _build_postings(block: Block, shingle_size: int, n_partitions: int) -> _Postings:
    shingles, text_index = _hash_shingles(block, shingle_size)
    keys = BlockKeys([shingles], n_partitions)
    pairs, term_freq = np.unique(
        text_index << 32 | keys.per_row(np.arange(len(keys.columns[0]))),
        return_counts=True,
    )
    return _Postings(keys, pairs >> 32, pairs & 0xFFFFFFFF, term_freq)


def _build_vectors(
    digests: pa.Array,
    text_index: np.ndarray,
    shingles: np.ndarray,
    weights: np.ndarray,
    is_shared: np.ndarray,
    min_shared_ratio: float,
) -> pa.Table:
    total_weight = np.bincount(text_index, weights, len(digests)).astype(np.float64)
    text_index, shingles, weights = (
        text_index[is_shared],
        shingles[is_shared],
        weights[is_shared],
    )
    shared_weight = np.bincount(text_index, weights, len(digests))
    candidates = np.flatnonzero(
        (total_weight > 0) & (shared_weight >= min_shared_ratio * total_weight)
    )
    spans = zip(
        np.searchsorted(text_index, candidates),
        np.searchsorted(text_index, candidates, side="right"),
    )
    sort_orders = [start + np.argsort(shingles[start:stop]) for start, stop in spans]
    return pa.table(
        {
            "digest": digests.take(candidates),
            "shingles": pa.array(
                [shingles[order].tobytes() for order in sort_orders], pa.binary()
            ),
            "weights": pa.array(
                [weights[order].tobytes() for order in sort_orders], pa.binary()
            ),
            "total": total_weight[candidates],
            "private": np.maximum(total_weight - shared_weight, 0)[candidates],
        }
    )


def weighted_jaccard(left: ShingleVector, right: ShingleVector) -> float:
    """Return the weighted Jaccard similarity of two distinct texts: sum(min weight) / sum(max weight) over shingles."""
    positions = np.searchsorted(right.shingles, left.shingles).clip(
        max=len(right.shingles) - 1
    )
    is_match = right.shingles[positions] == left.shingles
    intersection = np.minimum(
        left.weights[is_match], right.weights[positions[is_match]]
    ).sum(dtype=np.float64)
    return intersection / (left.total + right.total - intersection)
