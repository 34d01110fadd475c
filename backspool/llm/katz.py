"""Language-model scoring with Katz backoff (Katz, 1987).

The probability of a word seen after a history is its Good-Turing discounted count divided by the history's
count. The mass freed by discounting is redistributed to the other words, in proportion to their probability
given the next shorter history::

    P(w | h) = c*(h w) / c(h)          if c(h w) > 0
             = alpha(h) * P(w | h')    otherwise
    alpha(h) = (freed(h) / c(h)) / (1 - covered(h) / c(h'))

``freed(h)`` sums ``c - c*`` and ``covered(h)`` sums ``c*(h' w)`` over the words seen after ``h``, so
each history's probabilities sum to exactly one. Discounted counts are fixed-point multiples of 2^-16,
which makes these sums exact integers. No n-grams are pruned. The model is stored in hash-partitioned tables,
one per order; only the counts of counts are collected to the driver.

Texts are split on ASCII whitespace, with A-Z lowercased. Each text gets one end marker, which also serves
as the history of a text's first word. Only the highest order is counted directly from the texts, with zero
padding before that marker. Each lower order is derived by aggregating the suffixes of the order above it.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backspool.llm.arrays import positions_in_runs
from backspool.llm.blocks import (
    BLOCK_BYTES,
    PAYLOAD_SCHEMA,
    Block,
    BlockKeys,
    WordBlocks,
    sum_by_key,
    answered,
    map_blocks,
    look_up,
    pre_aggregate,
    sum_by_partition,
    tally,
    map_blocks_with_responses,
    build_word_blocks,
)
from backspool.llm.packing import Columns, pack, unpack
from backspool.llm.workspace import workspace
from backspool.operators.rows import union_all
from backspool.sources.files import OwnedFolder
from backspool.sources.parquet import write_table
from backspool.sources.scratch import materialize, new_folder, scratch_scope

# Default count, freed mass and covered mass for an n-gram that is not in the model.
_UNSEEN_ENTRY = (0, 0, 0)
# Fixed-point scale: the number of mass units in one count.
_MASS_SCALE = 1 << 16
# The largest shuffles are split into this many passes to limit peak disk usage.
_N_PASSES = 2
_TEXTS_PER_BATCH = 128

Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class GoodTuring:
    """Discounts for one order. ``cuts[r]`` is the mass subtracted from count r; higher counts use the last entry, 0."""

    cuts: np.ndarray
    n_distinct: int
    n_total: int
    freed: float

    @classmethod
    def estimate(
        cls, counts_of_counts: Mapping[int, int], n_total: int, max_discounted: int
    ) -> GoodTuring:
        """Estimate Katz discounts from counts of counts smoothed with a power law (Gale and Sampson, 1995).

        Duplicated text makes the raw values noisy, but a smoothed discount always decreases as the count grows.
        No discount is applied if the counts of counts decay too slowly for Good-Turing, or not at all.
        """
        counts = np.arange(1, max_discounted + 2)
        frequencies = np.array([counts_of_counts.get(count, 0) for count in counts])
        discounts = np.zeros(max_discounted + 2, np.int64)
        if np.count_nonzero(frequencies) > 1 and max_discounted > 1:
            exponent = (
                1
                + np.polyfit(
                    np.log(counts[frequencies > 0]),
                    np.log(frequencies[frequencies > 0]),
                    1,
                )[0]
            )
            if exponent < -1e-9:
                cutoff_ratio = (max_discounted + 1.0) ** exponent
                ratios = ((1 + 1 / counts[:-1]) ** exponent - cutoff_ratio) / (
                    1 - cutoff_ratio
                )
                discounts[1:-1] = np.floor(_MASS_SCALE * counts[:-1] * (1 - ratios))
        return cls(
            discounts,
            sum(counts_of_counts.values()),
            n_total,
            float(frequencies @ (discounts[1:] / _MASS_SCALE)),
        )

    def cut(self, counts: np.ndarray) -> np.ndarray:
        return self.cuts.take(counts, mode="clip")

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return counts - self.cut(counts) / _MASS_SCALE


@dataclass(frozen=True)
class Vocabulary:
    """A lookup ``table`` from word hashes to ids, with the partition and block sizing of the training corpus."""

    table: DataFrame
    n_parts: int
    n_blocks: int
    block_bytes: int


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz model. ``tables[n - 1]`` maps an n-gram's word ids to its count and, below the highest order,
    to the freed and covered masses that determine its backoff weight as a history."""

    vocabulary: Vocabulary
    tables: Sequence[DataFrame]
    discounts: Sequence[GoodTuring]

    @property
    def n_unseen_words(self) -> int:
        return _n_unseen_words(self.discounts[0])


def _n_unseen_words(unigrams: GoodTuring) -> int:
    """Return how many unknown words share the freed unigram mass, so each is half as likely as a word seen once."""
    return math.ceil(2 * (unigrams.freed or 1) / unigrams.discounted(1))


def fit_katz(
    docs: DataFrame,
    *,
    order: int = 3,
    max_discounted: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> KatzModel:
    """Fit a Katz backoff model on all n-grams in the ``text`` column of ``docs``.

    Counts above ``max_discounted`` are not discounted. Null text is treated as empty and duplicate rows
    are counted each time. Empty input produces a model in which every word is out of vocabulary.
    """
    with workspace(docs.sparkSession, "katz-model") as persist:
        vocabulary, tokens = _fit_vocabulary(
            docs.select(F.lit(0).alias("doc_id"), "text"), block_bytes, persist
        )
        longest_ngrams, _ = _count_longest_ngrams(
            tokens.withColumn("trains", F.lit(True)), order, vocabulary.n_parts, persist
        )
        histories, discounts = _fit_lower_orders(
            longest_ngrams, order, vocabulary, max_discounted, persist
        )
    return KatzModel(vocabulary, [*histories, longest_ngrams], discounts)


def score_texts(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the whole ``text`` and is always finite. ``base_score`` is the same
    measure under an add-one smoothed unigram baseline. Null or empty text is scored as a single end marker.
    Rows with null or duplicate ids are preserved, and other columns are ignored.
    """
    with workspace(docs.sparkSession, "katz-scores") as persist:
        tokens = _tokenize(docs, model.vocabulary)
        *histories, longest_ngrams = model.tables
        longest_responses = _ask(
            tokens,
            longest_ngrams,
            len(model.tables),
            model.vocabulary.n_parts,
            _UNSEEN_ENTRY[:1],
        )
        return _score_in_passes(
            tokens,
            longest_responses,
            histories,
            model.discounts,
            model.vocabulary.n_parts,
            persist,
        )


def fit_and_score(
    docs: DataFrame,
    is_train: Column,
    *,
    order: int = 3,
    max_discounted: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Fit on rows where ``is_train`` is true and score all ``docs``, like :func:`fit_katz` then :func:`score_texts`.

    Each text is tokenised once and its highest-order n-grams are shuffled once. The model is then discarded.
    """
    spark = docs.sparkSession
    is_train = F.coalesce(is_train, F.lit(False))
    with workspace(spark, "katz-scores") as persist, workspace(
        spark, "model"
    ) as persist_model:
        vocabulary, train_tokens = _fit_vocabulary(
            docs.filter(is_train), block_bytes, persist_model
        )
        held_out_tokens = _tokenize(docs.filter(~is_train), vocabulary).withColumn(
            "block", -1 - F.col("block")
        )
        tokens = train_tokens.unionByName(held_out_tokens).withColumn(
            "trains", F.col("block") >= 0
        )
        n_parts = vocabulary.n_parts
        with OwnedFolder(spark, new_folder(spark, "longest")) as folder:
            longest_ngrams, responses = _count_longest_ngrams(
                tokens, order, n_parts, lambda df: write_table(df, folder.path)
            )
            longest_responses = persist_model(responses.withColumn("n", F.lit(order)))
            histories, discounts = _fit_lower_orders(
                longest_ngrams,
                order,
                vocabulary,
                max_discounted,
                persist_model,
                folder.remove,
            )
        return _score_in_passes(
            tokens, longest_responses, histories, discounts, n_parts, persist
        )


def _count_longest_ngrams(
    tokens: DataFrame, order: int, n_parts: int, persist: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return highest-order n-gram counts from the blocks flagged ``trains``, and lookup responses for all blocks."""
    if order < 1:
        raise ValueError("order must be positive")

    def emit_ngram_counts(block: Block) -> pa.Table:
        keys = _ngram_keys(block, order, n_parts)
        counts = keys.counts() if order > 1 else keys.sums(unpack(block["words"])[1])
        return keys.parcels(block["block"], counts * block["trains"])

    return tally(
        map_blocks(tokens.drop("ids"), emit_ngram_counts, PAYLOAD_SCHEMA),
        order,
        n_parts,
        persist,
    )


def _fit_lower_orders(
    longest_ngrams: DataFrame,
    order: int,
    vocabulary: Vocabulary,
    max_discounted: int,
    persist: Materializer,
    release_longest: Callable[[], None] = lambda: None,
) -> tuple[list[DataFrame], list[GoodTuring]]:
    """Return the lower-order tables and every order's discounts, releasing ``longest_ngrams`` after its last use."""
    spark = longest_ngrams.sparkSession
    n_parts = vocabulary.n_parts
    n_blocks = vocabulary.n_blocks

    def emit_suffix_counts(partition: Block) -> pa.Table:
        _, *suffix, count = unpack(partition["data"])
        keys = BlockKeys(suffix, n_parts)
        return keys.parcels(partition["block"], keys.sums(count))

    tables, discounts, ngrams = (
        [],
        [_fit_good_turing(longest_ngrams, max_discounted)],
        longest_ngrams,
    )
    for n in range(order - 1, 0, -1):
        with workspace(spark, "counts") as persist_counts:
            histories, suffix_counts = tally(
                map_blocks(ngrams, emit_suffix_counts, PAYLOAD_SCHEMA),
                n,
                n_parts,
                persist_counts,
            )
            discounts.insert(0, _fit_good_turing(histories, max_discounted))
            masses = union_all(
                materialize(
                    pre_aggregate(
                        _backoff_masses(*pass_inputs, *discounts[:2], n_parts),
                        n,
                        n_parts,
                    ),
                    "masses",
                ).read()
                for pass_inputs in zip(
                    _split_into_passes(ngrams, "block", n_blocks),
                    _split_into_passes(suffix_counts, "block", n_blocks),
                )
            )
            release_longest()
            tables.insert(
                0, _with_backoff_masses(histories, masses, n, n_blocks, persist)
            )
            ngrams = histories
    return tables, discounts


def _score_in_passes(
    tokens: DataFrame,
    longest_responses: DataFrame,
    histories: Sequence[DataFrame],
    discounts: Sequence[GoodTuring],
    n_parts: int,
    persist: Materializer,
) -> DataFrame:
    """Score blocks in passes. All share one highest-order lookup, as it has the largest table but small responses."""
    n_blocks, scores = tokens.count(), []
    for blocks, pass_responses in zip(
        _split_into_passes(tokens, "block", n_blocks),
        _split_into_passes(longest_responses, "block", n_blocks),
    ):
        with scratch_scope(tokens.sparkSession):
            lower_responses = [
                _ask(blocks, table, n, n_parts)
                for n, table in enumerate(histories, start=1)
            ]
            scores.append(
                persist(
                    _score_blocks(
                        blocks,
                        union_all([*lower_responses, pass_responses]),
                        discounts,
                        n_parts,
                    )
                )
            )
    return union_all(scores)


def _split_into_passes(
    df: DataFrame, key_column: str, n_blocks: int
) -> list[DataFrame]:
    n_passes = max(1, min(_N_PASSES, n_blocks))
    return [
        df.filter(F.pmod(F.xxhash64(key_column), F.lit(n_passes)) == pass_index)
        for pass_index in range(n_passes)
    ]


def _score_blocks(
    tokens: DataFrame,
    responses: DataFrame,
    discounts: Sequence[GoodTuring],
    n_parts: int,
) -> DataFrame:
    orders = range(1, len(discounts) + 1)
    unigrams = discounts[0]

    def score_block(block: Block, block_responses: pa.Table) -> pa.Table:
        (lengths,) = unpack(block["lengths"])
        entries = [
            _entries_per_token(
                block, n, block_responses.filter(pc.field("n") == n), n_parts
            )
            for n in orders
        ]
        offsets = np.append(0, np.cumsum(lengths))
        # Score in batches to limit memory usage: the recursion holds about a dozen per-token arrays.
        return pa.concat_tables(
            score_batch(
                block["ids"][start:end],
                lengths[start:end],
                [
                    [column[offsets[start] : offsets[end]] for column in columns]
                    for columns in entries
                ],
            )
            for start, end in itertools.pairwise(
                [*range(0, len(lengths), _TEXTS_PER_BATCH), len(lengths)]
            )
        )

    def score_batch(
        ids: pa.Array, lengths: np.ndarray, entries: Sequence[Columns]
    ) -> pa.Table:
        counts = entries[0][0]
        starts = np.cumsum(lengths) - lengths
        baseline_log_probs = np.log10(
            (counts + 1) / (unigrams.n_total + unigrams.n_distinct + 1)
        )
        probabilities, _ = _backoff_probabilities(
            entries, discounts, lengths, orders[-1]
        )
        return pa.table(
            {
                "doc_id": ids,
                "n_tokens": lengths,
                "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                "train_tokens": np.full(len(lengths), unigrams.n_total),
                "base_score": np.add.reduceat(baseline_log_probs, starts),
                "score": np.add.reduceat(np.log10(probabilities), starts),
            }
        )

    id_type = tokens.schema["ids"].dataType.elementType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return map_blocks_with_responses(tokens, responses, score_block, schema)


def _backoff_probabilities(
    entries: Sequence[Columns],
    discounts: Sequence[GoodTuring],
    lengths: np.ndarray,
    n: int,
) -> tuple[np.ndarray, np.ndarray | int]:
    """Return each token's probability given up to n - 1 preceding tokens, and the count of that history.

    If discounting frees no mass for a history, its count is incremented by one so it can still back off.
    """
    counts = entries[n - 1][0]
    discount = discounts[n - 1]
    if n == 1:
        total = discount.n_total + (discount.freed == 0)
        oov_mass = (discount.freed or 1) / _n_unseen_words(discount)
        return (
            np.where(counts > 0, discount.discounted(counts), oov_mass) / total,
            total,
        )
    lower_probs, lower_total = _backoff_probabilities(
        entries, discounts, lengths, n - 1
    )
    # A token's history ends at the previous token. Wrapping around is safe because a block ends with an end marker.
    history_counts, freed, covered = (np.roll(column, 1) for column in entries[n - 2])
    total = history_counts + (freed == 0)
    has_history = history_counts > 0
    has_history[_short_history_tokens(lengths, n)] = False
    backoff_weight = (
        np.where(freed == 0, _MASS_SCALE, freed)
        / total
        / (_MASS_SCALE - covered * has_history / lower_total)
    )
    probabilities = np.where(
        counts > 0, discount.discounted(counts) / total, backoff_weight * lower_probs
    )
    return np.where(has_history, probabilities, lower_probs), total


def _build_word_blocks(docs: DataFrame, block_bytes: int) -> WordBlocks:
    return build_word_blocks(
        docs.select(F.col("doc_id").alias("id"), "text"), pc.ascii_lower, block_bytes
    )


def _fit_vocabulary(
    docs: DataFrame, block_bytes: int, persist: Materializer
) -> tuple[Vocabulary, DataFrame]:
    """Build the vocabulary and return it with the text blocks encoded as word ids."""
    with workspace(docs.sparkSession, "tokens") as persist_tokens:
        words = _build_word_blocks(docs, block_bytes)
        vocabulary = Vocabulary(
            persist(_assign_word_ids(words)), words.n_parts, words.n_blocks, block_bytes
        )
        return vocabulary, persist_tokens(_encode_words(words, vocabulary))


def _tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    with workspace(docs.sparkSession, "tokens") as persist:
        return persist(
            _encode_words(_build_word_blocks(docs, vocabulary.block_bytes), vocabulary)
        )


def _assign_word_ids(words: WordBlocks) -> DataFrame:
    """Assign word ids starting at 1. Frequent words get smaller ids, which pack into fewer bytes."""
    n_parts = words.n_parts

    def emit_word_counts(block: Block) -> pa.Table:
        hashes, counts = unpack(block["words"])
        keys = BlockKeys([hashes], n_parts)
        return keys.parcels(block["block"], keys.sums(counts))

    def assign_ids(partition_id: int, columns: Columns) -> Columns:
        hashes, counts = columns
        return [
            hashes[np.lexsort((hashes, -counts))],
            1 + partition_id + n_parts * np.arange(len(hashes)),
        ]

    return sum_by_key(
        map_blocks(
            words.rows.select("block", "words"), emit_word_counts, PAYLOAD_SCHEMA
        ),
        1,
        n_parts,
        assign_ids,
    )


def _encode_words(words: WordBlocks, vocabulary: Vocabulary) -> DataFrame:
    """Replace each hash in the blocks' ``words`` column with its vocabulary id, or 0 if out of vocabulary."""
    n_parts = vocabulary.n_parts

    def build_keys(block: Block) -> BlockKeys:
        return BlockKeys(unpack(block["words"])[:1], n_parts)

    def encode_block(block: Block, responses: pa.Table) -> pa.Table:
        encoded_words = pack(
            [build_keys(block).per_row(*answered(responses)), unpack(block["words"])[1]]
        )
        doc_ids = pa.ListArray.from_arrays([0, len(block["ids"])], block["ids"])
        return pa.table(
            {name: [value] for name, value in block.items()}
            | {"ids": doc_ids, "words": [encoded_words]}
        )

    requests = map_blocks(
        words.rows.select("block", "words"),
        lambda block: build_keys(block).parcels(block["block"]),
        PAYLOAD_SCHEMA,
    )
    return map_blocks_with_responses(
        words.rows,
        look_up(requests, vocabulary.table, (0,), n_parts),
        encode_block,
        words.rows.schema.toDDL(),
    )


def _ngram_keys(block: Block, n: int, n_parts: int) -> BlockKeys:
    """Build keys for the n-gram ending at each token, or for the block's distinct words if n is 1."""
    word_ids, _ = unpack(block["words"])
    if n == 1:
        return BlockKeys([word_ids], n_parts)
    (word_indices,), (lengths,) = unpack(block["data"]), unpack(block["lengths"])
    columns = [word_ids.take(word_indices)]
    for lag in range(1, n):
        columns.insert(0, np.roll(columns[-1], lag))
        columns[0][_short_history_tokens(lengths, lag + 1)] = 0
    return BlockKeys(columns, n_parts)


def _short_history_tokens(lengths: np.ndarray, n: int) -> np.ndarray:
    """Return indices of tokens with a history shorter than n - 1, counting the previous text's end marker."""
    n_short = lengths.clip(max=max(n - 2, 0))
    return np.repeat(np.cumsum(lengths) - lengths, n_short) + positions_in_runs(n_short)


def _fit_good_turing(counts: DataFrame, max_discounted: int) -> GoodTuring:
    if max_discounted < 1:
        raise ValueError("max_discounted must be positive")

    def build_count_histogram(partition: Block) -> pa.Table:
        first_ids, *_, ngram_counts = unpack(partition["data"])
        unpadded_counts = ngram_counts * (first_ids > 0)
        capped_counts = np.minimum(unpadded_counts, max_discounted + 2)
        n_grams = np.bincount(capped_counts)
        n_tokens = np.bincount(capped_counts, unpadded_counts).astype(np.int64)
        return pa.table(
            {"r": np.arange(len(n_grams)), "n_grams": n_grams, "n_tokens": n_tokens}
        )[1:]

    histograms = map_blocks(
        counts, build_count_histogram, "r long, n_grams long, n_tokens long"
    )
    rows = (
        histograms.groupBy("r")
        .agg(*(F.sum(name).alias(name) for name in ("n_grams", "n_tokens")))
        .collect()
    )
    return GoodTuring.estimate(
        {row.r: row.n_grams for row in rows},
        sum(row.n_tokens for row in rows),
        max_discounted,
    )


def _backoff_masses(
    ngrams: DataFrame,
    suffix_counts: DataFrame,
    lower_discount: GoodTuring,
    discount: GoodTuring,
    n_parts: int,
) -> DataFrame:
    """Build payloads keyed by the histories of ``ngrams``, with a zero count and the freed and covered masses."""

    def emit_masses(partition: Block, responses: pa.Table) -> pa.Table:
        *word_ids, count = unpack(partition["data"])
        suffix_count = BlockKeys(word_ids[1:], n_parts).per_row(
            *answered(responses) or [count]
        )
        freed = discount.cut(count)
        covered = _MASS_SCALE * suffix_count - lower_discount.cut(suffix_count)
        keys = BlockKeys(word_ids[:-1], n_parts)
        return keys.parcels(
            partition["block"],
            np.zeros_like(keys.columns[0]),
            keys.sums(freed),
            keys.sums(covered),
        )

    return map_blocks_with_responses(ngrams, suffix_counts, emit_masses, PAYLOAD_SCHEMA)


def _with_backoff_masses(
    histories: DataFrame,
    masses: DataFrame,
    n: int,
    n_blocks: int,
    persist: Materializer,
) -> DataFrame:
    """Combine each n-gram's count with its freed and covered masses."""

    def emit_counts(partition: Block) -> pa.Table:
        columns = unpack(partition["data"])
        zeros = np.zeros_like(columns[0])
        return pa.table(
            {
                "block": [-1],
                "part": [partition["block"]],
                "data": [pack([*columns, zeros, zeros], True)],
            }
        )

    return union_all(
        persist(
            sum_by_partition(
                payloads.unionByName(
                    map_blocks(partitions, emit_counts, PAYLOAD_SCHEMA)
                ),
                n,
            )
        )
        for payloads, partitions in zip(
            _split_into_passes(masses, "part", n_blocks),
            _split_into_passes(histories, "block", n_blocks),
        )
    )


def _ask(
    tokens: DataFrame,
    table: DataFrame,
    n: int,
    n_parts: int,
    default_entry: tuple[int, ...] = _UNSEEN_ENTRY,
) -> DataFrame:
    projected = tokens.select("block", "words", *(["data", "lengths"] if n > 1 else []))
    requests = map_blocks(
        projected,
        lambda block: _ngram_keys(block, n, n_parts).parcels(block["block"]),
        PAYLOAD_SCHEMA,
    )
    return look_up(requests, table, default_entry, n_parts).withColumn("n", F.lit(n))


def _entries_per_token(
    block: Block, n: int, responses: pa.Table, n_parts: int
) -> Columns:
    """Return the model entry for the n-gram ending at each token, with zeros for unseen n-grams."""
    keys = _ngram_keys(block, n, n_parts)
    key_indices = keys.per_row(np.arange(len(keys.columns[0])))
    if n == 1:
        key_indices = key_indices.take(*unpack(block["data"]))
    return [values.take(key_indices) for values in answered(responses)]
