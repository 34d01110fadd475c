"""Tests for column packing, key grouping and connected components."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from backspool.llm import blocks
from backspool.llm.arrays import rebatch_by_bytes, split_words
from backspool.llm.blocks import (
    PAYLOAD_SCHEMA,
    BlockKeys,
    sum_by_key,
    answered,
    map_blocks,
    look_up,
    map_blocks_with_responses,
)
from backspool.llm.components import connected_components
from backspool.llm.packing import pack, unpack, unpack_all
from tests.builders import table, values


@settings(deadline=None)
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1)),
    st.lists(st.floats(allow_nan=False)),
    st.booleans(),
)
def test_packing_round_trips(integers, floats, ascending):
    columns = [np.array(integers, np.int64), np.array(floats), np.zeros(3, np.int64)]
    assert [column.tolist() for column in unpack(pack(columns, ascending))] == [
        integers,
        floats,
        [0, 0, 0],
    ]


@pytest.mark.parametrize(
    ("n_rows", "n_parts"), [(0, 8), (1, 1), (500, 8), (100_000, 100), (100_000, 2**22)]
)
def test_key_grouping_is_exact_despite_rank_collisions(n_rows, n_parts):
    rng = np.random.default_rng(0)
    columns = [rng.zipf(1.5, n_rows), -rng.zipf(1.2, n_rows)]
    keys = BlockKeys(columns, n_parts)
    distinct_keys = list(zip(*(column.tolist() for column in keys.columns)))
    assert sorted(zip(distinct_keys, keys.counts())) == sorted(
        Counter(zip(*(column.tolist() for column in columns))).items()
    )
    assert keys.per_row(keys.columns[1]).tolist() == columns[1].tolist()


def test_key_partitioning_is_consistent_across_blocks():
    def get_partition_by_key(keys: range) -> dict[int, int]:
        payloads = BlockKeys([np.array(keys)], 7).parcels(0)
        return {
            key: partition.as_py()
            for partition, data in zip(payloads["part"], payloads["data"])
            for key in unpack_all([data])[0]
        }

    assert (
        get_partition_by_key(range(40, 60)).items()
        <= get_partition_by_key(range(1000)).items()
    )


@pytest.mark.parametrize("n_parts", [110, 110_000, 20_000_000])
def test_block_fan_out_is_bounded(n_parts):
    payloads = BlockKeys([np.arange(200_000)], n_parts).parcels(0)
    assert 100 < payloads.num_rows <= blocks.MAX_FAN_OUT
    assert sorted(unpack_all(payloads["data"])[0]) == list(range(200_000))


def test_aggregation_and_lookup_with_two_stage_shuffle(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", 3)
    blocks_df = spark.range(1, 13, numPartitions=2).toDF("block")
    n_partitions = 20

    def make_multiples(block, stop=200):
        return BlockKeys([np.arange(0, stop, block["block"])], n_partitions)

    def count_keys(block):
        return make_multiples(block).parcels(
            block["block"], make_multiples(block).counts()
        )

    def read_responses(block, responses):
        return pa.table(
            {
                "block": [block["block"]],
                "found": [make_multiples(block, 230).per_row(*answered(responses))],
            }
        )

    sums_df = sum_by_key(
        map_blocks(blocks_df, count_keys, PAYLOAD_SCHEMA), 1, n_partitions
    )
    requests_df = map_blocks(
        blocks_df,
        lambda block: make_multiples(block, 230).parcels(block["block"]),
        PAYLOAD_SCHEMA,
    )
    result_df = map_blocks_with_responses(
        blocks_df,
        look_up(requests_df, sums_df, (-1,), n_partitions),
        read_responses,
        "block long, found array<long>",
    )
    n_divisors = [
        sum(n % divisor == 0 for divisor in range(1, 13)) for n in range(200)
    ] + [-1] * 30
    assert values(result_df) == [(block, n_divisors[::block]) for block in range(1, 13)]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aé \t\n\x0b\xa0")), st.integers(1, 300))
def test_rebatching_and_tokenization_preserve_all_words(texts, max_bytes):
    batches = pa.table({"text": pa.array(texts, pa.string())}).to_batches(3)
    actual = []
    for batch in rebatch_by_bytes(batches, "text", max_bytes):
        words = split_words(batch["text"])
        actual += [
            words.vocabulary.take(word_ids).to_pylist()
            for word_ids in np.split(words.index, np.cumsum(words.per_text)[:-1])
        ]
    assert actual == [
        [word.decode() for word in (text or "").encode().split()] for text in texts
    ]


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    chain = np.random.default_rng(0).permutation(40).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 130)),
        (7, 7),
        (500, 500),
    ]
    roots_df = connected_components(table(spark, "a BIGINT, b BIGINT", edges))
    assert values(roots_df) == [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in [*range(101, 130), 999]),
    ]
