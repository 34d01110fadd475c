"""Tests for the external shuffle that distributes documents into shards."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from backspool.llm.__main__ import main
from backspool.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.builders import values
from tests.llm.texts import EDGE_CASE_ROWS, assert_matches_sql, documents


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(
        "".join(fisher_yates(list("abc"), rng)) for _ in range(6000)
    )
    assert list(permutation_counts.values()) == [pytest.approx(1000, abs=100)] * 6


def test_shards_are_balanced_contiguous_and_independent_of_partitioning(spark, folder):
    docs = documents(
        spark,
        map(str, range(300)),
        [*EDGE_CASE_ROWS, *[(7, "a much repeated row", None, None)] * 200],
    )
    written_df = write_shards(docs.withColumn("slot", docs["lang"]), folder, 7)
    assignments = values(written_df, "shard", "slot", "doc_id", "text")
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(7) for slot in range(72 + (shard < 4))
    ]
    assert values(written_df, "doc_id", "text", "row.mine") == values(
        docs, "doc_id", "text", "row.mine"
    )
    reshuffled_df = shuffle_into_shards(
        docs.withColumn("slot", docs["lang"]).repartition(3), 7
    )
    assert values(reshuffled_df, "shard", "slot", "doc_id", "text") == assignments
    assert (
        min(
            Counter(
                shard
                for shard, _, _, text in assignments
                if text == "a much repeated row"
            ).values()
        )
        > 12
    )


def test_order_matches_reference_shuffle_with_buckets_sized_for_wide_rows(spark):
    docs = spark.range(300).selectExpr(
        "id AS doc_id", "'short' AS text", "repeat('x', 9000) AS html"
    )
    rows = values(
        docs.selectExpr("doc_id", "string(struct(*)) AS row"),
        "xxhash64(3, row)",
        "doc_id",
        "length(row)",
    )
    n_buckets, expected = math.ceil(sum(size + 256 for *_, size in rows) / 2000), []
    assert n_buckets > 1024
    for bucket in range(n_buckets):
        bucket_doc_ids = [
            doc_id for row_hash, doc_id, _ in rows if row_hash % n_buckets == bucket
        ]
        expected += fisher_yates(bucket_doc_ids, np.random.default_rng([3, bucket]))
    shuffled_df = shuffle_into_shards(docs, 4, seed=3, bucket_bytes=2000)
    assert values(shuffled_df, "shard", "slot", "doc_id") == [
        (*divmod(i, 75), n) for i, n in enumerate(expected)
    ]


def test_order_is_uncorrelated_with_ids_and_across_seeds(spark):
    docs = documents(spark, ["same"] * 600)
    shuffled_dfs = (shuffle_into_shards(docs, 2, seed=seed) for seed in (0, -1))
    orderings = [
        [row[2] for row in values(df, "shard", "slot", "doc_id")] for df in shuffled_dfs
    ]
    assert np.abs(np.corrcoef([range(600), *orderings]) - np.eye(3)).max() < 0.15


@pytest.mark.parametrize("n_rows", [0, 2])
def test_fewer_rows_than_shards(spark, folder, n_rows):
    assert (
        values(
            write_shards(documents(spark, "x" * n_rows), folder, 24), "shard", "slot"
        )
        == [(0, 0), (1, 0)][:n_rows]
    )


def test_cli_manifest_matches_written_shards(spark, sample_dir, folder):
    main(
        [
            "shard_documents",
            "--data",
            sample_dir,
            "--output",
            f"{folder}/list",
            "--shards",
            f"{folder}/shards",
        ]
    )
    manifest, shards = (
        spark.read.parquet(f"{folder}/{name}") for name in ("list", "shards")
    )
    assert_matches_sql(manifest, "document_sizes.sql", sample_dir)
    checksums = [
        (*position, zlib.crc32(text.encode()))
        for *position, text in values(shards, "shard", "slot", "text")
    ]
    assert values(manifest, "shard", "slot", "text_crc32") == checksums
