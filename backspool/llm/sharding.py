"""Shuffle a corpus into shards with a two-pass external shuffle.

The first pass uses a seeded hash to partition records into buckets that fit in memory. The second
shuffles each bucket with Fisher-Yates. Concatenating the buckets gives a uniformly random permutation
of the corpus, which is split into shards whose row counts differ by at most one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backspool.llm.columns import indices, unwrap_rows, wrap_rows
from backspool.llm.workspace import workspace
from backspool.operators.running import with_preceding_aggregates
from backspool.sources.scratch import materialize

# Use at least this many buckets, even for a small corpus, so the order does not depend on cluster size.
_MIN_BUCKETS = 1024
# Estimated per-record overhead, added to the length of the row cast to a string.
_ROW_BYTES = 256
# Duplicates of a row are numbered in runs of this length to limit the size of the exploded arrays.
_RUN_LENGTH = 4096


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, *, seed: int = 0, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Assign each row of ``docs`` a ``shard`` and a ``slot`` within it, numbered consecutively from 0.

    The result depends on the rows and the seed, not on how the input is partitioned. Rows with null ids
    or texts are shuffled like any others, and duplicate rows are placed independently. With fewer rows
    than shards, the last shards are empty. Existing ``shard`` and ``slot`` columns are replaced.
    All columns count towards ``bucket_bytes``, so wide rows produce more buckets rather than larger ones.
    """
    if n_shards < 1 or bucket_bytes < 1:
        raise ValueError("n_shards and bucket_bytes must be positive")
    row_string = F.col("row").cast("string")
    records = wrap_rows(docs).withColumn("key", F.xxhash64(F.lit(seed), row_string))
    n_bytes = F.octet_length(row_string) + _ROW_BYTES
    with workspace(docs.sparkSession, "buckets") as persist:
        key_stats = records.groupBy("key").agg(
            F.count("*").alias("n"), F.sum(n_bytes).alias("n_bytes")
        )
        n_rows, n_keys, total_bytes = (
            key_stats.agg(F.sum("n"), F.count("*"), F.sum("n_bytes")).fillna(0).first()
        )
        if n_keys < n_rows:
            records = _rekey_duplicates(records)
        n_buckets = max(_MIN_BUCKETS, math.ceil(total_bytes / bucket_bytes))
        bucketed = records.withColumn("bucket", F.pmod("key", F.lit(n_buckets)))
        offsets = persist(_bucket_offsets(bucketed))

    def shuffle_bucket(bucket: pa.Table, bucket_offset: pa.Table) -> pa.Table:
        rng = np.random.default_rng([seed % 2**64, bucket_offset["bucket"][0].as_py()])
        # Input row order is not guaranteed, so sort first to make task retries deterministic.
        order = fisher_yates(np.argsort(bucket["key"].to_numpy()).tolist(), rng)
        shard, slot = _assign_shard_slots(
            bucket_offset["offset"][0].as_py() + np.arange(len(order)), n_rows, n_shards
        )
        return pa.table(
            {
                "row": bucket["row"].take(order),
                "shard": shard.astype(np.int32),
                "slot": slot,
            }
        )

    schema = (
        StructType([records.schema["row"]]).add("shard", "integer").add("slot", "long")
    )
    shuffled = (
        bucketed.groupBy("bucket")
        .cogroup(offsets.groupBy("bucket"))
        .applyInArrow(shuffle_bucket, schema)
    )
    return unwrap_rows(shuffled, "shard", "slot")


def write_shards(
    docs: DataFrame, path: str, n_shards: int, *, seed: int = 0
) -> DataFrame:
    """Write the output of :func:`shuffle_into_shards` to the new directory ``path`` and read it back.

    The output is partitioned into ``shard=N`` directories, and each file is sorted by ``slot``.
    """
    shuffled = shuffle_into_shards(docs, n_shards, seed=seed)
    shuffled.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)


def fisher_yates(items: list, rng: np.random.Generator) -> list:
    """Shuffle ``items`` in place, uniformly at random, and return the list."""
    swap_indices = rng.integers(np.arange(len(items)) + 1).tolist()
    for i in range(len(items) - 1, 0, -1):
        items[i], items[swap_indices[i]] = items[swap_indices[i]], items[i]
    return items


def _rekey_duplicates(records: DataFrame) -> DataFrame:
    """Assign a separate key to each duplicate of a row. Duplicates are counted before the shuffle."""
    # Group by both serializations: the string cast conflates null with "null", and JSON drops microseconds.
    row_counts = records.groupBy("key", F.md5(F.to_json("row"))).agg(
        F.first("row").alias("row"), F.count("*").alias("n")
    )
    runs = row_counts.withColumn(
        "run", F.explode(indices(F.ceil(F.col("n") / _RUN_LENGTH)))
    )
    copies = runs.withColumn(
        "copy",
        F.explode(
            indices(
                F.least(F.col("n") - F.col("run") * _RUN_LENGTH, F.lit(_RUN_LENGTH))
            )
        ),
    )
    return copies.select("row", F.xxhash64("key", "run", "copy").alias("key"))


def _bucket_offsets(bucketed: DataFrame) -> DataFrame:
    """Return each bucket's offset: the total row count of the preceding buckets."""
    sizes = materialize(
        bucketed.groupBy("bucket").count().withColumn("corpus", F.lit(0)), "sizes"
    ).read()
    offsets = with_preceding_aggregates(
        sizes,
        ["corpus"],
        "bucket",
        F.shiftright("bucket", 12),
        sums={"offset": "count"},
    )
    return offsets.select("bucket", "offset")


def _assign_shard_slots(
    positions: np.ndarray, n_rows: int, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map global row positions to shards and slots. Remainder rows go to the first shards."""
    base_size, remainder = divmod(n_rows, n_shards)
    shard = np.maximum(
        positions // (base_size + 1), (positions - remainder) // max(base_size, 1)
    )
    return shard, positions - shard * base_size - np.minimum(shard, remainder)
