"""Near-duplicate detection by weighted MinHash over TF-IDF shingles.

Texts that match on a band of samples share an LSH **bucket**. Two texts in a bucket are **linked** if
their exact weighted Jaccard similarity reaches the threshold, and a duplicate **class** is a connected
component of the resulting graph. Buckets are never capped or exploded into all pairs:

1. Exact duplicates are collapsed into one text up front.
2. Every bucket member is compared with the bucket's leader, which links a cluster of any size in linear time.
3. Members still outside the leader's class are compared with the rest of the bucket, in tiles of
   bounded size that emit only the links that merge classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backspool.llm.arrays import run_indices
from backspool.llm.blocks import BLOCK_BYTES
from backspool.llm.columns import indices, text_digest, unwrap_rows, wrap_rows
from backspool.llm.components import connected_components
from backspool.llm.shingles import ShingleVector, tfidf_vectors, weighted_jaccard
from backspool.llm.weighted_minhash import band_keys, weighted_samples
from backspool.llm.workspace import workspace
from backspool.sources.scratch import materialize_lookup_table, materialize

# Weights are single-precision, so a similarity that is exactly the threshold may be computed just below it.
_EPSILON = 1e-9


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings. With the default bands, a pair at the threshold is missed once in 14,000 times.

    ``idf_floor`` is the weight of a shingle found in every document, versus about 1 for a unique one.
    Without a floor, the shingles of a heavily duplicated page would be down-weighted until edits
    dominated the comparison of its near-duplicates. ``tile_bytes`` limits the size of each side of a tile.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 24
    band_samples: int = 5
    idf_floor: float = 0.5
    seed: int = 0
    block_bytes: int = BLOCK_BYTES
    tile_bytes: int = 1 << 20

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 <= self.idf_floor <= 1):
            raise ValueError("threshold must be in (0, 1] and idf_floor in [0, 1]")
        if (
            min(
                self.shingle_words,
                self.n_bands,
                self.band_samples,
                self.block_bytes,
                self.tile_bytes,
            )
            < 1
        ):
            raise ValueError("sizes must be positive")


def near_duplicate_classes(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the smallest id in its class) and ``class_size`` in rows.

    Words are lowercased for comparison. A text with no words matches only its exact duplicates, and null
    text is treated as empty. Duplicate rows count like any other duplicates. Rows with a null id are
    included, but ``class_id`` is null only if the class has no other id. Other columns are ignored.
    """
    members = _assign_classes(docs, settings)
    return members.select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` in each class, with all its columns.

    If that row is repeated, only one copy is kept. See :func:`near_duplicate_classes` for edge cases.
    """
    members = _assign_classes(docs, settings)
    is_first = (F.col("digest") == F.col("first.digest")) & F.col("doc_id").eqNullSafe(
        F.col("first.doc_id")
    )
    key = F.struct(F.col("doc_id"), F.col("digest")).alias("key")
    keyed = wrap_rows(docs, doc_id=F.col("doc_id"), digest=text_digest()).select(
        "row", key
    )
    return unwrap_rows(
        keyed.dropDuplicates(["key"]).join(
            members.where(is_first).select(key), "key", "left_semi"
        )
    )


def _assign_classes(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return each row's ``doc_id`` and ``digest``, with the ``first`` member and the size of its class."""
    spark = docs.sparkSession
    threshold = settings.threshold - _EPSILON
    with workspace(spark, "near-duplicates") as persist:
        with workspace(spark, "vectors") as persist_vectors:
            vectors = persist_vectors(
                tfidf_vectors(
                    docs,
                    settings.shingle_words,
                    settings.idf_floor,
                    threshold,
                    settings.block_bytes,
                )
            )
        non_leaders = _non_leader_members(
            materialize(_lsh_buckets(vectors, settings), "buckets").read()
        )
        roots = connected_components(_links_to_leaders(non_leaders, vectors, threshold))
        links = materialize(
            _links_in_tiles(
                _build_comparison_tiles(non_leaders, roots, settings.tile_bytes),
                vectors,
                threshold,
            ),
            "links",
        )
        if links.n_rows:
            roots = connected_components(roots.union(links.read()))
        members = materialize(
            _with_root(docs.select("doc_id", text_digest().alias("digest")), roots),
            "members",
        ).read()
        first_member = F.min(
            F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
        )
        classes = members.groupBy("root").agg(
            first_member.alias("first"), F.count("*").alias("class_size")
        )
        return persist(
            members.join(materialize_lookup_table(classes, "classes"), "root").drop(
                "root"
            )
        )


def _with_root(
    df: DataFrame, roots: DataFrame, node_col: str = "digest", root_col: str = "root"
) -> DataFrame:
    return df.join(roots.toDF(node_col, root_col), node_col, "left").withColumn(
        root_col, F.coalesce(root_col, node_col)
    )


def _lsh_buckets(vectors: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return one row per text and band, with the vector's size and the share of weight unique to it (``oddness``)."""

    def compute_band_keys(row: dict) -> np.ndarray:
        elements, weights, _ = ShingleVector.of(row)
        if row["private"] > 0:
            # Represent all shingles unique to this text by a single unique element; this preserves similarities.
            elements = np.append(elements, np.frombuffer(row["digest"], np.uint64, 1))
            weights = np.append(weights, np.float32(row["private"]))
        signature = weighted_samples(
            elements, weights, settings.n_bands * settings.band_samples, settings.seed
        )
        return band_keys(signature, settings.n_bands)

    @F.arrow_udf("array<long>")
    def band_keys_udf(rows: pa.Array) -> pa.Array:
        return pa.array(
            [compute_band_keys(row.as_py()) for row in rows], pa.list_(pa.int64())
        )

    return vectors.select(
        "digest",
        (F.length("shingles") + F.length("weights")).alias("n_bytes"),
        (F.col("private") / F.col("total")).alias("oddness"),
        F.explode_outer(band_keys_udf(F.struct("*"))).alias("bucket"),
    )


def _non_leader_members(buckets: DataFrame) -> DataFrame:
    """Return the members of each bucket except its ``leader``, the text with the lowest share of unique weight."""
    leaders = (
        buckets.groupBy("bucket")
        .agg(
            F.min(F.struct("oddness", "digest"))["digest"].alias("leader"),
            F.count("*").alias("n_members"),
        )
        .where("n_members > 1")
        .drop("n_members")
    )
    non_leaders = buckets.join(
        materialize_lookup_table(leaders, "leaders"), "bucket"
    ).where("digest != leader")
    return materialize(non_leaders.drop("oddness"), "followers").read()


def _links_to_leaders(
    non_leaders: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["own"], batch["leading"])
            is_match = [
                weighted_jaccard(
                    ShingleVector.of(a.as_py()), ShingleVector.of(b.as_py())
                )
                >= threshold
                for a, b in pairs
            ]
            yield batch.select(["digest", "leader"]).filter(
                pa.array(is_match, pa.bool_())
            )

    packed = vectors.select("digest", F.struct("shingles", "weights", "total"))
    pairs = non_leaders.select("digest", "leader").distinct()
    pair_vectors = pairs.join(packed.toDF("leader", "leading"), "leader").join(
        packed.toDF("digest", "own"), "digest"
    )
    return pair_vectors.mapInArrow(filter_similar_pairs, "digest binary, leader binary")


def _build_comparison_tiles(
    non_leaders: DataFrame, roots: DataFrame, tile_bytes: int
) -> DataFrame:
    """Hash-partition each bucket that still spans several classes into a grid of comparison tiles.

    Each unmatched member (one outside the leader's class) is assigned a row and is a ``probe`` in all its
    tiles. Every member is assigned a column and is a ``target`` in all its tiles. Each unmatched member
    is therefore paired with each member in exactly one tile.
    """

    def count_partitions(n_bytes: Column) -> Column:
        return F.ceil(F.sum(n_bytes) / tile_bytes).cast("int")

    def make_tile_key(row: Column, column: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"))

    with_roots = _with_root(
        _with_root(non_leaders, roots), roots, "leader", "leading_root"
    )
    flagged = with_roots.select(
        "bucket", "digest", "root", "n_bytes", F.expr("root != leading_root AS stray")
    )
    members = materialize(flagged, "strays").read()
    is_unmatched = F.col("stray")
    grids = (
        members.groupBy("bucket")
        .agg(
            count_partitions(F.when(is_unmatched, F.col("n_bytes"))).alias("n_rows"),
            count_partitions(F.col("n_bytes")).alias("n_columns"),
            (F.min("root") != F.max("root")).alias("unsettled"),
        )
        .where("unsettled")
    )
    row = F.pmod(F.hash("digest"), "n_rows")
    column = F.pmod(F.hash("digest"), "n_columns")
    row_tiles = F.transform(
        indices(F.when(is_unmatched, F.col("n_columns"))),
        lambda i: make_tile_key(row, i),
    )
    column_tiles = F.transform(
        indices(F.col("n_rows")), lambda i: make_tile_key(i, column)
    )
    return (
        members.join(materialize_lookup_table(grids, "grids"), "bucket")
        .withColumn("tile", F.explode(F.array_union(row_tiles, column_tiles)))
        .select(
            "bucket",
            "tile.*",
            "digest",
            "root",
            (is_unmatched & (F.col("tile.row") == row)).alias("probe"),
            (F.col("tile.column") == column).alias("target"),
        )
    )


def _links_in_tiles(
    tiles: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return the root pairs of classes linked within a tile. Each tile emits fewer pairs than it has members."""

    def merge_classes(tile: pa.Table) -> pa.Table:
        members = [
            ShingleVector.of(row)
            for row in tile.select(["shingles", "weights", "total"]).to_pylist()
        ]
        member_ids = run_indices(np.array([len(member.shingles) for member in members]))
        codes, unique_shingles = pd.factorize(
            np.concatenate([member.shingles for member in members])
        )
        weights = np.concatenate([member.weights for member in members])
        totals = tile["total"].to_numpy()
        is_target = tile["target"].to_numpy()
        classes, roots = pd.factorize(tile["root"].to_numpy())
        links = []
        for probe in np.flatnonzero(tile["probe"].to_numpy()):
            is_candidate = is_target & (classes != classes[probe])
            if not is_candidate.any():
                continue
            probe_weights = np.zeros(len(unique_shingles), np.float32)
            probe_weights[codes[member_ids == probe]] = members[probe].weights
            overlap = np.bincount(member_ids, np.minimum(probe_weights[codes], weights))
            matched = np.unique(
                classes[
                    is_candidate
                    & (overlap >= threshold * (totals + totals[probe] - overlap))
                ]
            )
            links += [(roots[classes[probe]], roots[other]) for other in matched]
            classes[np.isin(classes, matched)] = classes[probe]
        return pa.table(
            [pa.array([link[end] for link in links], pa.binary()) for end in (0, 1)],
            ["node", "root"],
        )

    tile_vectors = tiles.join(vectors, "digest")
    return tile_vectors.groupBy("bucket", "row", "column").applyInArrow(
        merge_classes, "node binary, root binary"
    )
