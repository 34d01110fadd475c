"""SpotSigs document fingerprinting (Theobald, Siddharth and Paepcke, 2008) using only DataFrame operations.

Stop words are frequent in prose but rare in menus and adverts. A **signature** is therefore extracted at
each stop word, the **anchor**, and consists of that word and a short chain of the content words after it.
A text's **fingerprint** is the set of its signatures, and fingerprints are compared by Jaccard similarity.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backspool.llm.columns import indices, let, text_or_empty
from backspool.llm.components import connected_components, with_root
from backspool.llm.hot_keys import MAX_ROWS_PER_KEY, salted_join
from backspool.llm.lexicon import COMMON_WORDS
from backspool.llm.workspace import workspace
from backspool.operators.rows import union_all
from backspool.sources.scratch import materialize_lookup_table, materialize

_EPSILON = 1e-9
# Number of 64-bit words in a sketch.
_SKETCH_WORDS = 4


@dataclass(frozen=True)
class SpotSigs:
    """Signature extractor. A chain is ``chain_length`` content words, taking every ``spot_distance``-th after the anchor."""

    anchors: Sequence[str] = COMMON_WORDS
    chain_length: int = 2
    spot_distance: int = 1

    def __post_init__(self) -> None:
        if not self.anchors or self.chain_length < 1 or self.spot_distance < 1:
            raise ValueError(
                "give some anchors, and a positive chain_length and spot_distance"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the distinct signature hashes of the full text, in ascending order.

        Case and punctuation are ignored, and chains are truncated at the end of the text. If no anchor
        precedes a content word, every word is treated as an anchor. A text without words is hashed as a
        single signature, and a null or empty text has no signatures.
        """

        def extract_signatures(words: Column) -> Column:
            def apply_fallbacks(spot_signatures: Column) -> Column:
                shingle_hashes = F.transform(
                    words,
                    lambda _, i: F.xxhash64(
                        F.slice(words, i + 1, self.chain_length + 1)
                    ),
                )
                text_hash = F.filter(
                    F.array(F.xxhash64(text)), lambda _: text_or_empty(text) != ""
                )
                return (
                    F.when(F.size(spot_signatures) > 0, spot_signatures)
                    .when(F.size(words) > 0, shingle_hashes)
                    .otherwise(text_hash)
                )

            return let(self._spots(words), apply_fallbacks)

        words = F.regexp_extract_all(
            F.lower(text_or_empty(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
        )
        return F.sort_array(F.array_distinct(let(words, extract_signatures)))

    def _spots(self, words: Column) -> Column:
        def build_signatures(anchor_markers: Column) -> Column:
            anchor_positions = F.filter(anchor_markers, lambda position: position >= 0)
            return let(
                F.filter(words, lambda _, i: anchor_markers[i] < 0),
                lambda content_words: hash_chains(anchor_positions, content_words),
            )

        def hash_chains(anchor_positions: Column, content_words: Column) -> Column:
            def hash_chain(position: Column, n_anchors_before: Column) -> Column:
                chain_start = position - n_anchors_before
                offsets = range(
                    self.spot_distance - 1,
                    self.chain_length * self.spot_distance,
                    self.spot_distance,
                )
                chain = [
                    F.get(content_words, chain_start + offset) for offset in offsets
                ]
                return F.when(
                    chain_start + offsets[0] < F.size(content_words),
                    F.xxhash64(words[position], *chain),
                )

            return F.array_compact(F.transform(anchor_positions, hash_chain))

        return let(
            F.transform(
                words, lambda word, i: F.when(word.isin(*self.anchors), i).otherwise(-1)
            ),
            build_signatures,
        )


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a string of sixteen hexadecimal digits per signature."""
    return F.array_join(
        F.transform(fingerprint, lambda signature: F.lpad(F.hex(signature), 16, "0")),
        "",
    )


def length_partition(fingerprint: Column, threshold: float) -> Column:
    """Return the length partition, which differs by at most one between fingerprints whose similarity can reach ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    width = max(-math.log(threshold), 0.01) * (1 + _EPSILON)
    return F.floor(F.log(F.greatest(F.size(fingerprint), F.lit(1))) / width).cast("int")


def likeness(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1 if both are empty.

    If their lengths alone rule out reaching ``threshold``, skip the set comparison and return 0.
    """
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))
    jaccard = let(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (min_size + max_size - overlap),
    )
    return (
        F.when(max_size == 0, 1.0)
        .when(min_size < (threshold - _EPSILON) * max_size, 0.0)
        .otherwise(jaccard)
    )


class Matches(NamedTuple):
    """``members`` has each row's ``doc_id`` and ``class_id``, the minimum id with the same fingerprint.

    ``links`` has one row of ``class_id``, ``other_class_id`` and ``likeness`` per pair of similar classes.
    """

    members: DataFrame
    links: DataFrame


def match_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    spotsigs: SpotSigs = SpotSigs(),
    *,
    list_rows: int = MAX_ROWS_PER_KEY,
) -> Matches:
    """Run an exact similarity join to find the fingerprint pairs with Jaccard similarity of at least ``threshold``.

    Identical fingerprints are first deduplicated into one class. Classes are then compared only within the
    same or adjacent length partitions, and joined only on their rarest signatures, of which similar sets must
    share one (prefix filtering). A posting list of more than ``list_rows`` classes is split across several join
    keys. A cluster of near-duplicates produces a link for every pair; :func:`group_documents` merges such a
    cluster without enumerating the pairs.

    Null and empty texts form one class with no links. Rows with null or duplicate ids are all preserved in
    ``members``, and other columns are ignored.
    """
    with workspace(docs.sparkSession, "spotsigs") as persist:
        members, sets = _deduplicate_fingerprints(docs, spotsigs)
        index = _SignatureIndex.of(sets, threshold, list_rows)
        links = index.verified(
            index.candidates(index.profiles.selectExpr("*", "node AS root"))
        )
        members = salted_join(
            members, sets.select("key", "class_id", "count"), "key", list_rows
        )
        return Matches(
            persist(members.select("doc_id", "class_id")),
            persist(links.drop("node", "other_node")),
        )


def group_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    spotsigs: SpotSigs = SpotSigs(),
    *,
    list_rows: int = MAX_ROWS_PER_KEY,
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the minimum id in its class) and ``class_size`` in rows.

    A class is exactly a connected component of the links from :func:`match_documents`. However, each fingerprint
    is first compared only with a few leaders, which merges a cluster of near-duplicates in linear time. Only the
    **outliers** left outside the largest class of a posting list are then compared with the rest of that list.

    Null and empty texts form one class, and long texts are never truncated. Repeated rows count as ordinary
    duplicates. ``class_id`` is null only if all ids in the class are null. Empty input gives empty output, and
    other columns are ignored.
    """
    with workspace(docs.sparkSession, "spotsigs") as persist:
        members, sets = _deduplicate_fingerprints(docs, spotsigs)
        sets_with_root = with_root(
            sets.drop("set"),
            _SignatureIndex.of(sets, threshold, list_rows).components(),
        )
        classes = sets_with_root.groupBy("root").agg(
            F.min("class_id").alias("class_id"),
            F.sum("count").alias("class_size"),
            F.count("*").alias("count"),
        )
        sets_with_class = salted_join(
            sets_with_root.selectExpr("key", "root", "count AS n_copies"),
            classes,
            "root",
            list_rows,
        )
        class_lookup = sets_with_class.selectExpr(
            "key", "class_id", "class_size", "n_copies AS count"
        )
        return persist(
            salted_join(members, class_lookup, "key", list_rows).select(
                "doc_id", "class_id", "class_size"
            )
        )


def _deduplicate_fingerprints(
    docs: DataFrame, spotsigs: SpotSigs
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc_id`` and ``key``, and each key's ``set``, minimum id, row ``count`` and ``node`` id."""
    with workspace(docs.sparkSession, "prints") as persist:
        fingerprints = docs.select("doc_id", spotsigs.fingerprint("text").alias("set"))
        fingerprints = materialize(
            fingerprints.withColumn("key", F.unhex(F.md5(F.col("set").cast("string")))),
            "prints",
        ).read()
        sets = fingerprints.groupBy("key").agg(
            F.min("doc_id").alias("class_id"),
            F.count("*").alias("count"),
            F.first("set").alias("set"),
        )
        return persist(fingerprints.drop("set")), persist(
            sets.withColumn("node", F.monotonically_increasing_id())
        )


@dataclass(frozen=True)
class _SignatureIndex:
    """An index of the signature ``sets`` that could match another set, with their ``profiles``.

    A profile holds the set's ``node``, ``length``, length ``partition`` and ``shared`` signatures, rarest first.
    ``n_private`` counts the signatures unique to the set, and ``oddness`` is the mean inverse frequency of all
    its signatures. Each shared signature flips one bit of the ``sketch``, so the Hamming distance between two
    sketches is a lower bound on the size of the sets' symmetric difference.
    """

    sets: DataFrame
    profiles: DataFrame
    threshold: float
    list_rows: int

    @classmethod
    def of(cls, sets: DataFrame, threshold: float, list_rows: int) -> _SignatureIndex:
        """Build the index. One shuffle of all signatures prunes most sets by their fraction of unique signatures."""
        by_signature = sets.select("node", F.explode("set").alias("signature")).groupBy(
            "signature"
        )
        signature_counts = (
            by_signature.agg(F.count("*").alias("count"), F.min("node").alias("node"))
            .selectExpr(
                "if(count > 1, signature, NULL) AS signature",
                "if(count = 1, node, NULL) AS node",
                "count",
            )
            .groupBy("signature", "node")
            .agg(F.sum("count").alias("count"))
        )
        signature_counts = materialize(signature_counts, "tallies").read()
        unique_counts = signature_counts.filter("node IS NOT NULL").selectExpr(
            "node", "count AS n_private"
        )
        shared_prefix_length = (
            F.size("set")
            - F.ceil(F.size("set") * (threshold - _EPSILON))
            + 1
            - F.col("n_private")
        )
        sets_with_counts = (
            sets.select("node", "class_id", "set")
            .join(unique_counts, "node", "left")
            .fillna(0, "n_private")
        )
        candidate_sets = materialize(
            sets_with_counts.withColumn(
                "n_needed", shared_prefix_length.cast("int")
            ).filter("n_needed > 0"),
            "sets",
        ).read()

        profile_columns = "node", "n_private", "n_needed", "length", "partition"
        sets_with_length = candidate_sets.withColumns(
            {
                "length": F.size("set"),
                "partition": length_partition(F.col("set"), threshold),
            }
        )
        postings = sets_with_length.select(
            *profile_columns, F.explode("set").alias("signature")
        )
        word_index = f"pmod(shiftright(signature, 6), {_SKETCH_WORDS})"
        bit_mask = "shiftleft(1L, int(signature & 63))"
        sketch = F.array(
            *(
                F.expr(f"bit_xor(if({word_index} = {i}, {bit_mask}, 0L))")
                for i in range(_SKETCH_WORDS)
            )
        )
        profiles = (
            salted_join(
                postings,
                signature_counts.filter("node IS NULL").drop("node"),
                "signature",
                list_rows,
            )
            .groupBy(*profile_columns)
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(count, signature))).signature AS shared"
                ),
                F.expr("(n_private + sum(1 / count)) / length AS oddness"),
                sketch.alias("sketch"),
            )
        )
        return cls(
            candidate_sets.drop("n_private", "n_needed"),
            materialize(profiles, "index").read(),
            threshold,
            list_rows,
        )

    def components(self) -> DataFrame:
        """Return the component ``root`` of every ``node`` linked, directly or transitively, to a smaller node."""
        roots = connected_components(
            self.verified(self.followers()).select("node", "other_node")
        )
        outlier_links = self.verified(self.candidates(with_root(self.profiles, roots)))
        return connected_components(
            union_all([roots, outlier_links.selectExpr("node", "other_node AS root")])
        )

    def followers(self) -> DataFrame:
        """Pair each ``node`` with the leaders (``other_node``) of its blocking keys.

        A blocking key (``trait``) combines a shared signature with the next in order of rarity. Its leaders are
        the set with the lowest ``oddness`` and the shortest set. Near-duplicates share most blocking keys, and
        those missing the same passage share an extra key that spans the gap. A near-duplicate too far from the
        centre of its cluster is therefore still compared with its close neighbours.
        """
        blocking_key_expr = "explode(transform(shared, (signature, at) -> xxhash64(signature, get(shared, at + 1)))) AS trait"
        blocking_keys = self.profiles.selectExpr(
            "node", "length", "partition", "oddness", blocking_key_expr
        )
        leader = F.struct(
            F.col("node").alias("other_node"),
            F.col("partition").alias("other_partition"),
        )
        sort_keys = F.struct("oddness", "node"), F.struct("length", "oddness", "node")
        leaders = F.array(
            *(F.min_by(leader, sort_key) for sort_key in sort_keys)
        ).alias("leaders")
        groups = (
            blocking_keys.groupBy("trait")
            .agg(leaders, F.count("*").alias("count"))
            .filter("count > 1")
        )
        return (
            salted_join(
                blocking_keys.select("node", "partition", "trait"),
                groups,
                "trait",
                self.list_rows,
            )
            .selectExpr("node", "partition", "inline(leaders)")
            .filter("node != other_node AND abs(partition - other_partition) <= 1")
            .select("node", "other_node")
        )

    def candidates(self, profiles: DataFrame) -> DataFrame:
        """Return candidate pairs of ``profiles`` with different ``root``, where ``other_node`` is an outlier (``stray``).

        Each set is added to the posting lists of its rarest signatures, with ``place`` giving the signature's
        rarity rank within the set. The shorter set of a pair probes its own length partition and the next.
        Each list is salted as a grid, with probes hashed to rows and targets to columns, to limit the number
        of both per join key.
        """

        def can_reach_threshold(max_overlap: Column, other_length: Column) -> Column:
            return max_overlap >= (self.threshold - _EPSILON) * (
                F.col("length") + other_length - max_overlap
            )

        profile_columns = "node", "root", "length", "partition", "n_private", "sketch"
        prefix_signatures = profiles.selectExpr(
            *profile_columns,
            "posexplode(slice(shared, 1, n_needed)) AS (place, signature)",
        )
        entries = materialize(
            prefix_signatures.withColumn("place", F.expr("n_private + place")),
            "entries",
        ).read()
        # A singleton is never a list's leading root, so a pair of singletons has the same orientation in every list.
        list_stats = (
            entries.groupBy("signature", "root")
            .count()
            .groupBy("signature")
            .agg(
                F.expr("sum(count) AS n_all"),
                F.expr("sum(count) - if(max(count) > 1, max(count), 0) AS n_strays"),
                F.expr(
                    "if(max(count) > 1, max(struct(count, root)).root, NULL) AS leading_root"
                ),
            )
        )
        postings = entries.join(
            materialize_lookup_table(
                list_stats.filter("n_all > 1 AND n_strays > 0"), "lists"
            ),
            "signature",
        )
        postings = postings.withColumn(
            "stray", F.expr("root IS DISTINCT FROM leading_root")
        )
        # Each posting list has two grids: all its sets probe the outliers, and the outliers probe the rest.
        n_rows = F.ceil(F.expr("if(at_strays, n_all, n_strays)") / self.list_rows).cast(
            "int"
        )
        n_columns = F.ceil(
            F.expr("if(at_strays, n_strays, n_all - n_strays)") / self.list_rows
        ).cast("int")
        probes = (
            postings.filter(
                can_reach_threshold(F.expr("length - place"), F.col("length"))
            )
            .withColumn(
                "at_strays",
                F.expr("explode(if(stray, array(true, false), array(true)))"),
            )
            .withColumn("row", F.pmod(F.hash("node"), n_rows))
            .withColumn("column", F.explode(indices(n_columns)))
            .withColumn("partition", F.expr("explode(array(partition, partition + 1))"))
        )
        targets = postings.withColumnRenamed("stray", "at_strays").select(
            "signature",
            "partition",
            "at_strays",
            F.explode(indices(n_rows)).alias("row"),
            F.pmod(F.hash("node"), n_columns).alias("column"),
            *(
                F.col(name).alias(f"other_{name}")
                for name in ("node", "root", "length", "place")
            ),
            *(F.col(name).alias(f"other_{name}") for name in ("n_private", "sketch")),
        )
        is_ordered = F.expr(
            "length < other_length OR (length = other_length AND node < other_node)"
        )
        is_candidate = can_reach_threshold(
            F.expr("least(length - place, other_length - other_place)"),
            F.col("other_length"),
        )
        hamming_distance = " + ".join(
            f"bit_count(sketch[{i}] ^ other_sketch[{i}])" for i in range(_SKETCH_WORDS)
        )
        max_overlap = F.expr(
            f"(length - n_private + other_length - other_n_private - ({hamming_distance})) / 2"
        )
        is_candidate &= can_reach_threshold(max_overlap, F.col("other_length"))
        return (
            probes.join(
                targets, ["signature", "partition", "at_strays", "row", "column"]
            )
            .filter(F.expr("root != other_root") & is_ordered & is_candidate)
            .selectExpr(
                "if(at_strays, node, other_node) AS node",
                "if(at_strays, other_node, node) AS other_node",
            )
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct pairs that meet the threshold, with class ids and ``likeness``. ``other_node`` may be a hot key."""
        pairs = materialize(pairs.distinct(), "pairs").read()
        other_sets = self.sets.toDF("other_node", "other_class_id", "other_set")
        referenced_sets = other_sets.join(
            pairs.groupBy("other_node").count(), "other_node"
        )
        pairs_with_sets = salted_join(
            pairs, referenced_sets, "other_node", self.list_rows
        ).join(self.sets, "node")
        similarity = likeness(F.col("set"), F.col("other_set"), self.threshold).alias(
            "likeness"
        )
        scored_pairs = pairs_with_sets.select(
            *pairs.columns, "class_id", "other_class_id", similarity
        )
        return scored_pairs.filter(F.col("likeness") >= self.threshold - _EPSILON)
