"""Auditing how far the sources of each language differ in their use of words.

Every task cuts its documents into **shards** of bounded size and sorts pointers to the starts of their
words (:mod:`pointer_sort`). A run of equal words gives a term's document frequency and its count per
source, so a shard sends one row per language and term, however often the term occurs. No text is shuffled.

A source's use of a term is its smoothed **share** of the source's words, as an integer, so all results are
exact. Sources are compared in tiles of a bounded number of terms and sources.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backspool.llm.arrays import rebatch_by_bytes
from backspool.llm.columns import indices, text_or_empty
from backspool.llm.pointer_sort import WordBuffer, sort_words
from backspool.llm.workspace import workspace
from backspool.sources.scratch import materialize_lookup_table, materialize

_GROUP_KEY = ["lang", "source"]
_TERM_COUNTS_SCHEMA = "lang string, term string, n_documents long, sources array<string>, counts array<long>"
_DISTANCES_SCHEMA = "lang string, source string, item string, value long"


@dataclass(frozen=True)
class AuditSettings:
    """A language keeps the V terms that are in at least ``min_documents`` of its documents.

    A term that a source uses ``count`` times, among N uses of kept terms, has the share
    ``1 + floor(scale * (count + smoothing) / (N + smoothing * V))``. The last three settings bound
    the memory of a task and never change a result.
    """

    min_documents: int = 30
    smoothing: int = 5
    scale: int = 10**9
    top_terms: int = 50
    shard_bytes: int = 6 << 20
    tile_terms: int = 1024
    tile_sources: int = 256

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1:
            raise ValueError("all settings must be positive")


def audit_sources(
    docs: DataFrame, settings: AuditSettings = AuditSettings()
) -> DataFrame:
    """Two ranked lists for every ``lang`` and ``source`` of ``docs``, as ``part``, ``item``, ``value`` and ``rank``.

    In the part ``pair``, the items are all the language's other sources, and the value sums the absolute
    differences of the two sources' shares over the kept terms. In the part ``term``, the items are the
    ``top_terms`` terms of the source whose share most exceeds their share of the whole language, and the value
    is that excess. Ranks start at 1 with the greatest value; ties go by the item's UTF-8 bytes.

    A null ``text``, ``lang`` or ``source`` counts as empty, and a repeated row is a document each time. A source
    without terms is compared like any other, and where a language keeps no term all its distances are 0. A text
    longer than a shard is sorted whole. No rows give no rows, and other columns are ignored.
    """
    docs = docs.select(
        *(text_or_empty(name).alias(name) for name in [*_GROUP_KEY, "text"])
    )
    with workspace(docs.sparkSession, "divergence") as keep:
        counts = materialize(count_terms(docs, settings), "counts").read()
        in_language = materialize(
            counts.groupBy("lang", "term").agg(F.sum("count").alias("overall")), "terms"
        ).read()
        groups = _source_totals(docs, counts, in_language, settings)
        shares = counts.join(groups, _GROUP_KEY).withColumn(
            "share", _term_share(F.col("count"), "n_uses", settings)
        )
        pairs = _rank_items(_pairwise_distances(shares, groups, settings), "pair")
        terms = _rank_items(
            _overrepresented_terms(shares, in_language, settings), "term"
        ).filter(F.col("rank") <= settings.top_terms)
        return keep(pairs.unionByName(terms))


def count_terms(
    docs: DataFrame, settings: AuditSettings = AuditSettings()
) -> DataFrame:
    """The positive ``count`` of each kept ``term`` per ``lang`` and ``source``; see :func:`audit_sources`."""
    shard_bytes = settings.shard_bytes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_count_shard, rebatch_by_bytes(batches, "text", shard_bytes))

    texts = docs.select(
        *(text_or_empty(name).alias(name) for name in _GROUP_KEY), "text"
    )
    runs = materialize(texts.mapInArrow(count, _TERM_COUNTS_SCHEMA), "runs").read()
    frequencies = runs.groupBy("lang", "term").agg(
        F.sum("n_documents").alias("n_documents")
    )
    kept = frequencies.filter(F.col("n_documents") >= settings.min_documents).drop(
        "n_documents"
    )
    # Terms may be of any length, so whether they are broadcast is left to the bytes that they were written in.
    return (
        runs.join(materialize(kept, "kept").read(), ["lang", "term"], "left_semi")
        .selectExpr(
            "lang", "term", "inline(arrays_zip(sources, counts)) AS (source, count)"
        )
        .groupBy(*_GROUP_KEY, "term")
        .agg(F.sum("count").alias("count"))
    )


def _count_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
    """A row per language and term. With the texts in order, a run of a term falls into stretches per source."""
    shard = shard.sort_by([(name, "ascending") for name in _GROUP_KEY])
    buffer = WordBuffer.of(shard["text"])
    order, new_term = sort_words(buffer)
    texts = buffer.texts[order]
    # From here on, one entry per term and text that has it.
    postings = np.flatnonzero(new_term | _run_start_mask(texts))
    texts, new_term = texts[postings], new_term[postings]
    languages, sources = (
        shard[name].dictionary_encode().indices.to_numpy()[texts] for name in _GROUP_KEY
    )
    new_language = new_term | _run_start_mask(languages)
    rows = np.flatnonzero(new_language)
    stretches = np.flatnonzero(new_language | _run_start_mask(sources))
    offsets = np.append(np.flatnonzero(new_language[stretches]), len(stretches)).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "lang": shard["lang"].take(texts[rows]),
            "term": buffer.spellings(order[postings[rows]]),
            "n_documents": np.diff(rows, append=len(postings)),
            "sources": pa.ListArray.from_arrays(
                offsets, shard["source"].take(texts[stretches])
            ),
            "counts": pa.ListArray.from_arrays(
                offsets, np.diff(postings[stretches], append=len(order))
            ),
        }
    )


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return values != np.roll(values, 1)


def _term_share(count: Column, total: str, settings: AuditSettings) -> Column:
    """Computed in decimals, because the product outgrows 64 bits in a large corpus."""
    scaled = (count + settings.smoothing).cast("decimal(19, 0)") * settings.scale
    whole = F.col(total) + settings.smoothing * F.col("n_terms")
    return 1 + F.call_function("div", scaled, F.greatest(whole, F.lit(1)))


def _source_totals(
    docs: DataFrame, counts: DataFrame, in_language: DataFrame, settings: AuditSettings
) -> DataFrame:
    """Every source of a language with its and the language's totals, and the ``floor``: an unused term's share."""
    uses = counts.select(*_GROUP_KEY, "count").unionByName(
        docs.select(*_GROUP_KEY, F.lit(0).alias("count"))
    )
    groups = uses.groupBy(*_GROUP_KEY).agg(F.sum("count").alias("n_uses"))
    languages = groups.groupBy("lang").agg(
        F.sum("n_uses").alias("all_uses"), F.count("*").alias("n_sources")
    )
    vocabularies = in_language.groupBy("lang").agg(F.count("*").alias("n_terms"))
    totals = groups.join(languages.join(vocabularies, "lang", "left").fillna(0), "lang")
    return materialize_lookup_table(
        totals.withColumn("floor", _term_share(F.lit(0), "n_uses", settings)), "groups"
    )


def _overrepresented_terms(
    shares: DataFrame, in_language: DataFrame, settings: AuditSettings
) -> DataFrame:
    excess = F.col("share") - _term_share(F.col("overall"), "all_uses", settings)
    compared = shares.join(in_language, ["lang", "term"])
    return compared.select(
        *_GROUP_KEY, F.col("term").alias("item"), excess.alias("value")
    ).filter("value > 0")


def _pairwise_distances(
    shares: DataFrame, groups: DataFrame, settings: AuditSettings
) -> DataFrame:
    """Terms are dealt to blocks and sources to sides. A tile holds one block of terms for two sides."""
    n_blocks = F.greatest(F.ceil(F.col("n_terms") / settings.tile_terms), F.lit(1))
    n_sides = F.ceil(F.col("n_sources") / settings.tile_sources)
    # A row without a term tells every block about the source, even if it uses none of the block's terms.
    cells = shares.withColumn(
        "block", F.pmod(F.xxhash64("term"), n_blocks)
    ).unionByName(
        groups.withColumn("block", F.explode(indices(n_blocks))),
        allowMissingColumns=True,
    )
    tiles = (
        cells.withColumn("side", F.pmod(F.xxhash64("source"), n_sides))
        .withColumn("facing", F.explode(indices(n_sides)))
        .withColumns(
            {"low": F.least("side", "facing"), "high": F.greatest("side", "facing")}
        )
        .select(
            *_GROUP_KEY,
            "block",
            "low",
            "high",
            "side",
            "n_terms",
            "floor",
            "term",
            "share",
        )
    )
    partial = tiles.groupBy("lang", "block", "low", "high").applyInArrow(
        _compare_tile, _DISTANCES_SCHEMA
    )
    return partial.groupBy(*_GROUP_KEY, "item").agg(F.sum("value").alias("value"))


def _compare_tile(tile: pa.Table) -> pa.Table:
    """The tile's part of the distance between each two sources that face each other in it.

    Block 0 accounts for the whole vocabulary as if no source used any of it, and every block adds
    what its own terms change about that.
    """
    head = tile.slice(0, 1).to_pylist()[0]
    members = tile.filter(tile["term"].is_null())
    cells = tile.filter(tile["term"].is_valid())
    names = members["source"].combine_chunks()
    floors = members["floor"].to_numpy()
    sides = members["side"].to_numpy()
    terms = cells["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(floors[:, None], len(terms.dictionary), axis=1)
    shares[pc.index_in(cells["source"], names).to_numpy(), terms.indices.to_numpy()] = (
        cells["share"].to_numpy()
    )
    n_at_floor = (head["n_terms"] if head["block"] == 0 else 0) - len(terms.dictionary)
    distances = np.stack([np.abs(shares - own).sum(axis=1) for own in shares])
    distances += n_at_floor * np.abs(floors[:, None] - floors)
    facing = (
        ~np.eye(len(names), dtype=bool)
        if head["low"] == head["high"]
        else sides[:, None] != sides
    )
    one, other = np.nonzero(facing)
    return pa.table(
        {
            "lang": members["lang"].take(one),
            "source": names.take(one),
            "item": names.take(other),
            "value": distances[one, other],
        }
    )


def _rank_items(values: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_KEY).orderBy(F.desc("value"), "item")
    )
    return values.select(
        *_GROUP_KEY, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
