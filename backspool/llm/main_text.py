"""Main text extraction from web pages using shallow text features (Kohlschütter, Fankhauser and Nejdl, 2010).

A page is parsed into a flat sequence of text blocks. A decision tree classifies each block as content or
boilerplate using the word count and link density of the block and its two neighbours. These features cannot
distinguish a one-word paragraph from an advert, or an article from a long comment, so the tree also uses
features of the enclosing HTML elements. None of these is a hard-coded rule: the tree is trained on pages
whose markup is missing or misleading as often as it is informative.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backspool.llm.arrays import rebatch_by_bytes
from backspool.llm.decision_tree import Tree, fit_tree
from backspool.llm.example_pages import example_pages
from backspool.llm.html_blocks import TextBlock, extract_text_blocks

SHALLOW_FEATURES = (
    "n_words",
    "link_density",
    "previous_n_words",
    "previous_link_density",
    "next_n_words",
    "next_link_density",
)
FEATURES = (
    *SHALLOW_FEATURES,
    "heading",
    "is_prose",
    # Strength of the nearest element's boilerplate hint, and whether that element also contains the lead block.
    "hint",
    "hint_holds_lead",
    # The lead block's region score (evidence that its enclosing elements are the article) minus this block's.
    "region_shortfall",
    "region",
    # Non-link word count of the block's container, relative to the lead block's container.
    "container_share",
    "container_link_density",
    "in_lead_container",
)

_SLICE_BYTES = 2 << 20


def block_features(blocks: Sequence[TextBlock]) -> list[tuple[float, ...]]:
    """Compute :data:`FEATURES` for each block of a page. The **lead block** has the highest prominence score."""
    n_words, n_unlinked = Counter(), Counter()
    for block in blocks:
        n_words[block.container] += block.n_words
        n_unlinked[block.container] += block.n_words * (1 - block.link_density)

    def score_prominence(block: TextBlock) -> float:
        heading_bonus = max(block.heading - 4, 0) if block.link_density < 1 else 0
        return (
            math.log10(n_unlinked[block.container] + 1e-9)
            + heading_bonus
            + block.region
            - 0.75 * block.hint.evidence
        )

    lead_block = max(blocks, key=score_prominence, default=None)
    lead_hints = set()
    hint = lead_block and lead_block.hint
    while hint is not None:
        lead_hints.add(hint)
        hint = hint.within
    shallow_features = [
        (0, 0.0),
        *((block.n_words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    return [
        (
            *current,
            *previous,
            *following,
            block.heading,
            block.is_prose,
            block.hint.evidence,
            block.hint in lead_hints,
            lead_block.region - block.region,
            block.region,
            n_unlinked[block.container] / max(n_unlinked[lead_block.container], 1),
            1 - n_unlinked[block.container] / n_words[block.container],
            block.container == lead_block.container,
        )
        for block, previous, current, following in zip(
            blocks, shallow_features, shallow_features[1:], shallow_features[2:]
        )
    ]


def label_blocks(pages: DataFrame) -> DataFrame:
    """Return :data:`FEATURES` and an ``is_main`` label per block, from pages with ``html`` and ground-truth ``text``."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "html", _SLICE_BYTES):
            blocks_per_page, features = _extract_block_features(
                batch["html"].to_pylist()
            )
            lines_per_page = [
                set((text or "").split("\n")) for text in batch["text"].to_pylist()
            ]
            is_main = [
                block.text in main_lines
                for blocks, main_lines in zip(blocks_per_page, lines_per_page)
                for block in blocks
            ]
            yield pa.record_batch(
                [*features.T, pa.array(is_main, pa.bool_())], [*FEATURES, "is_main"]
            )

    schema = ", ".join([*(f"{name} double" for name in FEATURES), "is_main boolean"])
    return pages.select("html", "text").mapInArrow(label_partition, schema)


def fit_block_classifier(
    labelled_blocks: DataFrame,
    *,
    max_rows: int = 100_000,
    max_depth: int = 10,
    min_leaf: int = 8,
) -> Tree:
    """Fit a decision tree on rows with the :func:`label_blocks` schema, collecting at most ``max_rows`` to the driver."""
    train_df = labelled_blocks.select(*FEATURES, "is_main").dropna()
    sample = train_df.orderBy(F.xxhash64(*train_df.columns)).limit(max_rows).toArrow()
    features = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    return fit_tree(features, sample["is_main"].to_numpy(), max_depth, min_leaf)


def default_block_classifier(spark: SparkSession) -> Tree:
    """Train a classifier on :mod:`backspool.llm.example_pages`, for use when no labelled pages are available."""
    examples = pa.table(list(zip(*example_pages())), ["html", "text"])
    return fit_block_classifier(label_blocks(spark.createDataFrame(examples)))


def main_text(html_column: Column | str, classifier: Tree) -> Column:
    """Return all of a page's blocks classified as main text, in document order, joined by newlines."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        texts = []
        for batch in rebatch_by_bytes(
            [pa.record_batch({"html": pages})], "html", _SLICE_BYTES
        ):
            blocks_per_page, features = _extract_block_features(
                batch["html"].to_pylist()
            )
            predictions = iter(classifier.predict(features).tolist())
            texts += [
                "\n".join(block.text for block in blocks if next(predictions))
                for blocks in blocks_per_page
            ]
        return pa.array(texts, pa.string())

    return extract(html_column)


def extract_main_text(pages: DataFrame, classifier: Tree | None = None) -> DataFrame:
    """Replace the ``html`` column with the extracted main ``text``, overwriting any existing ``text`` column.

    Pages that are null or have no main text produce an empty string, never null. Unclosed and unmatched
    tags are tolerated. All rows are preserved, including duplicates.
    """
    tree = classifier or default_block_classifier(pages.sparkSession)
    return pages.withColumn("text", main_text("html", tree)).drop("html")


def _extract_block_features(
    pages: Iterable[str | None],
) -> tuple[list[list[TextBlock]], np.ndarray]:
    blocks_per_page = [extract_text_blocks(page or "") for page in pages]
    rows = list(itertools.chain.from_iterable(map(block_features, blocks_per_page)))
    return blocks_per_page, np.array(rows, np.float64).reshape(-1, len(FEATURES))
