"""Tests comparing weighted MinHash deduplication with all-pairs weighted Jaccard similarity."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from backspool.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from backspool.llm.weighted_minhash import weighted_samples
from tests.builders import values
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    make_random_text,
)


def brute_force_classes(texts: list[str]) -> list[int]:
    tokenized_texts = [text.lower().split() for text in texts]
    shingle_counts = [
        Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        for words in tokenized_texts
    ]
    doc_frequencies = Counter(itertools.chain(*shingle_counts))
    idf = {
        shingle: 1 - 0.5 * math.log(n, len(texts) + 1)
        for shingle, n in doc_frequencies.items()
    }
    vectors = [
        Counter(
            {shingle: (1 + math.log(n)) * idf[shingle] for shingle, n in counts.items()}
        )
        for counts in shingle_counts
    ]
    class_ids = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if (vectors[i] & vectors[j]).total() >= 0.8 * (vectors[i] | vectors[j]).total():
            min_id, max_id = sorted((class_ids[i], class_ids[j]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return class_ids


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    elements = rng.integers(2**63, size=500).astype(np.uint64)
    weights = rng.gamma(1, 2, (2, 500)) + 0.01
    signature_a = weighted_samples(elements[:400], weights[0, :400], 4000, 1)
    signature_b = weighted_samples(elements, weights[1], 4000, 1)
    weights[0, 400:] = 0
    assert (signature_a == signature_b).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.025
    )


def test_classes_match_brute_force_reference(spark, as_if_large):
    base_text = make_random_text(0, 200)
    shared_passage = make_random_text(1, 60)
    # Generate variants near the similarity threshold, then derive subgroups that are only similar internally.
    variants = [apply_random_edits(base_text, seed, seed % 7) for seed in range(50)]
    derived_variants = [
        apply_random_edits(variants[seed % 20], 100 + seed, 1 + seed % 3)
        for seed in range(40)
    ]
    edit_chain = list(
        itertools.accumulate(
            range(200, 208),
            lambda text, seed: apply_random_edits(text, seed, 2),
            initial=make_random_text(2, 150),
        )
    )
    other_texts = [
        f"{shared_passage} {make_random_text(seed, 40)}" for seed in range(10, 20)
    ] + ["two words", "TWO  words", "two", "la " * 50]
    texts = [*variants, *derived_variants, *edit_chain, *other_texts]

    classes_df = near_duplicate_classes(
        documents(spark, texts), MinHashSettings(block_bytes=9000, tile_bytes=12_000)
    )
    expected = brute_force_classes(texts)
    assert values(classes_df) == [
        (doc_id, class_id, expected.count(class_id))
        for doc_id, class_id in enumerate(expected)
    ]
    assert 15 < len(set(expected)) < 60


def test_deduplication_keeps_one_full_row_per_class(spark):
    docs_df = documents(
        spark,
        more=[
            *EDGE_CASE_ROWS,
            (107, f"{LONG_TEXT} and more", "de", "c"),
            (104, "another text", None, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert values(deduplicated_df, "doc_id", "key.mine") == [
        (doc_id, "key") for doc_id in (None, 101, 103, 104, 104, 105, 106)
    ]


@pytest.mark.parametrize("texts", [[], [None]])
def test_empty_input_or_null_text_has_no_near_duplicates(spark, texts):
    assert values(near_duplicate_classes(documents(spark, texts))) == [(0, 0, 1)] * len(
        texts
    )
