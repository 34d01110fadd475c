"""Tests for SpotSigs near-duplicate detection against a reference implementation using Python sets."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from backspool.llm.lexicon import COMMON_WORDS
from backspool.llm.spotsigs import (
    SpotSigs,
    _SignatureIndex,
    fingerprint_to_hex,
    group_documents,
    likeness,
    match_documents,
)
from tests.builders import table, values
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    make_random_text,
)


def signatures(text: str, chain_length: int = 2, distance: int = 1) -> set[tuple]:
    words = re.findall(r"\w+", text.lower())
    signature_set = set()
    for i, word in enumerate(words):
        chain = [token for token in words[i:] if token not in COMMON_WORDS][
            distance - 1 :: distance
        ][:chain_length]
        if word in COMMON_WORDS and chain:
            signature_set.add((word, *chain))
    return signature_set


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def reference_classes(signature_sets: list[set], threshold: float = 0.8) -> list[int]:
    class_ids = list(range(len(signature_sets)))
    for i, j in itertools.combinations(range(len(signature_sets)), 2):
        if jaccard(signature_sets[i], signature_sets[j]) >= threshold:
            min_id, max_id = sorted((class_ids[i], class_ids[j]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return class_ids


def compute_similarities(
    spark, pairs: list[tuple], spotsigs: SpotSigs = SpotSigs()
) -> list[float]:
    pairs_df = table(
        spark, "n INT, a STRING, b STRING", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    fingerprints_df = pairs_df.select(
        "n", *(spotsigs.fingerprint(name).alias(name) for name in "ab")
    )
    return [
        similarity
        for _, similarity in values(
            fingerprints_df.select("n", likeness(F.col("a"), F.col("b")))
        )
    ]


@pytest.mark.parametrize("shape", [(2, 1), (3, 2)])
def test_likeness_equals_jaccard_similarity_of_signatures(spark, shape):
    pairs = [
        (
            make_random_text(seed, 120),
            apply_random_edits(make_random_text(seed, 120), seed, 4 * seed).upper(),
        )
        for seed in range(8)
    ]
    expected = [
        jaccard(signatures(left, *shape), signatures(right, *shape))
        for left, right in pairs
    ]
    assert compute_similarities(
        spark, pairs, SpotSigs(COMMON_WORDS, *shape)
    ) == pytest.approx(expected)


def test_similarity_handles_texts_without_anchor_words_and_ignores_boilerplate(spark):
    article = "the mayor opened a new bridge on monday morning"
    pairs = [
        (None, ""),
        ("", "word"),
        ("???", "???"),
        ("???", "!!!"),
        ("x k z w", "q k z w"),
    ]
    pairs.append((f"Home News {article} Login", article))
    assert compute_similarities(spark, pairs) == [1, 0, 1, 0, 0.6, 1]


def test_matching_links_all_similar_pairs_and_lists_duplicates_only_as_members(
    spark, as_if_large
):
    texts = [
        apply_random_edits(make_random_text(seed % 3, 160), seed, seed // 3)[
            : 900 - 7 * seed
        ]
        for seed in range(36)
    ]
    members, edges = match_documents(
        documents(spark, [*texts, *[texts[0]] * 5], EDGE_CASE_ROWS), 0.7, list_rows=3
    )
    signature_sets = list(map(signatures, texts))
    class_ids = [*map(signature_sets.index, signature_sets), *[0] * 5]
    expected = [
        pair
        for pair in itertools.combinations(sorted(set(class_ids)), 2)
        if jaccard(*(signature_sets[i] for i in pair)) >= 0.7
    ]
    assert len(expected) > 20
    assert (
        values(
            edges,
            "least(class_id, other_class_id)",
            "greatest(class_id, other_class_id)",
        )
        == expected
    )
    assert values(members.filter("doc_id != class_id")) == [
        *(row for row in enumerate(class_ids) if row[0] != row[1]),
        (102, 101),
    ]
    assert members.count() == 41 + len(EDGE_CASE_ROWS)


def test_groups_are_connected_components_of_similar_pairs(spark, as_if_large):
    # Near-duplicates around the similarity threshold, with branches whose members are similar only to each other.
    variants = [
        apply_random_edits(make_random_text(0, 240), seed, seed % 12)[
            : 1400 - 9 * (seed % 30)
        ]
        for seed in range(60)
    ]
    branches = [
        apply_random_edits(variants[seed % 24], 100 + seed, 2 + seed % 7)
        for seed in range(60)
    ]
    edit_chain = list(
        itertools.accumulate(
            range(200, 208),
            lambda text, seed: apply_random_edits(text, seed, 3),
            initial=make_random_text(2, 200),
        )
    )
    shared_prefix_texts = [
        f"{make_random_text(1, 60)} {make_random_text(seed, 40)}"
        for seed in range(10, 20)
    ]
    texts = [
        *variants,
        *branches,
        *edit_chain,
        *shared_prefix_texts,
        *[variants[5]] * 12,
    ]
    grouped_df = group_documents(
        documents(spark, texts, [(n and n + 900, *row) for n, *row in EDGE_CASE_ROWS]),
        list_rows=5,
    )
    class_ids = reference_classes(list(map(signatures, texts)))
    assert 15 < len(set(class_ids)) < 90
    expected_edge_cases = [
        (1001, 1001, 2),
        (1002, 1001, 2),
        (1003, 1003, 1),
        (1004, 1004, 1),
        *[(1005, 1005, 2)] * 2,
        (1006, 1006, 1),
    ]
    expected = [
        (doc_id, class_id, class_ids.count(class_id))
        for doc_id, class_id in enumerate(class_ids)
    ]
    assert values(grouped_df) == [(None, None, 1), *expected, *expected_edge_cases]


def test_near_threshold_variants_are_grouped_without_enumerating_all_pairs(
    spark, monkeypatch
):
    def drop_random_words(seed: int) -> str:
        rng = random.Random(seed)
        return " ".join(
            word for word in make_random_text(3, 160).split() if rng.random() > 0.03
        )

    def spy_on_candidates(index, df):
        pairs = original_candidates(index, df)
        pair_counts.append(pairs.count())
        return pairs

    texts = list(map(drop_random_words, range(900)))
    original_candidates = _SignatureIndex.candidates
    pair_counts = []
    monkeypatch.setattr(_SignatureIndex, "candidates", spy_on_candidates)
    grouped_df = group_documents(documents(spark, texts), list_rows=200)
    assert values(grouped_df, "doc_id", "class_id") == list(
        enumerate(reference_classes(list(map(signatures, texts))))
    )
    assert sum(pair_counts) < len(texts)


def test_handles_empty_input_and_fingerprint_plan_has_no_python_udfs(spark, capsys):
    assert all(
        df.isEmpty()
        for df in [
            *match_documents(documents(spark)),
            group_documents(documents(spark)),
        ]
    )
    spark.range(1).select(
        fingerprint_to_hex(SpotSigs().fingerprint(F.col("id").cast("string")))
    ).explain()
    assert "Python" not in capsys.readouterr().out
