"""Tests for the subsequence kernel and the toxicity classifier. The toxic sentences are synthetic test data."""

import itertools
import re
from collections import Counter

import numpy as np
import pytest

from backspool.llm import jobs
from backspool.llm.string_kernel import Landmarks, SubsequenceKernel
from backspool.llm.svm import fit_svm
from backspool.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    sample_labelled_docs,
    score_toxicity,
)
from tests.builders import table, values
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, documents, make_random_text

EXAMPLE_SCHEMA = "text STRING, toxic INT"


def reference_kernel(left_word: str, right_word: str) -> float:
    def extract_features(word: str) -> Counter:
        weights, padded = Counter(), f" {word} "
        for a, b, c in itertools.combinations(range(len(padded)), 3):
            weights[padded[a] + padded[b] + padded[c]] += 0.7 ** (c - a - 2) * (
                c - a - 2 <= 3
            )
        return weights

    def dot_product(left: Counter, right: Counter) -> float:
        return sum(weight * right[key] for key, weight in left.items())

    left = extract_features(left_word)
    right = extract_features(right_word)
    return (
        dot_product(left, right) ** 2
        / dot_product(left, left)
        / dot_product(right, right)
    )


@pytest.fixture(scope="module")
def model(spark):
    insults = itertools.cycle(["idiot", "stupid", "moron"])
    rows = [
        (
            f"{make_random_text(n, 6, 300)} {next(insults) * (n % 4 == 0)} {make_random_text(-n, 5, 300)}",
            int(n % 4 == 0),
        )
        for n in range(400)
    ]
    return fit_toxicity(
        table(
            spark,
            EXAMPLE_SCHEMA,
            [
                *rows,
                ("a quiet studio", 0),
                (None, 1),
                ("", 1),
                ("unlabelled idiot", None),
            ],
        )
    )


def test_kernel_counts_gapped_subsequences_and_nystroem_features_reproduce_it():
    landmark_words = ["idiot", "banana", "a", "größe"]
    words = ["idxiot", "bandana", "a", "grösse", "zzz"]
    landmarks = Landmarks(SubsequenceKernel(), landmark_words)
    assert landmarks.similarities(words) == pytest.approx(
        np.array([[reference_kernel(a, b) for b in landmark_words] for a in words])
    )
    landmark_features, word_features = (
        landmarks.similarities(batch) @ landmarks.nystroem_map()
        for batch in (landmark_words, words)
    )
    assert word_features @ landmark_features.T == pytest.approx(
        landmarks.similarities(words)
    )


def test_svm_finds_maximum_margin():
    weights, bias = fit_svm(
        np.array([[0.0], [1.0], [3.0], [9.0]]),
        np.array([False, False, True, True]),
        1e6,
    )
    assert (weights[0], bias) == pytest.approx((1, -2), abs=1e-3)


def test_detects_obfuscated_insults_anywhere_in_text(spark, model):
    toxic_texts = [
        "You IDIOT!",
        "you i.d.i.o.t",
        "you s t u p i d thing",
        "so stuupid",
        "what a moxron",
        f"{LONG_TEXT} idiot",
    ]
    toxic_texts += ["you,idiot,go,away", "you st up id", f"{'x' * 300_000} mo ron"]
    benign_texts = [
        "the radio is in the studio",
        "more on this tomorrow",
        make_random_text(1000, 300),
    ]
    scores = score_toxicity(documents(spark, [*toxic_texts, *benign_texts]), model)
    assert values(scores.filter("predicted = 1"), "doc_id") == list(
        range(len(toxic_texts))
    )


def test_learns_toxic_phrase_made_of_benign_words(spark):
    def make_sentence(n: int, is_toxic: bool) -> str:
        phrase = (
            "go and boil your head"
            if is_toxic
            else ["go and see", "boil the rice", "mind your head"][n % 3]
        )
        return f"{make_random_text(n, 6, 300)} {phrase} {make_random_text(n + 1000, 5, 300)}"

    model = fit_toxicity(
        table(
            spark,
            EXAMPLE_SCHEMA,
            [(make_sentence(n, n % 4 == 0), int(n % 4 == 0)) for n in range(400)],
        )
    )
    scores = score_toxicity(
        documents(spark, [make_sentence(500 + n, n < 10) for n in range(40)]), model
    )
    assert values(scores.filter("predicted = 1"), "doc_id") == list(range(10))


def test_score_matches_max_span_score_from_reference_kernel(spark, model):
    def reference_score(text: str) -> float:
        words = [re.sub(r"\W", "", word) for word in text.lower().split()]
        joined_ngrams = {
            "".join(words[a:b])
            for a, b in itertools.combinations(range(len(words) + 1), 2)
        }
        spans = {
            *words,
            *re.findall(r"\w+", text.lower()),
            *(joined_ngrams & model.insults),
        }
        margin = max(
            model.coefficients
            @ [reference_kernel(span, landmark) for landmark in model.landmarks.words]
            for span in spans
        )
        return 1 / (
            1
            + np.exp(
                -model.calibration.slope
                * (margin + model.bias - model.calibration.midpoint)
            )
        )

    texts = ["An idiom, (really)", "no,Morons!", "the id iot", make_random_text(7, 8)]
    assert values(
        score_toxicity(documents(spark, texts), model), "doc_id", "score"
    ) == [
        (doc_id, pytest.approx(reference_score(text)))
        for doc_id, text in enumerate(texts)
    ]


def test_edge_case_rows_score_low_and_are_not_dropped(spark, model):
    docs = documents(spark, ["idiot"], EDGE_CASE_ROWS)
    assert values(score_toxicity(docs, model).filter("score = 0"), "doc_id") == [
        101,
        102,
        103,
    ]
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes and filtered_df.count() == len(
        EDGE_CASE_ROWS
    )
    assert drop_toxic(documents(spark), model).isEmpty()


@pytest.mark.parametrize("rows", [[], [("idiot", 1)], [("fine", 0)]])
def test_drops_nothing_when_training_data_lacks_a_class(spark, rows):
    assert (
        drop_toxic(
            documents(spark, ["idiot"]),
            fit_toxicity(table(spark, EXAMPLE_SCHEMA, rows)),
        ).count()
        == 1
    )


def test_sample_size_is_capped_per_class(spark):
    labels = table(
        spark,
        "doc_id BIGINT, toxic INT",
        [*((n, int(n < 2)) for n in range(99)), (0, 0), (None, 1), (5, None)],
    )
    assert (
        values(
            sample_labelled_docs(
                documents(spark, "abcdefghij"), labels, max_per_class=3
            ),
            "toxic",
        )
        == [False] * 3 + [True] * 2
    )


def test_held_out_f1_score(spark, sample_dir):
    scored_df = jobs.score_toxicity(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    assert (
        values(
            scored_df.filter("held_out"),
            "2 * sum(toxic * predicted) / sum(toxic + predicted)",
        )[0]
        > 0.85
    )
