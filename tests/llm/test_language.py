"""Tests for hyperdimensional language identification."""

import re

import numpy as np
import pytest

from backspool.llm import jobs
from backspool.llm.language import (
    LetterVectorSpace,
    fit_languages,
    identify_languages,
    unicode_letters,
)
from tests.builders import values
from tests.llm.texts import EDGE_CASE_ROWS, documents


def reference_profile(text: str | None, space: LetterVectorSpace) -> np.ndarray | int:
    def encode_letter(letter: str, shift: int) -> np.ndarray:
        return np.roll(
            space.letter_vectors(np.array([ord(letter)]))[0].astype(int), shift
        )

    letters = "  " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d]+", (text or "").lower())
    )
    return sum(
        encode_letter(a, 2) * encode_letter(b, 1) * encode_letter(c, 0)
        for a, b, c in zip(letters, letters[1:], letters[2:])
    )


def test_profile_equals_sum_of_trigram_vectors():
    space = LetterVectorSpace(dimensions=128)
    texts = ["Añá, añá 42 ж!", None, "x", "..."]
    for text, profile in zip(
        texts, space.bundle(texts, np.arange(4), 4, unicode_letters())
    ):
        assert (profile == reference_profile(text, space)).all()


def test_predicts_by_cosine_similarity_and_breaks_ties_alphabetically(spark):
    def compute_unit_profile(*texts: str) -> np.ndarray:
        profile = sum(reference_profile(text, LetterVectorSpace()) for text in texts)
        return profile / np.linalg.norm(profile)

    english_texts = ["the old house", "what a night"]
    training_texts = {
        "twin": english_texts,
        "en": english_texts,
        "de": ["das alte haus", "welch eine nacht", "welch eine nacht"],
    }
    training_rows = [
        (0, text, lang, None)
        for lang, texts in training_texts.items()
        for text in texts
    ]
    texts = {"the night house": "en", "eine alte nacht": "de"}
    predictions_df = identify_languages(
        documents(spark, texts), fit_languages(documents(spark, more=training_rows))
    )
    best_scores = [
        max(
            compute_unit_profile(text) @ compute_unit_profile(*samples)
            for samples in training_texts.values()
        )
        for text in texts
    ]
    assert values(predictions_df) == [
        (doc_id, lang, pytest.approx(best_scores[doc_id]))
        for doc_id, lang in enumerate(texts.values())
    ]


def test_supports_non_latin_scripts_and_labels_edge_cases_undetermined(spark):
    training_rows = [
        (
            1,
            "the weather is fine and the children play outside with an old textbook",
            "en",
            None,
        ),
        (2, "погода хорошая и дети играют", "ru", None),
    ]
    model = fit_languages(
        documents(
            spark,
            more=[*training_rows, (3, "123", "digits", None), *EDGE_CASE_ROWS[:5]],
        )
    )
    assert model.languages == ["en", "ru"]
    predictions_df = identify_languages(
        documents(spark, ["Хорошие дети"], EDGE_CASE_ROWS), model
    )
    assert values(
        predictions_df.filter("score > 0 AND score <= 1"), "doc_id", "lang_pred"
    ) == [
        (None, "en"),
        (0, "ru"),
        *((doc_id, "en") for doc_id in (105, 105, 106)),
    ]
    assert values(predictions_df.filter("score = 0"), "doc_id", "lang_pred") == [
        (doc_id, "und") for doc_id in range(101, 105)
    ]


def test_empty_model_predicts_undetermined(spark):
    model = fit_languages(documents(spark))
    assert values(identify_languages(documents(spark, ["some words"]), model)) == [
        (0, "und", 0.0)
    ]
    assert identify_languages(documents(spark), model).isEmpty()


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = jobs.identify_languages(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id"
    )
    assert (
        values(predictions_df.filter("held_out"), "avg(int(lang = lang_pred))")[0]
        > 0.93
    )
