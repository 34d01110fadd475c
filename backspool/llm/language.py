"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. An n-gram is encoded by binding its letter vectors: each
is rotated by its distance from the end, then they are multiplied element-wise. A text's profile is the sum of
its n-gram vectors, and a language's prototype is the sum of its texts' profiles. The predicted language is
the one whose prototype has the highest cosine similarity to the text's profile.

Texts are lowercased, and each run of non-letter characters is collapsed to a single space.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backspool.llm.arrays import code_points, hash_rows, run_indices, rebatch_by_bytes

UNDETERMINED = "und"

_SLICE_BYTES = 256 << 10
_NGRAMS_PER_BATCH = 1024
_SPACE = ord(" ")
# Tolerance for ties, since matrix multiplication may round equal cosine similarities differently.
_EPSILON = 1e-12


@dataclass(frozen=True)
class LetterVectorSpace:
    """Random letter vectors, derived from the seed on demand so they cover every script without being stored."""

    dimensions: int = 2048
    gram_letters: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 64 or self.dimensions % 64 or self.gram_letters < 1:
            raise ValueError(
                "dimensions must be a positive multiple of 64, and gram_letters positive"
            )

    def letter_vectors(self, letters: np.ndarray) -> np.ndarray:
        hashes = hash_rows(
            [
                np.array([self.seed]),
                letters.astype(np.int64)[:, None],
                np.arange(self.dimensions // 64),
            ]
        )
        return np.unpackbits(hashes.view(np.uint8), axis=1).view(np.int8) * np.int8(
            2
        ) - np.int8(1)

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Encode each n-gram, given as a row of code points, as a vector."""
        letters, letter_indices = np.unique(ngrams, return_inverse=True)
        vectors = self.letter_vectors(letters)
        product = np.int8(1)
        for position in range(self.gram_letters):
            product = (
                product
                * np.roll(vectors, self.gram_letters - 1 - position, axis=1)[
                    letter_indices[:, position]
                ]
            )
        return product

    def bundle(
        self,
        texts: Sequence[str | None],
        groups: np.ndarray,
        n_groups: int,
        letter_mask: np.ndarray,
    ) -> np.ndarray:
        """Sum the n-gram vectors of all texts in each group."""
        windows, text_indices = self._grams(texts, letter_mask)
        codes, unique_hashes = pd.factorize(hash_rows(windows))
        representative_indices = np.empty(len(unique_hashes), np.int64)
        representative_indices[codes] = np.arange(len(codes))
        ngrams = np.stack(
            [letters[representative_indices] for letters in windows], axis=1
        )
        flat_indices, counts = np.unique(
            codes * n_groups + groups[text_indices], return_counts=True
        )
        profiles = np.zeros((n_groups, self.dimensions))
        for start in range(0, len(ngrams), _NGRAMS_PER_BATCH):
            vectors = self.bind(ngrams[start : start + _NGRAMS_PER_BATCH]).astype(
                np.float32
            )
            batch_slice = slice(
                *np.searchsorted(
                    flat_indices, [start * n_groups, (start + len(vectors)) * n_groups]
                )
            )
            weights = np.zeros(len(vectors) * n_groups, np.float32)
            weights[flat_indices[batch_slice] - start * n_groups] = counts[batch_slice]
            profiles += weights.reshape(-1, n_groups).T @ vectors
        return profiles

    def _grams(
        self, texts: Sequence[str | None], letter_mask: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the n-gram ending at each letter or word end (one column per position) and its text index."""
        padded = [f" {(text or '').lower()} " for text in texts]
        chars, text_indices = code_points("".join(padded)), run_indices(
            np.array([len(text) for text in padded])
        )
        is_letter = letter_mask[chars]
        keep_mask = is_letter | np.roll(is_letter, 1)
        chars, text_indices = (
            np.where(is_letter, chars, _SPACE)[keep_mask].astype(np.int64),
            text_indices[keep_mask],
        )
        positions = (
            np.arange(len(text_indices))
            - np.searchsorted(text_indices, np.arange(len(texts)))[text_indices]
        )
        lags = range(self.gram_letters - 1, -1, -1)
        return [
            np.where(positions >= lag, np.roll(chars, lag), _SPACE) for lag in lags
        ], text_indices


@dataclass(frozen=True)
class LanguageModel:
    """One unit-length prototype vector per language, sorted by language name."""

    space: LetterVectorSpace
    languages: Sequence[str]
    prototypes: np.ndarray


def unicode_letters() -> np.ndarray:
    """Return a boolean mask, indexed by code point, that is true for letters."""
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def fit_languages(
    docs: DataFrame,
    space: LetterVectorSpace = LetterVectorSpace(),
    *,
    max_languages: int = 1000,
) -> LanguageModel:
    """Fit one prototype per ``lang`` from all of its ``text`` values.

    Rows with a null language or no letters are ignored; duplicate rows are counted each time. Prototypes are
    collected to the driver and sent to every task, so exceeding ``max_languages`` raises ``ValueError``.
    """

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter_mask, sums = unicode_letters(), {}
        for batch in rebatch_by_bytes(batches, "text", 4 * _SLICE_BYTES):
            groups, languages = pd.factorize(
                batch["lang"].to_numpy(zero_copy_only=False)
            )
            profiles = space.bundle(
                batch["text"].to_pylist(), groups, len(languages), letter_mask
            )
            for language, profile in zip(languages, profiles.astype(np.int64)):
                sums[language] = sums.get(language, 0) + profile
        for language, profile in sums.items():
            yield pa.record_batch({"lang": [language], "profile": [profile]})

    labelled = docs.select(F.col("lang").cast("string"), "text").dropna()
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"more than {max_languages} different values of lang")
    components = (
        labelled.mapInArrow(bundle_partition, "lang string, profile array<long>")
        .select("lang", F.posexplode("profile"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("sum"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("pos", "ascending")])
    )
    sums = components["sum"].to_numpy().reshape(-1, space.dimensions).astype(np.float64)
    labels = components["lang"].to_numpy()[:: space.dimensions]
    norms = np.linalg.norm(sums, axis=1)
    is_nonzero = norms > 0
    return LanguageModel(
        space, labels[is_nonzero].tolist(), sums[is_nonzero] / norms[is_nonzero, None]
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (the highest cosine similarity, floored at 0) for each row.

    Predictions use the full ``text`` and no other column. The result is ``und`` with score 0 if the text is null
    or has no letters, or if the model has no languages. Ties are broken by language name, ascending. Rows with
    null or duplicate ids are preserved.
    """
    labels = np.array([*model.languages, UNDETERMINED], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter_mask = unicode_letters()
        for batch in rebatch_by_bytes(batches, "text", _SLICE_BYTES):
            n_texts = batch.num_rows
            profiles = model.space.bundle(
                batch["text"].to_pylist(), np.arange(n_texts), n_texts, letter_mask
            )
            norms = np.linalg.norm(profiles, axis=1)
            similarities = profiles @ model.prototypes.T / np.maximum(norms, 1)[:, None]
            is_nearest = (
                similarities
                >= similarities.max(axis=1, initial=-1, keepdims=True) - _EPSILON
            )
            best_indices = np.where(
                norms > 0, is_nearest.argmax(axis=1) if model.languages else -1, -1
            )
            scores = similarities.max(axis=1, initial=0).clip(max=1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels[best_indices],
                    "score": scores,
                }
            )

    schema = (
        StructType([docs.schema["doc_id"]])
        .add("lang_pred", "string")
        .add("score", "double")
    )
    return docs.select("doc_id", "text").mapInArrow(predict, schema)
