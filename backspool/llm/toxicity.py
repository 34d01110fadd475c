"""Toxicity scoring with a string-kernel SVM and a Nyström approximation.

The SVM is trained on labelled sentences. Each sentence is a bag of :mod:`spans` and takes its maximum span
score (multiple-instance learning; Andrews, Tsochantaridis and Hofmann, 2003). Each text takes its maximum
sentence score, so length does not dilute an insult. Spans are compared with the subsequence
kernel, which matches obfuscations such as "idxiot" and "stuuupid" to the original words.

The kernel is evaluated only against a few hundred landmark spans, so the model is small and a
task scores each distinct span once.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backspool.llm.arrays import run_indices
from backspool.llm.sentence_labels import (
    LabelledSentences,
    sort_by_frequency,
    label_sentences,
)
from backspool.llm.spans import extract_spans
from backspool.llm.string_kernel import Landmarks, SubsequenceKernel
from backspool.llm.svm import SigmoidCalibrator, fit_svm
from backspool.sources.scratch import materialize_lookup_table

THRESHOLD = 0.3

_VARIANTS_PER_WORD = 2
_MINING_ROUNDS = 4
# Every Nth example is held out for score calibration.
_CALIBRATION_STRIDE = 4
_WORD_BATCH_SIZE = 512
# Longer spans are scored in sliding windows of this size with 50% overlap.
_MAX_WINDOW_CHARS = 64
_MAX_CACHED_WORDS = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    """A kernel SVM that scores text spans for toxicity.

    A span's margin is ``bias`` plus its similarities to the landmarks, weighted by ``coefficients``.
    ``insults`` holds the positive training spans, which are also matched across word boundaries.
    """

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float
    insults: frozenset[str] = frozenset()
    calibration: SigmoidCalibrator = SigmoidCalibrator()

    def margins(self, spans: Sequence[str]) -> np.ndarray:
        span_windows = [*map(_sliding_windows, spans)]
        windows = [*itertools.chain(*span_windows)]
        max_margins = np.full(len(spans), -np.inf)
        batches = (
            windows[start : start + _WORD_BATCH_SIZE]
            for start in range(0, len(windows), _WORD_BATCH_SIZE)
        )
        margins = np.concatenate(
            [
                [],
                *(
                    self.landmarks.similarities(batch) @ self.coefficients
                    for batch in batches
                ),
            ]
        )
        np.maximum.at(
            max_margins, run_indices(np.fromiter(map(len, span_windows), int)), margins
        )
        return self.bias + max_margins

    def score(self, text: Column | str = "text") -> Column:
        """Return a toxicity score from 0 to 1 for the whole text. Null texts and texts without words score 0."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            cache: dict[str, float] = {}
            for texts in batches:
                yield pa.array(self.calibration(self.worst_margins(texts, cache)))

        return toxicity(text)

    def worst_margins(self, texts: pa.Array, cache: dict[str, float]) -> np.ndarray:
        """Return the maximum span margin of each text. ``cache`` stores span margins across calls."""
        max_margins = np.full(len(texts), -np.inf)
        for spans in extract_spans(texts, self.insults):
            if len(cache) > _MAX_CACHED_WORDS:
                cache.clear()
            uncached = [span for span in spans.spellings if span not in cache]
            cache.update(zip(uncached, self.margins(uncached).tolist()))
            np.maximum.at(
                max_margins,
                spans.text,
                np.array([cache[span] for span in spans.spellings])[spans.index],
            )
            for span in {span for span in uncached if len(span) > _MAX_WINDOW_CHARS}:
                del cache[span]
        return max_margins


def _sliding_windows(span: str) -> list[str]:
    step = _MAX_WINDOW_CHARS // 2
    return [
        span[start : start + _MAX_WINDOW_CHARS]
        for start in range(0, max(len(span) - step, 1), step)
    ]


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row of ``docs``.

    The score depends only on ``text``; null and empty texts score 0. Rows with null or duplicate ids are kept.
    """
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged. Null and empty texts are kept."""
    return docs.filter(model.score() < threshold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, *, max_per_class: int = 2500, seed: int = 0
) -> DataFrame:
    """Sample up to ``max_per_class`` documents per class by hash, returning ``text`` and ``toxic``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels and labels without a document are
    ignored, and a document with conflicting labels is treated as toxic.
    """
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .dropna()
        .join(docs, "doc_id", "semi")
    )
    doc_labels = valid_labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    clean, toxic = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"))
        .limit(max_per_class)
        for label in (False, True)
    )
    return (
        docs.select("doc_id", "text")
        .join(materialize_lookup_table(clean.union(toxic), "sample"), "doc_id")
        .drop("doc_id")
    )


def fit_toxicity(
    examples: DataFrame,
    *,
    max_examples: int = 5000,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    n_landmarks: int = 384,
    cost: float = 10.0,
    words_per_round: int = 2000,
    seed: int = 0,
) -> ToxicityModel:
    """Train on at most ``max_examples`` distinct rows of ``text`` and ``toxic``, collected to the driver.

    A row may be one sentence or a whole document; see :mod:`backspool.llm.sentence_labels`. Scores are
    calibrated on a 25% holdout set, using a separate model trained on the remaining rows. Rows with a null
    are ignored. If a class is missing, or no word or phrase distinguishes the toxic rows, the model flags nothing.

    The SVM is fitted in four rounds with hard negative mining: between rounds, all clean words are scored
    and the top ``words_per_round`` are added to the negative examples.
    """
    distinct = (
        examples.select("text", F.col("toxic").cast("boolean")).dropna().distinct()
    )
    sample = (
        distinct.orderBy(F.xxhash64(F.lit(seed), "text"), "toxic")
        .limit(max_examples)
        .toArrow()
    )
    texts = sample["text"].combine_chunks()
    toxic = sample["toxic"].to_numpy()
    is_holdout = np.arange(len(texts)) % _CALIBRATION_STRIDE == 0
    calibration_model, model = (
        _fit(label_sentences(*dataset), kernel, n_landmarks, cost, words_per_round)
        for dataset in [(texts.filter(~is_holdout), toxic[~is_holdout]), (texts, toxic)]
    )
    if not (calibration_model.landmarks.words and model.landmarks.words):
        return model
    return replace(
        model,
        calibration=SigmoidCalibrator.fit(
            calibration_model.worst_margins(texts.filter(is_holdout), {}),
            toxic[is_holdout],
        ),
    )


def _fit(
    sentences: LabelledSentences,
    kernel: SubsequenceKernel,
    n_landmarks: int,
    cost: float,
    words_per_round: int,
) -> ToxicityModel:
    """Alternate between fitting the SVM and selecting its training examples.

    Positives are the top-scoring span of each toxic sentence; negatives are the top-scoring clean words so far.
    The landmarks are the most frequent positives and the hardest negatives.
    """
    model = ToxicityModel(Landmarks(kernel, []), np.empty(0), -1.0)
    if not sentences.toxic or not sentences.clean_words:
        return model
    candidates = positives = sort_by_frequency(
        Counter(itertools.chain(*sentences.toxic))
    )
    negative_pool, hard_negatives = [
        window for word in sentences.clean_words for window in _sliding_windows(word)
    ], []
    negatives = negative_pool[:words_per_round]
    for rounds_left in range(_MINING_ROUNDS - 1, -1, -1):
        landmarks = Landmarks(
            kernel,
            list(dict.fromkeys([*positives[: n_landmarks // 2], *hard_negatives]))[
                :n_landmarks
            ],
        )
        feature_map = landmarks.nystroem_map()
        augmented_positives = [*positives, *_generate_obfuscations(positives)]
        features = (
            landmarks.similarities([*augmented_positives, *negatives]) @ feature_map
        )
        weights, bias = fit_svm(
            features, np.arange(len(features)) < len(augmented_positives), cost
        )
        model = ToxicityModel(
            landmarks, feature_map @ weights, bias, frozenset(positives)
        )
        if rounds_left:
            margin_by_span = dict(zip(candidates, model.margins(candidates)))
            positives = sort_by_frequency(
                Counter(max(words, key=margin_by_span.get) for words in sentences.toxic)
            )
            negative_pool = [
                negative_pool[i]
                for i in np.argsort(-model.margins(negative_pool), kind="stable")
            ]
            hard_negatives += negative_pool[: n_landmarks // 2 // (_MINING_ROUNDS - 1)]
            negatives = list(
                dict.fromkeys([*negatives, *negative_pool[:words_per_round]])
            )
    return model


def _generate_obfuscations(words: Sequence[str]) -> list[str]:
    """Generate variants of each word with one character inserted, so the SVM generalises to obfuscated insults."""
    rng = np.random.default_rng(0)
    insertions = (
        (word, rng.integers(1, max(len(word), 2)))
        for word in words
        for _ in range(_VARIANTS_PER_WORD)
    )
    return [
        word[:pos] + rng.choice([word[pos - 1], "x"]) + word[pos:]
        for word, pos in insertions
    ]
