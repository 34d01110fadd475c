"""Tests comparing the Katz backoff model with a dict-based implementation of the textbook formulas."""

import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from backspool.llm import blocks, jobs
from backspool.llm.katz import GoodTuring, fit_and_score, fit_katz, score_texts
from tests.builders import values
from tests.llm.texts import EDGE_CASE_ROWS, assert_matches_sql, documents

END = b""


def tokens(text: str | None) -> list[bytes]:
    return [END, *(text or "").encode().lower().split(), END]


class ReferenceKatz:
    def __init__(self, texts, order, n_unseen_words):
        self.order = order
        self.n_unseen_words = n_unseen_words
        self.following = defaultdict(Counter)
        for sequence in map(tokens, texts):
            for end in range(1, len(sequence)):
                for start in range(max(end - order + 1, 0), end + 1):
                    self.following[tuple(sequence[start:end])][sequence[end]] += 1
        self.n_with_count = Counter(
            (len(h), count)
            for h, word_counts in self.following.items()
            for count in word_counts.values()
        )
        self.seen, self.weights = {}, {}
        for history in sorted(self.following, key=len):
            discounted_counts = {
                word: self.discounted(len(history), count)
                for word, count in self.following[history].items()
            }
            total = self.following[history].total() + (
                discounted_counts == self.following[history]
            )
            self.seen[history] = {
                word: count / total for word, count in discounted_counts.items()
            }
            backoff_normalizer = (
                1
                - sum(self.probability(history[1:], word) for word in discounted_counts)
                if history
                else n_unseen_words
            )
            self.weights[history] = (
                1 - sum(self.seen[history].values())
            ) / backoff_normalizer

    def discounted(self, history_length, count):
        points = [
            (math.log(r), math.log(n))
            for r in range(1, 7)
            if (n := self.n_with_count[history_length, r])
        ]
        slope = statistics.linear_regression(*zip(*points)).slope
        if count > 5 or slope >= -1:
            return count
        n = {r: r**slope for r in range(1, 7)}
        ratio = ((count + 1) * n[count + 1] / n[count] / count - 6 * n[6] / n[1]) / (
            1 - 6 * n[6] / n[1]
        )
        return math.ceil(count * ratio * 2**16) / 2**16

    def probability(self, history, word):
        if word in self.seen.get(history, ()):
            return self.seen[history][word]
        return self.weights.get(history, 1) * (
            self.probability(history[1:], word) if history else 1
        )

    def score(self, text):
        sequence = tokens(text)
        histories = (
            tuple(sequence[max(end - self.order + 1, 0) : end])
            for end in range(1, len(sequence))
        )
        return sum(
            math.log10(self.probability(*ngram))
            for ngram in zip(histories, sequence[1:])
        )


def make_zipf_texts(seed: int, n_texts: int) -> list[str]:
    rng = random.Random(seed)
    lengths = (rng.randrange(60) for _ in range(n_texts))
    return [
        " ".join(f"{rng.choice('wWÉ')}{int(rng.paretovariate(0.6))}" for _ in range(n))
        for n in lengths
    ]


@pytest.mark.parametrize("order", [3, 4])
def test_scores_match_normalized_reference_model(spark, order):
    training_texts = [*make_zipf_texts(0, 150), None, *["always the same words"] * 9]
    model = fit_katz(documents(spark, training_texts), order=order, block_bytes=2000)
    reference = ReferenceKatz(training_texts, order, model.n_unseen_words)
    for history in [(), (END,), (b"w1", b"w1"), (b"always", b"the"), (b"never", b"w2")]:
        vocabulary_mass = sum(
            reference.probability(history, word) for word in reference.following[()]
        )
        assert vocabulary_mass + model.n_unseen_words * reference.probability(
            history, b"unknown"
        ) == pytest.approx(1, abs=1e-12)

    docs_df = documents(
        spark,
        [*training_texts[:20], *make_zipf_texts(1, 30), "always the other words"],
        EDGE_CASE_ROWS,
    )
    input_rows = values(docs_df, "doc_id", "text")
    actual = values(score_texts(docs_df, model), "doc_id", "n_tokens", "score")
    assert actual == [
        (doc_id, len(tokens(text)) - 1, pytest.approx(reference.score(text)))
        for doc_id, text in input_rows
    ]


def test_fit_and_score_matches_reference_with_multi_stage_shuffle(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", 3)
    texts = make_zipf_texts(2, 60)
    training_texts = [text for doc_id, text in enumerate(texts) if doc_id % 3]
    docs_df = documents(spark, texts, [(None, "w1 w2 unheard")])
    reference = ReferenceKatz(
        training_texts,
        2,
        fit_katz(documents(spark, training_texts), order=1).n_unseen_words,
    )
    actual = values(
        fit_and_score(docs_df, F.col("doc_id") % 3 > 0, order=2, block_bytes=2000),
        "doc_id",
        "score",
    )
    assert actual == [
        (doc_id, pytest.approx(reference.score(text)))
        for doc_id, text in values(docs_df, "doc_id", "text")
    ]


def test_total_discount_equals_singleton_count():
    counts_of_counts = {count: 3600 // count**2 for count in range(1, 8)}
    rounding_tolerance = sum(counts_of_counts.values()) / 2**16
    assert (
        3600 - rounding_tolerance
        <= GoodTuring.estimate(counts_of_counts, 9000, 5).freed
        <= 3600
    )


def test_discounts_are_monotonic_when_duplicates_skew_counts_of_counts():
    counts = np.arange(1, 7)
    ratios = (
        GoodTuring.estimate(
            {1: 9000, 2: 900, 3: 40, 4: 0, 5: 300, 6: 12}, 20_000, 5
        ).discounted(counts)
        / counts
    )
    assert 0 < ratios[0] and (np.diff(ratios) > 0).all() and ratios[-1] == 1


def test_empty_model_returns_finite_scores_and_empty_input_returns_no_rows(spark):
    model = fit_katz(documents(spark))
    (row,) = score_texts(documents(spark, [None]), model).collect()
    assert row[1:5] == (1, 0, 0, 0.0) and -1 < row.score < 0
    assert score_texts(documents(spark), model).isEmpty()


def test_job_matches_sql_and_beats_unigram_baseline_on_held_out_text(spark, sample_dir):
    scores_df = jobs.score_with_language_model(spark, sample_dir)
    assert_matches_sql(scores_df, "unigram_scores.sql", sample_dir)
    assert values(scores_df.filter("held_out"), "sum(score) > sum(base_score)") == [
        True
    ]
