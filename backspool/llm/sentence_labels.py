"""Derive sentence labels from document labels, for a training sample that fits in memory.

Every sentence of a clean document is clean. A toxic document is mostly clean too, so its sentences are
labelled toxic only if they contain a **candidate term**: a word that is far more frequent in toxic
documents or, for documents with no such word, a similarly overrepresented phrase.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from backspool.llm.spans import extract_spans, iter_word_lists

_SENTENCE_END = re.compile(r"(?<=\S\S[.!?])\s+|\n")
_STEM_LENGTHS = range(4, 9)
# A candidate word is _SUSPECT_ODDS times likelier in toxic text than in clean text, with a log-likelihood ratio of
# at least _MIN_EVIDENCE nats against _CHANCE_ODDS, which differences in language or topic alone can produce.
_SUSPECT_ODDS = 12
_CHANCE_ODDS = 2
_MIN_EVIDENCE = 6.0
# There are far more phrases than words, so a phrase needs more evidence.
_PHRASE_WORDS, _MIN_PHRASE_EVIDENCE = (3, 2), 15.0
# A phrase's context is taken at this distance, because the phrase may be part of a longer insult.
_PHRASE_CONTEXT_DISTANCE = 4


class LabelledSentences(NamedTuple):
    """The candidate terms of each toxic sentence, and the vocabulary of the clean sentences."""

    toxic: list[tuple[str, ...]]
    clean_words: list[str]


def label_sentences(texts: pa.Array, is_toxic: np.ndarray) -> LabelledSentences:
    """Label sentences from per-document toxicity labels. Candidate phrases are stored without spaces, like spans."""
    toxic_texts = texts.filter(is_toxic)
    clean_texts = texts.filter(~is_toxic)
    clean_counts = _count_independent_uses(iter_word_lists(clean_texts))
    candidates = _candidate_words(
        _count_independent_uses(iter_word_lists(toxic_texts)), clean_counts
    )
    unmatched_texts = [
        words for words in iter_word_lists(toxic_texts) if candidates.isdisjoint(words)
    ]
    for n_words in _PHRASE_WORDS:
        candidates |= _candidate_phrases(unmatched_texts, clean_texts, n_words)
        unmatched_texts = [
            words
            for words in unmatched_texts
            if candidates.isdisjoint(_word_ngrams(words, n_words))
        ]

    sentences = [
        sentence
        for text in toxic_texts.to_pylist()
        for sentence in _SENTENCE_END.split(text)
    ]
    sentence_terms = defaultdict(set)
    for spans in extract_spans(pa.array(sentences, pa.string()), candidates):
        is_candidate = np.array([term in candidates for term in spans.spellings], bool)[
            spans.index
        ]
        for sentence_id, term_id in zip(
            spans.text[is_candidate], spans.index[is_candidate]
        ):
            sentence_terms[sentence_id].add(spans.spellings[term_id])
    return LabelledSentences(
        [tuple(sorted(terms)) for terms in sentence_terms.values()],
        sort_by_frequency(clean_counts),
    )


def _count_independent_uses(
    texts: Iterable[list[str]], context_distance: int = 1
) -> Counter:
    """Compute each word's document frequency, skipping repeats of its first context so that duplicates count once.

    A later occurrence counts only if both neighbours, ``context_distance`` away, differ from the first occurrence's.
    """
    first_context = {}
    counts = Counter()
    padding = [None] * context_distance
    for words in texts:
        independent_words = set()
        for before, word, after in zip(
            [*padding, *words], words, [*words[context_distance:], *padding]
        ):
            if word not in first_context:
                first_context[word] = before or "", after or ""
            elif before == first_context[word][0] or after == first_context[word][1]:
                continue
            independent_words.add(word)
        counts.update(independent_words)
    return counts


class _ToxicityOdds(NamedTuple):
    """Tests whether a term is overrepresented in toxic text. ``even`` is the baseline toxic-to-clean count ratio."""

    even: float
    min_evidence: float

    def lean_toxic(self, n_toxic: int, n_clean: int) -> bool:
        return n_toxic > _SUSPECT_ODDS * self.even * n_clean

    def are_telling(self, n_toxic: int, n_clean: int) -> bool:
        p_toxic = n_toxic / (n_toxic + n_clean)
        p_null = 1 / (1 + 1 / (_CHANCE_ODDS * self.even))
        evidence = n_toxic * math.log(p_toxic / p_null) + (
            n_clean and n_clean * math.log((1 - p_toxic) / (1 - p_null))
        )
        return self.lean_toxic(n_toxic, n_clean) and evidence >= self.min_evidence


def _word_ngrams(words: list[str], n_words: int) -> list[str]:
    return [*map("".join, zip(*(words[start:] for start in range(n_words))))]


def _candidate_phrases(
    toxic_texts: list[list[str]], clean_texts: pa.Array, n_words: int
) -> set[str]:
    toxic_counts = _count_independent_uses(
        (_word_ngrams(words, n_words) for words in toxic_texts),
        _PHRASE_CONTEXT_DISTANCE,
    )
    repeated = {phrase for phrase, n in toxic_counts.items() if n > 1}
    clean_counts = Counter()
    n_clean_words = 0
    for words in iter_word_lists(clean_texts):
        clean_counts.update(repeated.intersection(_word_ngrams(words, n_words)))
        n_clean_words += len(words)
    odds = _ToxicityOdds(
        (sum(map(len, toxic_texts)) + 1) / (n_clean_words + 1), _MIN_PHRASE_EVIDENCE
    )
    return {
        phrase
        for phrase in repeated
        if odds.are_telling(toxic_counts[phrase], clean_counts[phrase])
    }


def _candidate_words(toxic_counts: Counter, clean_counts: Counter) -> set[str]:
    """Return the words that are far more frequent in toxic texts. Counts of rare words are pooled by stem."""
    odds = _ToxicityOdds(
        (toxic_counts.total() + 1) / (clean_counts.total() + 1), _MIN_EVIDENCE
    )
    significant_words = {
        word
        for word, n in toxic_counts.items()
        if odds.are_telling(n, clean_counts[word])
    }
    toxic_stems, clean_stems = Counter(), Counter()
    for word in toxic_counts.keys() - significant_words:
        toxic_stems.update(dict.fromkeys(_stems(word), toxic_counts[word]))
    for word, n in clean_counts.items():
        clean_stems.update(
            dict.fromkeys(filter(toxic_stems.__contains__, _stems(word)), n)
        )
    significant_stems = {
        stem
        for stem, n in toxic_stems.items()
        if odds.are_telling(n, clean_stems[stem])
    }
    overrepresented = (
        word
        for word, n in toxic_counts.items()
        if odds.lean_toxic(n, clean_counts[word])
    )
    return significant_words.union(
        word
        for word in overrepresented
        if not significant_stems.isdisjoint(_stems(word))
    )


def _stems(word: str) -> list[str]:
    return [word[:length] for length in _STEM_LENGTHS if length <= len(word)]


def sort_by_frequency(counts: Counter) -> list[str]:
    return sorted(counts, key=lambda word: (-counts[word], word))
