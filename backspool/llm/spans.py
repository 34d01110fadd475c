"""Extract candidate spans for insult detection, normalised to lower-case letters and digits.

A **span** is a word with its internal punctuation removed ("i.d.i.o.t"), a subword delimited by punctuation
("you,idiot"), a run of spaced-out letters ("i d i o t"), or consecutive words that concatenate to
a known insult ("st up id", or a phrase of individually harmless words).
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from backspool.llm.arrays import (
    TokenizedTexts,
    run_indices,
    positions_in_runs,
    rebatch_by_bytes,
    split_words,
)

_SLICE_BYTES = 4 << 20
_NON_ALPHANUMERIC_PATTERN = r"[^\pL\pN]+"
_MIN_SPACED_LETTERS = 4


class Spans(NamedTuple):
    """Dictionary-encoded spans: span i is ``spellings[index[i]]`` and belongs to the text at index ``text[i]``."""

    spellings: list[str]
    index: np.ndarray
    text: np.ndarray


def iter_word_lists(texts: pa.Array) -> Iterator[list[str]]:
    """Yield the normalised words of each text, in order."""
    for words in map(_normalize_words, _iter_raw_words(texts)):
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        yield from (
            vocabulary[token_ids].tolist()
            for token_ids in np.split(words.index, np.cumsum(words.per_text)[:-1])
        )


def extract_spans(texts: pa.Array, insults: Collection[str]) -> Iterator[Spans]:
    """Yield all spans in ``texts``, processing a few megabytes per batch."""
    text_offset = 0
    for raw in _iter_raw_words(texts):
        words = _normalize_words(raw)
        word_spans = Spans(
            _as_list(words.vocabulary), words.index, run_indices(words.per_text)
        )
        for spans in (
            word_spans,
            _subword_spans(raw),
            _multiword_spans(word_spans, insults),
        ):
            yield spans._replace(text=spans.text + text_offset)
        text_offset += len(raw.per_text)


def _iter_raw_words(texts: pa.Array) -> Iterator[TokenizedTexts]:
    for batch in rebatch_by_bytes(
        [pa.record_batch({"text": texts})], "text", _SLICE_BYTES
    ):
        yield split_words(pc.utf8_lower(batch["text"]))


def _normalize_words(raw: TokenizedTexts) -> TokenizedTexts:
    """Strip non-alphanumeric characters and merge runs of spaced-out letters into single words."""
    vocabulary = pc.replace_substring_regex(
        raw.vocabulary, _NON_ALPHANUMERIC_PATTERN, ""
    )
    word_lengths = pc.utf8_length(vocabulary).to_numpy()[raw.index]
    token_ids = raw.index[word_lengths > 0]
    text_index = run_indices(raw.per_text)[word_lengths > 0]
    is_single_char = word_lengths[word_lengths > 0] == 1
    continues_run = np.append(
        False,
        is_single_char[1:] & is_single_char[:-1] & (text_index[1:] == text_index[:-1]),
    )[: len(token_ids)]
    run_starts = np.flatnonzero(~continues_run)
    run_lengths = np.diff(run_starts, append=len(token_ids))
    is_spaced_word = run_lengths >= _MIN_SPACED_LETTERS
    merged_words = []
    for start, length in zip(run_starts[is_spaced_word], run_lengths[is_spaced_word]):
        merged_words.append(
            "".join(vocabulary.take(token_ids[start : start + length]).to_pylist())
        )
        token_ids[start] = len(vocabulary) + len(merged_words) - 1
    keep_mask = ~(continues_run & np.repeat(is_spaced_word, run_lengths))
    encoded = pa.concat_arrays(
        [vocabulary, pa.array(merged_words, vocabulary.type)]
    ).dictionary_encode()
    word_counts = np.bincount(text_index[keep_mask], minlength=len(raw.per_text))
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy()[token_ids[keep_mask]],
        word_counts,
    )


def _subword_spans(raw: TokenizedTexts) -> Spans:
    """Split words that contain internal punctuation into subword spans."""
    has_separator = pc.match_substring_regex(
        raw.vocabulary, rf"[\pL\pN]{_NON_ALPHANUMERIC_PATTERN}[\pL\pN]"
    )
    subwords = pc.split_pattern_regex(
        pc.if_else(has_separator, raw.vocabulary, None), _NON_ALPHANUMERIC_PATTERN
    )
    offsets = subwords.offsets.to_numpy()
    n_subwords = np.diff(offsets)[raw.index]
    subword_ids = np.repeat(offsets[raw.index], n_subwords) + positions_in_runs(
        n_subwords
    )
    return Spans(
        _as_list(subwords.values),
        subword_ids,
        np.repeat(run_indices(raw.per_text), n_subwords),
    )


def _multiword_spans(words: Spans, insults: Collection[str]) -> Spans:
    """Find runs of two or more words that spell an insult, extending a run only while it is a prefix of one."""
    prefixes = {
        insult[:length] for insult in insults for length in range(1, len(insult))
    }
    is_prefix = np.array([spelling in prefixes for spelling in words.spellings], bool)
    matches, text_indices = [], []
    for start in np.flatnonzero(is_prefix[words.index]).tolist():
        candidate = words.spellings[words.index[start]]
        end = start + 1
        while (
            candidate in prefixes
            and end < len(words.index)
            and words.text[end] == words.text[start]
        ):
            candidate = candidate + words.spellings[words.index[end]]
            end = end + 1
            if candidate in insults:
                matches.append(candidate)
                text_indices.append(words.text[start])
    return Spans(matches, np.arange(len(matches)), np.array(text_indices, np.int64))


def _as_list(strings: pa.Array) -> list[str]:
    return strings.to_numpy(zero_copy_only=False).tolist()
