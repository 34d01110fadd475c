"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between words.

Two words are similar if they contain the same characters in the same order, adjacent or not. Each
occurrence of a subsequence is weighted by ``decay`` raised to the number of characters it skips, so an
inserted character weakens a match but does not break it. Occurrences that skip more than ``max_gaps``
characters have negligible weight and are pruned (Seewald and Kleedorfer, 2007), which makes the cost
linear in word length.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from backspool.llm.arrays import code_points, hash_rows, run_indices, positions_in_runs


class SubsequenceVectors(NamedTuple):
    """Sparse unit vectors with one entry per word and distinct subsequence, whose hash is ``hashes[code]``."""

    hashes: np.ndarray
    word: np.ndarray
    code: np.ndarray
    weight: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """The normalised kernel over subsequences of ``length`` characters, raised to the power ``degree``.

    Each word is padded with a leading and a trailing space, which count as characters. The exponent
    reduces the similarity of words that share only a syllable.
    """

    length: int = 3
    decay: float = 0.7
    max_gaps: int = 3
    degree: int = 2

    def subsequences(self, words: Sequence[str]) -> SubsequenceVectors:
        padded_lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
        chars = code_points("".join(f" {word} " for word in words)).astype(np.int64)
        char_to_word = run_indices(padded_lengths)
        remaining_chars = padded_lengths[char_to_word] - positions_in_runs(
            padded_lengths
        )
        hashes, word_indices, gaps = [], [], []
        for offsets in itertools.combinations(
            range(1, self.length + self.max_gaps), self.length - 1
        ):
            start = np.flatnonzero(remaining_chars > offsets[-1])
            hashes.append(hash_rows(chars[start + offset] for offset in (0, *offsets)))
            word_indices.append(char_to_word[start])
            gaps.append(np.full(len(start), offsets[-1] + 1 - self.length))
        codes, unique_hashes = pd.factorize(np.concatenate(hashes))
        # Pack word, subsequence and gap count into one sort key so a word's repeated subsequences are adjacent.
        entries = np.sort(
            np.concatenate(word_indices) << 40 | codes << 8 | np.concatenate(gaps)
        )
        group_starts = np.flatnonzero(np.diff(entries >> 8, prepend=-1))
        weight = np.add.reduceat(
            (self.decay ** np.arange(self.max_gaps + 1))[entries & 0xFF], group_starts
        )
        word = entries[group_starts] >> 40
        code = entries[group_starts] >> 8 & 0xFFFFFFFF
        return SubsequenceVectors(
            unique_hashes,
            word,
            code,
            weight / np.sqrt(np.bincount(word, weight**2))[word],
        )


class Landmarks:
    """A few hundred fixed words, with an inverted index by subsequence to score other words against all at once."""

    def __init__(self, kernel: SubsequenceKernel, words: Sequence[str]) -> None:
        self.kernel, self.words = kernel, list(words)
        vectors = kernel.subsequences(self.words)
        order = np.argsort(vectors.code, kind="stable")
        self._hashes = pd.Index(vectors.hashes)
        self._landmark = vectors.word[order]
        self._weight = vectors.weight[order]
        # An extra empty posting list at the end handles subsequences that occur in no landmark.
        self._sizes = np.bincount(vectors.code, minlength=len(vectors.hashes) + 1)
        self._starts = np.cumsum(self._sizes) - self._sizes

    def similarities(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix between ``words`` (rows) and the landmarks (columns)."""
        query_vectors = self.kernel.subsequences(words)
        n_landmarks = len(self.words)
        list_ids = self._hashes.get_indexer(query_vectors.hashes)[query_vectors.code]
        entry_index = run_indices(self._sizes[list_ids])
        posting_index = self._starts[list_ids][entry_index] + positions_in_runs(
            self._sizes[list_ids]
        )
        flat_index = (
            query_vectors.word[entry_index] * n_landmarks
            + self._landmark[posting_index]
        )
        dot_products = np.bincount(
            flat_index,
            query_vectors.weight[entry_index] * self._weight[posting_index],
            len(words) * n_landmarks,
        )
        return dot_products.reshape(len(words), n_landmarks) ** self.kernel.degree

    def nystroem_map(self) -> np.ndarray:
        """Return the matrix that maps landmark similarities to features whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.similarities(self.words))
        above_tolerance = eigenvalues > 1e-6
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
