"""Sort the words of a text buffer by pointer, with multikey quicksort (Bentley and Sedgewick, 1997).

Words are sorted without copying them out of the buffer. A pointer is a word's start offset, and its sort
key runs from there to the first zero byte. Each slice of pointers is partitioned three ways around a pivot
character, and only the equal partition advances to the next character. A "character" here is eight bytes.
All unsorted slices are partitioned in the same step, so each recursion level takes a few NumPy passes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from backspool.llm.arrays import run_indices

_CHARACTER_BYTES = 8
# With this many pointers or fewer, it is cheaper to finish by comparing whole words.
_SMALL_SORT_THRESHOLD = 64

# Byte lookup table: lowercases A-Z, keeps a-z and non-ASCII bytes, and maps the rest to zero, the word separator.
_CASE_FOLD_TABLE = np.array(
    [
        bytes([byte]).lower()[0] * (byte > 127 or chr(byte).isalpha())
        for byte in range(256)
    ],
    np.uint8,
)


class WordBuffer(NamedTuple):
    """Concatenated case-folded texts, with each word's start offset, end offset and text index."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBuffer:
        """Tokenize ``texts`` into runs of ASCII letters and non-ASCII characters. A null text has no words."""
        texts = texts.fill_null("").cast(pa.large_binary())
        _, offsets, values = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        folded = _CASE_FOLD_TABLE[
            np.frombuffer(values or b"", np.uint8)[offsets[0] : offsets[-1]]
        ]
        offsets = offsets - offsets[0]
        # Insert a zero byte before every text, and pad the end with a full character of zeros.
        data = np.insert(
            folded, np.append(offsets, [len(folded)] * _CHARACTER_BYTES), 0
        )
        in_word = data != 0
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1)
            .astype(np.uint32)
            .reshape(-1, 2)
            .T
        )
        word_counts = np.diff(
            np.searchsorted(starts, offsets + np.arange(len(offsets)))
        )
        return cls(
            data,
            starts.copy(),
            ends.copy(),
            np.repeat(np.arange(len(texts), dtype=np.int32), word_counts),
        )

    def characters(self, word_ids: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        """Return the character at byte offset ``depth`` of each word as an integer, zero-padded past the word's end."""
        sliding_view = np.ndarray(
            len(self.data) - _CHARACTER_BYTES + 1, ">u8", self.data, strides=(1,)
        )
        pointers = self.starts[word_ids] + depth
        padding_bytes = _CHARACTER_BYTES - np.minimum(
            self.ends[word_ids] - pointers, _CHARACTER_BYTES
        )
        padding_bits = (8 * padding_bytes).astype(np.uint8)
        return sliding_view[pointers].astype(np.uint64) >> padding_bits << padding_bits

    def spellings(self, word_ids: np.ndarray) -> pa.Array:
        """Return the given words as strings."""
        # Interleaving the start and end offsets gives an array that alternates between words and separators.
        offsets = np.column_stack([self.starts, self.ends]).astype(np.int64).ravel()
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        segments = pa.Array.from_buffers(
            pa.large_string(), max(len(offsets) - 1, 0), buffers
        )
        return segments.take(2 * word_ids.astype(np.int64)).cast(pa.string())


class _Slices(NamedTuple):
    """Concatenated unsorted slices. ``words`` and ``characters`` are per word; the other fields are per slice.

    A slice's words share a prefix of ``depth`` bytes, and ``place`` is its start offset in the sorted output.
    """

    words: np.ndarray
    characters: np.ndarray
    size: np.ndarray
    place: np.ndarray
    depth: np.ndarray


def sort_words(buffer: WordBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the words bytewise, and a mask marking the start of each run of equal words.

    The sort is stable, so equal words keep the order of their texts.
    """
    n_words = len(buffer.starts)
    order = np.empty(n_words, np.int32)
    is_run_start = np.zeros(n_words, bool)
    word_ids = np.arange(n_words, dtype=np.int32)
    rng = np.random.default_rng(0)
    slices = _Slices(
        word_ids, buffer.characters(word_ids, 0), *np.array([[n_words], [0], [0]])
    )
    while len(slices.words) > _SMALL_SORT_THRESHOLD:
        slices = _partition_slices(buffer, slices, rng, order, is_run_start)

    slice_ids = run_indices(slices.size)
    keys = [
        buffer.data[buffer.starts[word_id] : buffer.ends[word_id]].tobytes()
        for word_id in slices.words
    ]
    prev_key = None
    for pos, (_, key, word_id) in zip(
        _expand_ranges(slices.place, slices.size),
        sorted(zip(slice_ids, keys, slices.words)),
    ):
        order[pos], is_run_start[pos], prev_key = word_id, key != prev_key, key
    return order, is_run_start


def _partition_slices(
    buffer: WordBuffer,
    slices: _Slices,
    rng: np.random.Generator,
    order: np.ndarray,
    is_run_start: np.ndarray,
) -> _Slices:
    """Partition every slice around a random median-of-three pivot and return the slices that remain unsorted.

    Completed runs are written to ``order`` and ``is_run_start`` in place.
    """
    word_ids, characters, sizes, offsets, depths = slices
    bounds = np.append(0, np.cumsum(sizes))
    pivots = np.sort(
        characters[bounds[:-1] + rng.integers(sizes, size=(3, len(sizes)))], axis=0
    )[1]
    word_pivots = np.repeat(pivots, sizes)
    less, equal, greater = (
        np.flatnonzero(op(characters, word_pivots))
        for op in (np.less, np.equal, np.greater)
    )
    n_less, n_equal, n_greater = (
        np.diff(np.searchsorted(partition, bounds))
        for partition in (less, equal, greater)
    )

    is_complete = (pivots & 0xFF == 0) | (n_equal == 1)
    equal_ids = word_ids[equal]
    in_complete_run = np.repeat(is_complete, n_equal)
    equal_offsets = offsets + n_less
    order[_expand_ranges(equal_offsets[is_complete], n_equal[is_complete])] = equal_ids[
        in_complete_run
    ]
    is_run_start[equal_offsets[is_complete]] = True

    tied_ids = equal_ids[~in_complete_run]
    n_tied = n_equal * ~is_complete
    next_depths = depths + _CHARACTER_BYTES
    unequal = np.concatenate([less, greater])
    sizes = np.concatenate([n_less, n_greater, n_tied])
    return _Slices(
        np.concatenate([word_ids[unequal], tied_ids]),
        np.concatenate(
            [
                characters[unequal],
                buffer.characters(tied_ids, np.repeat(next_depths, n_tied)),
            ]
        ),
        sizes[sizes > 0],
        np.concatenate([offsets, equal_offsets + n_equal, equal_offsets])[sizes > 0],
        np.concatenate([depths, depths, next_depths])[sizes > 0],
    )


def _expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given ``starts`` and ``sizes``."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )
