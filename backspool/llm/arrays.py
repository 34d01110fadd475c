"""NumPy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What a row weighs besides its text, so that a slice of empty texts is bounded too.
_ROW_BYTES = 64
# So many 64-bit values stay in the CPU's cache from one step of a computation to the next.
_CACHED_VALUES = 1 << 15


class TokenizedTexts(NamedTuple):
    """The words of some texts, one text after another."""

    vocabulary: pa.Array
    index: np.ndarray
    per_text: np.ndarray


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches that hold ``max_bytes`` of ``column``, plus at most one row."""
    pending, room = [], max_bytes
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
        start, taken = 0, 0
        while start < batch.num_rows:
            stop = min(int(np.searchsorted(ends, taken + room)) + 1, batch.num_rows)
            pending.append(batch.slice(start, stop - start))
            room -= ends[stop - 1] - taken
            start, taken = stop, ends[stop - 1]
            if room <= 0:
                yield pa.concat_batches(pending)
                pending, room = [], max_bytes
    if pending:
        yield pa.concat_batches(pending)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split at ASCII white space. A null text has no words."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    words = pieces.flatten()
    real = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(real).dictionary_encode()
    owners = pieces.value_parent_indices().to_numpy()[real]
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.bincount(owners, minlength=len(texts)),
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """For consecutive runs of the given lengths, the number of each element's run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """For consecutive runs of the given lengths, each element's position in its run."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers in place, with the shifts and multipliers of SplitMix64."""
    flat = values.reshape(-1)
    for start in range(0, len(flat), _CACHED_VALUES):
        some = flat[start : start + _CACHED_VALUES]
        some ^= some >> 30
        some *= np.uint64(0xBF58476D1CE4E5B9)
        some ^= some >> 27
        some *= np.uint64(0x94D049BB133111EB)
        some ^= some >> 31
    return flat.reshape(values.shape)


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One unsigned 64-bit hash per row of some 64-bit integer columns."""
    hashes = np.ones(1, np.uint64)
    for column in columns:
        hashes *= np.uint64(0xD1342543DE82EF95)
        hashes = hashes + column.view(np.uint64)
    return mix64(hashes)
