"""Serialize numeric columns into a single compressed binary value.

A corpus has several n-grams per word. Stored as Spark rows, they would take about four times their
packed size, and many times the size of the corpus itself.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import zstandard

Columns = Sequence[np.ndarray]

# Per-column header: encoding, bytes stored per value and number of values.
_HEADER_FORMAT = "<BBQ"
_FLOATS, _INTEGERS, _DIFFERENCES = range(3)


def pack(columns: Columns, ascending: bool = False) -> bytes:
    """Compress columns of 64-bit integers or floats.

    Integers are split into one byte plane per byte position, which separates their predictable high
    bytes from the rest. Set ``ascending`` to delta-encode a first column that is roughly sorted.
    """
    # The savings come from entropy coding, so match finding is kept as cheap as possible.
    params = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=11, min_match=7, strategy=zstandard.STRATEGY_FAST
    )
    compressor = zstandard.ZstdCompressor(compression_params=params).compressobj()
    output = []
    for column in columns:
        if column.dtype.kind == "f":
            encoding, width, chunks = _FLOATS, 8, [column]
        else:
            values = np.ascontiguousarray(column).view(np.uint64)
            encoding = _INTEGERS
            if ascending and not output:
                deltas = np.diff(values.view(np.int64), prepend=0)
                # Zigzag encoding moves the sign to the lowest bit, so small negative deltas stay small.
                values = (deltas << 1 ^ deltas >> 63).view(np.uint64)
                encoding = _DIFFERENCES
            width = (int(values.max(initial=0)).bit_length() + 7) // 8
            chunks = values.view(np.uint8).reshape(-1, 8).T[:width]
        output.append(
            compressor.compress(
                struct.pack(_HEADER_FORMAT, encoding, width, len(column))
            )
        )
        for chunk in chunks:
            output += [
                compressor.compress(chunk.copy()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*output, compressor.flush()])


def unpack(data: bytes | pa.Buffer) -> list[np.ndarray]:
    """Decompress the columns written by :func:`pack`. Integers are returned as signed, with the same bits."""
    raw = zstandard.ZstdDecompressor().decompressobj().decompress(data)
    columns, offset = [], 0
    while offset < len(raw):
        encoding, width, n_values = struct.unpack_from(_HEADER_FORMAT, raw, offset)
        offset += struct.calcsize(_HEADER_FORMAT)
        body = np.frombuffer(raw, np.uint8, width * n_values, offset)
        offset += width * n_values
        if encoding == _FLOATS:
            columns.append(body.copy().view(np.float64))
            continue
        values = np.zeros(n_values, np.int64)
        for position, byte_plane in enumerate(body.reshape(width, n_values)):
            values.view(np.uint8)[position::8] = byte_plane
        if encoding == _DIFFERENCES:
            values = np.cumsum(
                (values.view(np.uint64) >> 1).view(np.int64) ^ -(values & 1)
            )
        columns.append(values)
    return columns


def unpack_all(values: Iterable[pa.BinaryScalar]) -> list[np.ndarray]:
    """Unpack several values with the same schema and concatenate their corresponding columns."""
    return [
        np.concatenate(chunks)
        for chunks in zip(*(unpack(value.as_buffer()) for value in values))
    ]
