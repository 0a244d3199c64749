"""Varint encoding (seven bits per byte) for lists of non-negative integers, to reduce shuffle size for small values.

All lists in a batch are encoded in one vectorized pass, so short lists cost no more per value than long ones.
"""

import numpy as np
import pyarrow as pa

from gramsieve.llm.common.tasks import binary_array, to_byte_buffer, lengths_to_offsets

_CONTINUATION_BIT = 0x80


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each list ``values[offsets[i]:offsets[i + 1]]`` as one binary value."""
    widths = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        remaining = np.flatnonzero(values >= _CONTINUATION_BIT)
        data[positions] = values & _CONTINUATION_BIT - 1
        data[positions[remaining]] |= _CONTINUATION_BIT
        positions = positions[remaining] + 1
        values = values[remaining] >> 7
    return binary_array(data, byte_offsets[offsets])


def decode_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`encode_varints` into the original values and offsets."""
    data, byte_offsets = to_byte_buffer(encoded)
    ends = np.flatnonzero(data < _CONTINUATION_BIT)
    values = data[ends].astype(np.int64)
    widths = np.diff(ends, prepend=-1)
    remaining = np.arange(len(ends))
    for offset_from_end in range(1, widths.max(initial=0)):
        remaining = remaining[widths[remaining] > offset_from_end]
        values[remaining] = (
            values[remaining] << 7
            | data[ends[remaining] - offset_from_end] - _CONTINUATION_BIT
        )
    return values, np.searchsorted(ends, byte_offsets)


def encode_delta_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Delta-encode non-empty ascending lists, then serialize them with :func:`encode_varints`."""
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return encode_varints(deltas, offsets)


def decode_delta_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`encode_delta_varints` into the original values and offsets."""
    deltas, offsets = decode_varints(encoded)
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )
