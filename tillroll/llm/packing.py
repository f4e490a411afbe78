"""Vectorized delta and varint encoding for columns of ascending integer lists.

Each list is stored as deltas between consecutive values, encoded as varints with seven data bits per byte. Any
64-bit integers round-trip, but a negative delta takes ten bytes.
"""

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import counts_to_offsets
from tillroll.llm.words import to_binary_array, to_byte_buffer

_CONTINUATION_BIT = 0x80


def pack_lists(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Encode each list as one binary value."""
    deltas = np.diff(values, prepend=0)
    list_starts = offsets[offsets < len(values)]
    deltas[list_starts] = values[list_starts]
    remaining = deltas.view(np.uint64)
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        sizes += remaining >= 1 << bits

    byte_offsets = counts_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        data[positions] = remaining.astype(np.uint8) | _CONTINUATION_BIT
        active = np.flatnonzero(remaining >= _CONTINUATION_BIT)
        remaining = remaining[active] >> 7
        positions = positions[active] + 1
    data[byte_offsets[1:] - 1] ^= _CONTINUATION_BIT
    return to_binary_array(data, byte_offsets[offsets])


def unpack_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a packed column into list offsets and values."""
    data, byte_offsets = to_byte_buffer(column)
    varint_ends = np.flatnonzero(data < _CONTINUATION_BIT)
    deltas = data[varint_ends].astype(np.int64)
    active = np.arange(len(varint_ends))
    positions = varint_ends - 1
    while len(continuing := np.flatnonzero(data[positions] >= _CONTINUATION_BIT)):
        active = active[continuing]
        positions = positions[continuing]
        deltas[active] = deltas[active] << 7 | data[positions] ^ _CONTINUATION_BIT
        positions -= 1
    offsets = np.searchsorted(varint_ends, byte_offsets)
    prefix_sums = counts_to_offsets(deltas)
    return offsets, prefix_sums[1:] - np.repeat(
        prefix_sums[offsets[:-1]], np.diff(offsets)
    )
