"""Vectorized tokenization of text batches into byte offsets and hashes, without a Python object per token."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillroll.llm.arrays import (
    GOLDEN_GAMMA,
    combine_hashes,
    mix64,
    counts_to_parent_indices,
    concat_ranges,
    run_offsets,
)

SPACE = 0x20

# Byte translation tables that map every separator to a space. The second also lowercases ASCII letters.
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SLICE_THRESHOLD = 64
_TERM_BITS = 46


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and value offsets of an array. The array must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from bytes and offsets. Inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each full byte slice. Vectorized across slices, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = combine_hashes(
        lengths.astype(np.uint64),
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SLICE_THRESHOLD, 8):
        remaining_bytes = lengths[pending] - offset
        next_blocks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = combine_hashes(hashes[pending], next_blocks)
        pending = pending[remaining_bytes > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


@dataclass
class TokenizedTexts:
    """A tokenized batch. A text has tokens ``offsets[row]:offsets[row + 1]``; each token is ``data[start:end]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each token."""
        return counts_to_parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each token."""
        return hash_slices(self.data, self.starts, self.ends - self.starts)

    def rolling_hashes(self, length: int) -> np.ndarray:
        """Return the hash of every n-gram of ``length`` tokens, including those that cross text boundaries."""
        hashes = self.hashes[: max(len(self.hashes) - length + 1, 0)].copy()
        for step in range(1, length):
            hashes *= GOLDEN_GAMMA
            hashes += self.hashes[step : step + len(hashes)]
        return mix64(hashes)

    def window_counts(self, length: int) -> np.ndarray:
        """Return the number of n-grams of ``length`` tokens in each text."""
        return np.maximum(self.counts - length + 1, 0)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first token index and the hash of each n-gram of ``length`` tokens within a text."""
        start_indices = concat_ranges(self.offsets[:-1], self.window_counts(length))
        return start_indices, self.rolling_hashes(length)[start_indices]

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of each shingle. A text with 1 to ``length - 1`` tokens is one shingle."""
        start_indices, hashes = self.windows(length)
        short_rows = np.flatnonzero((self.counts > 0) & (self.counts < length))
        short_hashes = np.zeros(len(short_rows), np.uint64)
        for step in range(length - 1):
            has_token = self.counts[short_rows] > step
            short_hashes[has_token] = combine_hashes(
                short_hashes[has_token],
                self.hashes[self.offsets[short_rows[has_token]] + step],
            )
        return np.concatenate([self.rows[start_indices], short_rows]), np.concatenate(
            [hashes, short_hashes]
        )


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace without normalizing the tokens."""
    return _split_words(*_translate_bytes(texts, _WHITESPACE_TO_SPACE))


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split into runs of alphanumeric and non-ASCII characters, lowercasing ASCII letters."""
    return _split_words(*_translate_bytes(texts, _PUNCTUATION_TO_SPACE))


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Case-fold and split on whitespace and punctuation, including Unicode quotes, dashes and spaces."""
    data, offsets = _translate_bytes(pc.utf8_lower(texts), _PUNCTUATION_TO_SPACE)
    lead_positions = np.flatnonzero(data >= 0xC2)
    first_bytes = data[lead_positions]
    second_bytes = data[lead_positions + 1]
    sharp_s = lead_positions[(first_bytes == 0xC3) & (second_bytes == 0x9F)]
    latin1_symbols = lead_positions[first_bytes == 0xC2]
    unicode_punctuation = lead_positions[
        ((first_bytes == 0xE2) | (first_bytes == 0xE3)) & (second_bytes == 0x80)
    ]
    data[sharp_s[:, None] + np.arange(2)] = ord("s")
    data[latin1_symbols[:, None] + np.arange(2)] = SPACE
    data[unicode_punctuation[:, None] + np.arange(3)] = SPACE
    return _split_words(data, offsets)


def count_terms(
    row_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct (row, term) pair and its count, sorted by row. Terms are rehashed.

    Row and term are packed into one 64-bit key so a single sort can count them, which limits a batch to 262,144 rows.
    """
    packed_keys = np.sort(
        row_indices.astype(np.uint64) << _TERM_BITS | hashes >> (64 - _TERM_BITS)
    )
    offsets = run_offsets(packed_keys)
    unique_keys = packed_keys[offsets[:-1]]
    return (
        (unique_keys >> _TERM_BITS).view(np.int64),
        mix64(unique_keys & ((1 << _TERM_BITS) - 1)),
        np.diff(offsets),
    )


def _translate_bytes(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Append a space to each text and apply the byte translation table."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, offsets = to_byte_buffer(pc.binary_join_element_wise(texts, empty, space))
    return np.frombuffer(bytearray(data).translate(table), np.uint8), offsets


def _split_words(data: np.ndarray, offsets: np.ndarray) -> TokenizedTexts:
    boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return TokenizedTexts(data, starts, ends, np.searchsorted(starts, offsets), offsets)
