"""Two disjoint feature views of a document: text content and page metadata.

Every feature is scaled to [0, 1] and quantized to one byte.
"""

import numpy as np
import pyarrow as pa
import zstandard

from tillroll.llm.arrays import (
    flatten_list_array,
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
)
from tillroll.llm.words import TokenizedTexts, count_terms, to_byte_buffer

_WORD_SLOTS = 96
_ENDING_SLOTS = 96
_FIELD_SLOTS = 64

# Each metric is encoded as one ramp per pair of adjacent knots, so a linear model can fit a piecewise linear response.
_FRACTION_KNOTS = np.array([0, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 1])
_POWER_OF_TWO_KNOTS = 2.0 ** np.arange(0, 17)
_WORD_LENGTH_KNOTS = np.array([1, 3, 4, 5, 6, 7, 8, 10, 15, 40])

CONTENT_FEATURES = (
    _WORD_SLOTS
    + _ENDING_SLOTS
    + 6 * (len(_FRACTION_KNOTS) - 1)
    + len(_WORD_LENGTH_KNOTS)
    - 1
)
METADATA_FEATURES = (
    _FIELD_SLOTS + 4 * (len(_POWER_OF_TWO_KNOTS) - 1) + len(_FRACTION_KNOTS) - 1
)

_CAPITAL, _DIGIT, _SIGN = range(1, 4)
_BYTE_KINDS = np.zeros(256, np.uint8)
_BYTE_KINDS[0x21:0x7F] = [
    (
        _CAPITAL
        if char.isupper()
        else _DIGIT if char.isdigit() else 0 if char.isalpha() else _SIGN
    )
    for char in map(chr, range(0x21, 0x7F))
]


def content_view(words: TokenizedTexts) -> np.ndarray:
    """Build features from hashed words and suffixes, repetition ratios, character classes and mean word length."""
    n_texts = len(words.counts)
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(
        np.diff(counts_to_offsets(words.ends - words.starts)[words.offsets]), 1
    )
    suffix_hashes = mix64(
        words.data[words.ends - 2].astype(np.int64) << 8 | words.data[words.ends - 1]
    )

    term_rows, _, term_counts = count_terms(words.rows, words.hashes)
    max_term_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_term_counts, term_rows, term_counts)
    distinct_trigrams = np.bincount(
        count_terms(*words.shingles(3))[0], minlength=n_texts
    )
    byte_kinds = np.frombuffer(words.data.tobytes().translate(_BYTE_KINDS), np.uint8)
    ratios = [
        np.bincount(term_rows, minlength=n_texts) / n_words,
        max_term_counts / n_words,
        distinct_trigrams / np.maximum(words.window_counts(3), 1),
        *(
            np.diff(
                np.searchsorted(np.flatnonzero(byte_kinds == kind), words.text_starts)
            )
            / n_bytes
            for kind in (_CAPITAL, _DIGIT, _SIGN)
        ),
    ]
    return _quantize_to_uint8(
        np.sqrt(
            _hashed_feature_counts(words.rows, words.hashes, n_texts, _WORD_SLOTS)
            / n_words[:, None]
        ),
        np.sqrt(
            _hashed_feature_counts(words.rows, suffix_hashes, n_texts, _ENDING_SLOTS)
            / n_words[:, None]
        ),
        *(_piecewise_linear_encode(ratio, _FRACTION_KNOTS) for ratio in ratios),
        _piecewise_linear_encode(n_bytes / n_words, _WORD_LENGTH_KNOTS),
    )


def metadata_view(texts: pa.Array, fields: pa.ListArray) -> np.ndarray:
    """Build features from each page's hashed metadata ``fields``, raw and compressed size, and line count."""
    data, offsets = to_byte_buffer(texts)
    sizes = np.diff(offsets)
    n_lines = np.diff(np.searchsorted(np.flatnonzero(data == ord("\n")), offsets)) + 1
    compress = zstandard.ZstdCompressor(level=1).compress
    zstd_sizes = np.array(
        [
            len(compress(data[start : start + length]))
            for start, length in zip(offsets, sizes)
        ]
    )
    field_offsets, hashes = flatten_list_array(fields)
    return _quantize_to_uint8(
        _hashed_feature_counts(
            counts_to_parent_indices(np.diff(field_offsets)),
            mix64(hashes),
            len(texts),
            _FIELD_SLOTS,
        )
        > 0,
        *(
            _piecewise_linear_encode(metric, _POWER_OF_TWO_KNOTS)
            for metric in (sizes, zstd_sizes, n_lines, sizes / n_lines)
        ),
        _piecewise_linear_encode(
            zstd_sizes / np.maximum(sizes, 1),
            np.linspace(0.2, 0.7, len(_FRACTION_KNOTS)),
        ),
    )


def _hashed_feature_counts(
    rows: np.ndarray, hashes: np.ndarray, n_rows: int, n_slots: int
) -> np.ndarray:
    flat_indices = rows * n_slots + ((hashes >> 48).view(np.int64) * n_slots >> 16)
    return np.bincount(flat_indices, minlength=n_rows * n_slots).reshape(
        n_rows, n_slots
    )


def _piecewise_linear_encode(values: np.ndarray, knots: np.ndarray) -> np.ndarray:
    return np.clip((values[:, None] - knots[:-1]) / np.diff(knots), 0, 1)


def _quantize_to_uint8(*feature_blocks: np.ndarray) -> np.ndarray:
    return np.rint(np.hstack(feature_blocks) * 255).astype(np.uint8)
