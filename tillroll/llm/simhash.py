"""SimHash fingerprints of all sliding windows, and exact search for fingerprints within a Hamming radius."""

import numpy as np

from tillroll.llm.arrays import slice_by_budget, counts_to_offsets, concat_ranges

# Each of a fingerprint's 64 per-bit counts must fit in one byte.
MAX_WINDOW = 254

_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_MAX_CANDIDATES_PER_CHUNK = 1 << 20


class WindowFingerprints:
    """Per-bit prefix sums over a sequence of hashes, giving any window's bit counts with one subtraction.

    Eight counters are packed into each 64-bit integer. Carries between them cancel out on subtraction.
    """

    def __init__(self, hashes: np.ndarray):
        self.counts = np.zeros((8, len(hashes) + 1), np.uint64)
        for bit, prefix_sums in enumerate(self.counts):
            np.cumsum(hashes >> bit & _BYTE_LSB_MASK, out=prefix_sums[1:])

    def of_size(self, size: int) -> np.ndarray:
        """Return the fingerprint of each window of ``size`` hashes, setting each bit by strict majority vote."""
        fingerprints = np.zeros(max(self.counts.shape[1] - size, 0), np.uint64)
        majority_bias = _BYTE_LSB_MASK * np.uint64(127 - size // 2)
        for prefix_sums in self.counts:
            votes = prefix_sums[size:] - prefix_sums[:-size]
            votes += majority_bias
            votes &= _BYTE_LSB_MASK << 7
            fingerprints >>= 1
            fingerprints |= votes
        return fingerprints


class HammingIndex:
    """Inverted index of fingerprints, keyed by each of their four 16-bit blocks and its Hamming neighbors.

    Two fingerprints that differ in at most r bits differ in at most r // 4 bits of some block, so looking up
    a query's four blocks produces no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.prints, self.radius = fingerprints, radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        self.lists = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            sizes = np.bincount(keys, minlength=_BLOCK_VALUES)
            postings = np.argsort(keys, kind="stable") // len(flip_masks)
            self.lists.append(
                (
                    sizes > 0,
                    counts_to_offsets(sizes).astype(np.int32),
                    postings.astype(np.int32),
                )
            )

    def within_radius(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all pairs within the radius. May include duplicate pairs."""
        matches = [(np.zeros(0, np.int64), np.zeros(0, np.int32))]
        for block, (occupied, offsets, postings) in zip(
            _split_into_blocks(queries), self.lists
        ):
            hits = np.flatnonzero(occupied.take(block))
            keys = block[hits].astype(np.int64)
            starts = offsets[keys]
            sizes = offsets[keys + 1] - starts
            for chunk in slice_by_budget(sizes, _MAX_CANDIDATES_PER_CHUNK):
                query_idx = np.repeat(hits[chunk], sizes[chunk])
                candidate_idx = postings[concat_ranges(starts[chunk], sizes[chunk])]
                is_match = (
                    np.bitwise_count(queries[query_idx] ^ self.prints[candidate_idx])
                    <= self.radius
                )
                matches.append((query_idx[is_match], candidate_idx[is_match]))
        return tuple(map(np.concatenate, zip(*matches)))


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(fingerprints).view(np.uint16).reshape(-1, _BLOCKS).T
