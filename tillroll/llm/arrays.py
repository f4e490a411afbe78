"""NumPy building blocks for tasks: hashing, ragged arrays and hash tables that answer many keys at once."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

MISSING = -1


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into 64-bit hashes, one to one."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def combine_hashes(hashes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The hash of each ordered pair of a hash and an integer."""
    return mix64(hashes * GOLDEN_GAMMA + others.astype(np.uint64, copy=False))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some lists starts when they are laid end to end, and where the last one ends."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """For each element of some lists laid end to end, the number of its list."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``range(start, start + count)`` for each start and count, laid end to end."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, and where the last one ends."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct values as they appear: each element's number, and each number's first element."""
    numbers = pd.factorize(values)[0]
    return numbers, run_offsets(np.maximum.accumulate(numbers))[:-1]


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that each cost at most the budget, or hold a single element that costs more."""
    offsets, start = counts_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """An Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and the elements of an Arrow column of lists; a null list is empty."""
    counts = column.value_lengths().fill_null(0).to_numpy()
    return counts_to_offsets(counts), column.flatten().to_numpy(zero_copy_only=False)


class HashTable:
    """A read-only table from distinct 64-bit hashes to numbers, by default their places among the hashes.

    It is two flat arrays with linear probing, so it is cheap to broadcast. The hashes lie in ascending order,
    which lets a probe stop at the first slot that holds a larger one.
    """

    def __init__(self, hashes: np.ndarray, values: np.ndarray | None = None):
        bits = (2 * len(hashes) + 1).bit_length()
        order = np.argsort(hashes)
        ranks = np.arange(len(hashes))
        self.shift = 64 - bits
        slots = np.maximum.accumulate(self._home(hashes[order]) - ranks) + ranks
        size = max(1 << bits, slots.max(initial=0) + 2)
        self.hashes = np.full(size, np.iinfo(np.uint64).max, np.uint64)
        self.values = np.full(size, MISSING, np.int32)
        self.hashes[slots] = hashes[order]
        self.values[slots] = order if values is None else values[order]

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """The value of each hash, or ``MISSING``."""
        slots = self._home(hashes)
        probing = np.flatnonzero(self.hashes[slots] < hashes)
        while len(probing):
            slots[probing] += 1
            probing = probing[self.hashes[slots[probing]] < hashes[probing]]
        return np.where(self.hashes[slots] == hashes, self.values[slots], MISSING)

    def _home(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self.shift).view(np.int64)


class HashCache:
    """A cache of fixed size from 64-bit hashes to numbers. A new entry displaces the one in its slot."""

    def __init__(self, bits: int):
        self.shift = 64 - bits
        self.entries = np.full((1 << bits, 2), MISSING, np.int64)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """The value of each hash, or ``MISSING``."""
        entries = self.entries.take((hashes >> self.shift).view(np.int64), axis=0)
        return np.where(entries[:, 0] == hashes.view(np.int64), entries[:, 1], MISSING)

    def put(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Remember the values, or one of those that fall in the same slot."""
        slots, chosen = np.unique(
            (hashes >> self.shift).view(np.int64), return_index=True
        )
        self.entries[slots] = np.column_stack(
            [hashes[chosen].view(np.int64), values[chosen]]
        )
