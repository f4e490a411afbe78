"""Weighted MinHash signatures using DartMinHash (Christiani, "DartMinHash", 2020).

Each element seeds a unit-rate Poisson process of points ("darts") in the weight-rank plane. A dart hits a weighted
set if it lies below its element's weight. Each dart is hashed to one signature coordinate, which keeps the minimum
rank. Two sets then agree on a coordinate with probability equal to their weighted Jaccard similarity. A signature
of k coordinates costs about k log k darts plus one pass over the elements, instead of k hashes per element.
"""

import math

import numpy as np

from tillroll.llm.arrays import combine_hashes, counts_to_parent_indices, concat_ranges

_STEPS = 1 << 16

# Poisson(1) inverse CDF lookup: maps the top 16 bits of a unit-area cell's hash to its number of darts.
_DARTS_IN_CELL = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(_STEPS) + 0.5) / _STEPS,
).astype(np.int8)


def dart_signatures(
    rows: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_rows: int, size: int
) -> np.ndarray:
    """Return the minimum dart rank on each of ``size`` coordinates for each row's weighted set.

    Ranks are effectively unique, so they serve as dart fingerprints. An empty set has an all-infinite signature.
    """
    min_ranks = np.full((n_rows, size), np.inf)

    # Split the weight axis into regions of width 1, 2, 4 and so on. Only a weight's last region can be partly covered.
    n_regions = np.ceil(np.log2(weights + 1)).astype(np.int64)
    element_idx = counts_to_parent_indices(n_regions)
    widths = 1 << concat_ranges(0, n_regions)
    regions = (
        combine_hashes(elements[element_idx], widths),
        rows[element_idx],
        widths,
        (weights[element_idx] + 1) / widths - 1,
    )

    # One sweep covers enough ranks to fill most signatures. Incomplete ones continue with the next rank range.
    total_weights = np.maximum(np.bincount(rows, weights, n_rows), 1e-9)
    ranks_per_sweep = np.ceil(size * (math.log(size) + 1) / total_weights).astype(
        np.int64
    )
    sweep = 0
    while len(regions[0]):
        _throw_darts(min_ranks, *regions, ranks_per_sweep, sweep)
        is_incomplete = np.isinf(min_ranks).any(axis=1)[regions[1]]
        regions, sweep = [column[is_incomplete] for column in regions], sweep + 1
    return min_ranks


def _throw_darts(
    min_ranks: np.ndarray,
    seeds: np.ndarray,
    rows: np.ndarray,
    widths: np.ndarray,
    coverage: np.ndarray,
    ranks_per_sweep: np.ndarray,
    sweep: int,
) -> None:
    """Generate the darts for one sweep and update ``min_ranks`` in place.

    Regions are divided into unit-area cells, so wider regions have more cells per unit of rank.
    """
    size = min_ranks.shape[1]
    n_cells = ranks_per_sweep[rows] * widths
    cell_regions = counts_to_parent_indices(n_cells)
    cells = concat_ranges(sweep * n_cells, n_cells)
    cell_hashes = combine_hashes(seeds[cell_regions], cells)

    n_darts = _DARTS_IN_CELL[(cell_hashes >> 48).view(np.int64)]
    for dart_idx in range(n_darts.max()):
        cell_idx = np.flatnonzero(n_darts > dart_idx)
        dart_hashes = combine_hashes(cell_hashes[cell_idx], np.array([dart_idx]))
        region_idx = cell_regions[cell_idx]
        weight_offsets = (dart_hashes & _STEPS - 1).view(np.int64)
        coordinates = (dart_hashes >> 16 & _STEPS - 1).view(np.int64)
        ranks = (
            cells[cell_idx] + (dart_hashes >> 32).view(np.int64) / 2**32
        ) / widths[region_idx]
        ranks[weight_offsets >= coverage[region_idx] * _STEPS] = np.inf
        np.minimum.at(
            min_ranks.ravel(),
            rows[region_idx] * size + (coordinates * size >> 16),
            ranks,
        )
