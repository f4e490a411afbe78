"""Exact nearest-neighbour search over sparse unit vectors with a block-max inverted index (Ding and Suel, 2011).

Examples are grouped into blocks, and each term's posting list stores its maximum weight per block. Summed over a
query's terms, these maxima give an upper bound on cosine similarity within the block. A query scans the blocks with
the highest bounds first and prunes those that cannot improve its current top k. A block's postings are densified
once for all queries in a batch that scan it. Only terms present in the batch are densified, so the vocabulary can
be arbitrarily large.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillroll.llm.arrays import (
    MISSING,
    slice_by_budget,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    run_offsets,
)

BLOCK_EXAMPLES = 128

# Rank by cosine similarity quantized to nine decimals, so floating-point error can't break ties, then by example index.
_SCORE_SCALE = 10**9
_EXAMPLE_BITS = 23
_EXAMPLE_MASK = (1 << _EXAMPLE_BITS) - 1
_MAX_CELLS_PER_CHUNK = 1 << 21
# A query scans blocks in waves: the one with the highest bound, then the next few, then all remaining unpruned blocks.
_WAVES = (1, 6)


@dataclass(frozen=True)
class SparseVectors:
    """Vectors in CSR format. Row r has the ``terms`` and positive ``weights`` at ``offsets[r]:offsets[r + 1]``."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The number of terms in each row."""
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> "SparseVectors":
        """Select rows by index, in the given order."""
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        entries = concat_ranges(self.offsets[rows], sizes)
        return SparseVectors(
            counts_to_offsets(sizes), self.terms[entries], self.weights[entries]
        )

    def normalized(self) -> "SparseVectors":
        """Return the vectors with each row L2-normalized."""
        rows = counts_to_parent_indices(self.sizes)
        return SparseVectors(
            self.offsets,
            self.terms,
            self.weights / np.sqrt(np.bincount(rows, self.weights**2))[rows],
        )

    def dense(self, n_columns: int) -> np.ndarray:
        """Convert to a dense matrix with ``n_columns`` columns, indexed by term."""
        matrix = np.zeros((len(self), n_columns))
        matrix[counts_to_parent_indices(self.sizes), self.terms] = self.weights
        return matrix


class BlockMaxIndex:
    """An inverted index with postings by block and term, and each term's maximum weight per block in ``maxima``."""

    def __init__(self, examples: SparseVectors, n_terms: int):
        # Cluster examples by their highest-weighted term to keep most blocks' upper bounds low.
        rows = counts_to_parent_indices(examples.sizes)
        nonempty = np.flatnonzero(examples.sizes)
        top_entries = np.lexsort((-examples.weights, rows))[examples.offsets[nonempty]]
        order = nonempty[
            np.lexsort((examples.weights[top_entries], examples.terms[top_entries]))
        ]

        self.n_blocks = -(-len(order) // BLOCK_EXAMPLES)
        self.examples = np.resize(order, (self.n_blocks, BLOCK_EXAMPLES))
        ordered = examples.take(order)
        blocks, positions = np.divmod(
            counts_to_parent_indices(ordered.sizes), BLOCK_EXAMPLES
        )
        cells, cell_indices = np.unique(
            ordered.terms.astype(np.int64) * self.n_blocks + blocks, return_inverse=True
        )
        maxima = np.zeros(len(cells))
        np.maximum.at(maxima, cell_indices, ordered.weights)
        terms, term_blocks = np.divmod(cells, self.n_blocks)
        self.maxima = SparseVectors(
            counts_to_offsets(np.bincount(terms, minlength=n_terms)),
            term_blocks,
            maxima,
        )
        self.postings = []
        for start, stop in pairwise(run_offsets(blocks)):
            entries = start + np.argsort(ordered.terms[start:stop])
            offsets = run_offsets(ordered.terms[entries])
            posting_lists = SparseVectors(
                offsets, positions[entries].astype(np.int32), ordered.weights[entries]
            )
            self.postings.append((ordered.terms[entries[offsets[:-1]]], posting_lists))

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` example indices and cosine similarities, breaking ties by lowest index.

        Only examples that share a term with the query are neighbours. Results are padded with ``MISSING`` and 0.
        """
        top_k = np.zeros((len(queries), k), np.int64)
        nonempty = np.flatnonzero(queries.sizes)
        for chunk in slice_by_budget(
            queries.sizes[nonempty] + self.n_blocks + BLOCK_EXAMPLES,
            _MAX_CELLS_PER_CHUNK,
        ):
            top_k[nonempty[chunk]] = self._search(queries.take(nonempty[chunk]), k)
        cosines = (top_k >> _EXAMPLE_BITS) / _SCORE_SCALE
        return np.where(cosines > 0, ~top_k & _EXAMPLE_MASK, MISSING), cosines

    def _search(self, queries: SparseVectors, k: int) -> np.ndarray:
        terms, columns = np.unique(queries.terms, return_inverse=True)
        if (
            len(queries) > 1
            and len(terms) * (len(queries) + self.n_blocks) > _MAX_CELLS_PER_CHUNK
        ):
            halves = np.array_split(np.arange(len(queries)), 2)
            return np.vstack([self._search(queries.take(half), k) for half in halves])
        weights = SparseVectors(queries.offsets, columns, queries.weights).dense(
            len(terms)
        )
        bounds = weights @ self.maxima.take(terms).dense(self.n_blocks)
        top_k = np.zeros((len(queries), k), np.int64)
        thresholds = np.zeros(len(queries))
        for wave in np.split(np.argsort(-bounds, axis=1), _WAVES, axis=1):
            wave_bounds = np.zeros_like(bounds)
            np.put_along_axis(wave_bounds, wave, np.take_along_axis(bounds, wave, 1), 1)
            for block, block_bounds in enumerate(wave_bounds.T.copy()):
                if len(active_queries := np.flatnonzero(block_bounds > thresholds)):
                    cosines = self._cosines(weights[active_queries], terms, block)
                    improves = cosines.max(axis=1) > thresholds[active_queries]
                    rows = active_queries[improves]
                    scores = np.rint(cosines[improves] * _SCORE_SCALE).astype(np.int64)
                    sort_keys = (
                        scores << _EXAMPLE_BITS | ~self.examples[block] & _EXAMPLE_MASK
                    )
                    top_k[rows] = np.sort(np.hstack([top_k[rows], sort_keys]), axis=1)[
                        :, -k:
                    ]
                    thresholds[rows] = (
                        np.maximum((top_k[rows, 0] >> _EXAMPLE_BITS) - 1, 0)
                        / _SCORE_SCALE
                    )
        return top_k[:, ::-1]

    def _cosines(
        self, queries: np.ndarray, terms: np.ndarray, block: int
    ) -> np.ndarray:
        """Compute each query's cosine similarity to every example in a block. ``queries`` has one column per term."""
        block_terms, posting_lists = self.postings[block]
        positions = np.minimum(
            np.searchsorted(block_terms, terms), len(block_terms) - 1
        )
        matched = np.flatnonzero(block_terms[positions] == terms)
        return queries.take(matched, axis=1) @ posting_lists.take(
            positions[matched]
        ).dense(BLOCK_EXAMPLES)
