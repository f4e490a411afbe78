"""Benchmark contamination detection using SimHash fingerprints of sliding windows.

Each document window gets a 64-bit SimHash of its words. Window sizes follow the benchmark item lengths, rounded
down to a geometric series with 25% steps so that a few sizes cover all items. A multi-index over four blocks of
the fingerprint (Norouzi, Punjani and Fleet, 2012) returns every item fingerprint within the Hamming radius. Each
candidate is aligned with its full item and verified by the exact weighted Dice similarity of their shingles.
Shingles are IDF-weighted, so boilerplate shared by many questions contributes little.

To detect partial quotes, excerpts of each item are also fingerprinted. A candidate below the similarity threshold
still matches if it shares enough shingles that are specific to the item.

The index is broadcast, so documents are scanned without a shuffle. A benchmark too large for one index is split
into shards, which are indexed in parallel. Shingle frequencies are computed once over the whole benchmark, so
sharding does not affect the result.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.errors import InputError
from tillroll.llm.arrays import (
    MISSING,
    HashTable,
    slice_by_budget,
    combine_hashes,
    factorize,
    counts_to_parent_indices,
    concat_ranges,
    run_offsets,
)
from tillroll.llm.corpus import (
    document_id,
    filter_by_ids,
    select_id_and_text,
    sanitized_text,
)
from tillroll.llm.simhash import MAX_WINDOW, HammingIndex, WindowFingerprints
from tillroll.llm.tasks import (
    Columns,
    map_groups,
    map_partitions,
    map_texts,
    stage_and_clean_shuffle,
    text_chunks,
)
from tillroll.llm.words import TokenizedTexts, tokenize_normalized
from tillroll.operators.joins import join_lookup
from tillroll.session import unstage

_MATCH_SCHEMA = (
    "doc_id long, item_id long, first_word long, n_words long, similarity double"
)
_INDEX_PIECE_SCHEMA = "shard long, start long, piece binary"
_SCAN_WORDS = 1 << 14
_VERIFY_SHINGLES = 1 << 19
# Serialized indexes are split into small pieces because Spark reads thousands of rows per batch.
_PIECE_BYTES = 1 << 13
# Excerpts are one word shorter than a quote and start at every second word, so every quote contains a full excerpt.
_EXCERPT_STRIDE = 2


@dataclass(frozen=True)
class DecontaminationSettings:
    """Settings for matching documents against a benchmark.

    The defaults find every copy of an item and every 13-word quote unique to it, ignoring case and punctuation.
    A shingle found in n items counts 1/n towards a quote; items with the same words are counted once.
    Set ``quote_words`` to None to match only whole items.
    ``shard_bytes`` is the amount of benchmark text per shard; its index is about twenty times that size.
    """

    radius: int = 7
    shingle_words: int = 5
    threshold: float = 0.8
    quote_words: int | None = 13
    shard_bytes: int = 4 << 20

    def __post_init__(self):
        if (
            self.quote_words is not None
            and not self.shingle_words < self.quote_words <= MAX_WINDOW
        ):
            raise InputError(
                f"A quote must be longer than a shingle and at most {MAX_WINDOW} words long."
            )

    @property
    def quote_shingles(self) -> float:
        """The minimum number of item-specific shingles required for a quote match."""
        return (
            np.inf
            if self.quote_words is None
            else self.quote_words - self.shingle_words + 1
        )


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return the best matching passage for each document row and benchmark item.

    The output columns are ``doc_id``, ``item_id``, ``first_word``, ``n_words`` and ``similarity``. A passage spans
    the first to the last shingle shared with the item. Similarity is measured against the whole item, so a quote
    can score below the threshold. Ties go to the earliest passage.

    Null texts are treated as empty. Items with a null id or no words match nothing, and duplicate items all match.
    An item shorter than a shingle is treated as one shingle and matches wherever its words appear consecutively.
    Other columns are ignored. The result is empty if either input is, and does not depend on ``shard_bytes``.
    """
    sc = documents.sparkSession.sparkContext
    texts = select_id_and_text(documents)
    items = (
        benchmark.select(F.col("item_id").cast("long"), sanitized_text())
        .filter("item_id IS NOT NULL")
        .distinct()
    )
    n_shards = (
        items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // settings.shard_bytes + 1
    frequencies_broadcast = sc.broadcast(
        count_shingle_frequencies(items, settings.shingle_words)
    )
    sharded_items = items.withColumn(
        "shard", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    )
    indexes = stage_and_clean_shuffle(
        map_groups(
            sharded_items,
            ["shard"],
            partial(_build_index_shards, frequencies_broadcast, settings),
            _INDEX_PIECE_SCHEMA,
        )
    )
    shard_matches = []
    for shard in range(n_shards):
        if (
            pieces := indexes.filter(F.col("shard") == shard)
            .toArrow()
            .sort_by("start")["piece"]
            .to_pylist()
        ):
            index_broadcast = sc.broadcast(pickle.loads(b"".join(pieces)))
            shard_matches.append(
                stage_and_clean_shuffle(
                    map_partitions(
                        texts,
                        partial(_match_batches, index_broadcast, frequencies_broadcast),
                        _MATCH_SCHEMA,
                    )
                )
            )
            index_broadcast.unpersist()
    unstage(indexes)
    return (
        reduce(DataFrame.union, shard_matches)
        if shard_matches
        else documents.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Flag the documents that match a benchmark item.

    Returns ``doc_id``, ``contaminated``, ``n_items`` and the best match's ``item_id`` and ``similarity`` for every
    input row. Ties go to the smallest ``item_id``. Rows that share an id, including null, get the same result.
    """
    match_summary = (
        find_benchmark_matches(documents, benchmark, settings)
        .groupBy("doc_id")
        .agg(
            F.count_distinct("item_id").alias("n_items"),
            F.expr("min_by(item_id, struct(-similarity, item_id)) AS item_id"),
            F.max("similarity").alias("similarity"),
        )
    )
    return join_lookup(
        documents.select(document_id()), match_summary, ["doc_id"]
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(similarity, 0) AS similarity",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Drop rows whose ``doc_id`` has a benchmark match, preserving all columns. Rows with a null id are kept."""
    return filter_by_ids(
        documents, find_benchmark_matches(documents, benchmark, settings), "left_anti"
    )


def window_sizes(lengths: np.ndarray) -> np.ndarray:
    """Round item lengths down to the nearest supported window size.

    Items of ten or more words are first shortened by two, since their boundary words may be merged with adjacent text.
    """
    sizes = [1]
    while (next_size := max(sizes[-1] + 1, sizes[-1] * 5 // 4)) <= MAX_WINDOW:
        sizes.append(next_size)
    return np.array(sizes)[
        np.searchsorted(sizes, np.where(lengths >= 10, lengths - 2, lengths), "right")
        - 1
    ]


class ShingleFrequencies(NamedTuple):
    """The total benchmark item count and the item frequency of each shingle that occurs in multiple items."""

    n_items: int
    shared: HashTable

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the number of items containing each shingle. Unseen shingles get a frequency of 1."""
        return np.maximum(self.shared.get(shingles), 1)

    def weights(self, item_frequencies: np.ndarray) -> np.ndarray:
        """Return the IDF weights for the given item frequencies."""
        return np.log1p(self.n_items / item_frequencies)


def count_shingle_frequencies(
    items: DataFrame, shingle_words: int
) -> ShingleFrequencies:
    """Count the items overall and per shingle. Items with the same word sequence are counted once."""
    item_shingles = stage_and_clean_shuffle(
        map_texts(
            items,
            partial(_extract_item_shingles, shingle_words),
            "holder long, shingle long",
        )
    )
    shared_counts = (
        item_shingles.groupBy("shingle")
        .agg(F.count_distinct("holder").alias("n"))
        .filter("n > 1")
        .toArrow()
    )
    table = HashTable(
        shared_counts["shingle"].to_numpy().view(np.uint64),
        shared_counts["n"].to_numpy(),
    )
    return ShingleFrequencies(item_shingles.select("holder").distinct().count(), table)


class Overlaps(NamedTuple):
    """Overlap metrics between passages and their items. Word offsets are relative to the passage start."""

    similarity: np.ndarray
    own_shingles: np.ndarray
    first_word: np.ndarray
    n_words: np.ndarray


class ItemWindows:
    """A fingerprint index of fixed-size item windows, with each window's item and starting word offset."""

    def __init__(
        self,
        words: TokenizedTexts,
        fingerprints: WindowFingerprints,
        window_starts: np.ndarray,
        size: int,
        radius: int,
    ):
        self.size = size
        self.items = words.rows[window_starts]
        self.starts = window_starts - words.offsets[self.items]
        self.index = HammingIndex(fingerprints.of_size(size)[window_starts], radius)


class ItemIndex:
    """A search index of benchmark items, holding window and excerpt fingerprints and weighted shingles."""

    def __init__(
        self,
        item_ids: np.ndarray,
        words: TokenizedTexts,
        holders: ShingleFrequencies,
        settings: DecontaminationSettings,
    ):
        self.item_ids = item_ids
        self.lengths = words.counts
        self.settings = settings
        self.widths = np.minimum(self.lengths, settings.shingle_words)

        index_windows = partial(ItemWindows, words, WindowFingerprints(words.hashes))
        nonempty_items = np.flatnonzero(self.lengths)
        starts_by_size = defaultdict(list)
        for item, size in zip(
            nonempty_items, window_sizes(self.lengths[nonempty_items])
        ):
            n_positions = self.lengths[item] - size + 1
            starts = np.unique(
                np.linspace(0, n_positions - 1, 3 + n_positions // size).astype(
                    np.int64
                )
            )
            starts_by_size[int(size)].append(words.offsets[item] + starts)
        self.windows = [
            index_windows(np.concatenate(parts), size, settings.radius)
            for size, parts in starts_by_size.items()
        ]
        if settings.quote_words is not None:
            size = settings.quote_words - _EXCERPT_STRIDE + 1
            counts = words.window_counts(size)
            excerpt_starts = concat_ranges(words.offsets[:-1], counts)[
                concat_ranges(0, counts) % _EXCERPT_STRIDE == 0
            ]
            self.windows.append(index_windows(excerpt_starts, size, radius=0))

        item_idx, shingles = _item_shingles(words, settings.shingle_words)
        self.owned = HashTable(
            *np.unique(combine_hashes(shingles, item_idx), return_counts=True)
        )
        self.mass = np.bincount(
            item_idx, holders.weights(holders.of(shingles)), len(item_ids)
        )

    def candidates(self, words: TokenizedTexts) -> Iterator[np.ndarray]:
        """Yield arrays of (text index, item index, aligned item start) for fingerprints within the Hamming radius."""
        for scan_start in range(0, len(words.hashes), _SCAN_WORDS):
            fingerprints_of_size = cache(
                WindowFingerprints(
                    words.hashes[scan_start : scan_start + _SCAN_WORDS + MAX_WINDOW]
                ).of_size
            )
            for windows in self.windows:
                positions, entries = windows.index.within_radius(
                    fingerprints_of_size(windows.size)[:_SCAN_WORDS]
                )
                if len(positions):
                    rows = words.rows[scan_start + positions + windows.size // 2]
                    yield np.column_stack(
                        [
                            rows,
                            windows.items[entries],
                            scan_start + positions - windows.starts[entries],
                        ]
                    )

    def overlaps(
        self,
        shingles: np.ndarray,
        counts: np.ndarray,
        items: np.ndarray,
        holders: ShingleFrequencies,
    ) -> Overlaps:
        """Compare passages, given as runs of ``counts`` shingles, with their items by weighted Dice similarity."""
        passage_idx = counts_to_parent_indices(counts)
        codes, first_idx = factorize(combine_hashes(shingles, passage_idx))
        shingles = shingles[first_idx]
        passages = passage_idx[first_idx]
        count_in_passage = np.bincount(codes)
        count_in_item = self.owned.get(combine_hashes(shingles, items[passages]))
        item_frequencies = holders.of(shingles)
        overlap_counts = np.where(
            count_in_item == MISSING, 0, np.minimum(count_in_item, count_in_passage)
        )
        weights = holders.weights(item_frequencies)
        sum_by_passage = partial(np.bincount, passages, minlength=len(items))
        similarity = (
            2
            * sum_by_passage(weights * overlap_counts)
            / (sum_by_passage(weights * count_in_passage) + self.mass[items])
        )

        is_shared = overlap_counts[codes] > 0
        passage_idx = passage_idx[is_shared]
        positions = concat_ranges(0, counts)[is_shared]
        runs, (first_word, end) = run_offsets(passage_idx), np.zeros(
            (2, len(items)), np.int64
        )
        first_word[passage_idx[runs[:-1]]] = positions[runs[:-1]]
        end[passage_idx[runs[:-1]]] = (
            positions[runs[1:] - 1] + self.widths[items[passage_idx[runs[:-1]]]]
        )
        return Overlaps(
            similarity.round(12),
            sum_by_passage(overlap_counts / item_frequencies).round(9),
            first_word,
            end - first_word,
        )


def _gather_shingle_hashes(
    hashes_of_width: Callable[[int], np.ndarray],
    starts: np.ndarray,
    counts: np.ndarray,
    widths: np.ndarray,
) -> np.ndarray:
    """Concatenate the hashes of ``counts[i]`` consecutive shingles of ``widths[i]`` words from each ``starts[i]``."""
    shingle_starts = concat_ranges(starts, counts)
    shingles = np.zeros(len(shingle_starts), np.uint64)
    for width in np.unique(widths[counts > 0]):
        mask = np.repeat(widths == width, counts)
        shingles[mask] = hashes_of_width(int(width))[shingle_starts[mask]]
    return shingles


def _item_shingles(
    words: TokenizedTexts, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the item index and hash of each shingle.

    An item shorter than a shingle is hashed like a document window of the same length.
    """
    widths = np.clip(words.counts, 1, shingle_words)
    counts = words.counts - widths + 1
    return counts_to_parent_indices(counts), _gather_shingle_hashes(
        words.rolling_hashes, words.offsets[:-1], counts, widths
    )


def _extract_item_shingles(shingle_words: int, chunk: pa.RecordBatch) -> Columns:
    words = tokenize_normalized(chunk["text"])
    content_hashes = np.zeros(len(chunk), np.uint64)
    np.add.at(
        content_hashes,
        words.rows,
        combine_hashes(words.hashes, concat_ranges(0, words.counts)),
    )
    item_idx, shingles = _item_shingles(words, shingle_words)
    return content_hashes[item_idx].view(np.int64), shingles.view(np.int64)


def _build_index_shards(
    holders: Broadcast,
    settings: DecontaminationSettings,
    batch: pa.RecordBatch,
    offsets: np.ndarray,
) -> Iterator[Columns]:
    for start, end in pairwise(offsets):
        shard_items = batch.slice(start, end - start)
        serialized = pickle.dumps(
            ItemIndex(
                shard_items["item_id"].to_numpy(),
                tokenize_normalized(shard_items["text"]),
                holders.value,
                settings,
            )
        )
        piece_starts = np.arange(0, len(serialized), _PIECE_BYTES)
        yield np.full(
            len(piece_starts), shard_items["shard"][0].as_py()
        ), piece_starts, [serialized[i : i + _PIECE_BYTES] for i in piece_starts]


def _match_batches(
    shared: Broadcast, holders: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    index: ItemIndex = shared.value
    settings = index.settings
    for chunk in text_chunks(batches):
        words = tokenize_normalized(chunk["text"])
        if not (candidates := list(index.candidates(words))):
            continue
        rows, items, aligned_starts = np.unique(np.concatenate(candidates), axis=0).T
        starts = np.maximum(aligned_starts, words.offsets[rows])
        lengths = (
            np.minimum(aligned_starts + index.lengths[items], words.offsets[rows + 1])
            - starts
        )
        widths = index.widths[items]
        hashes_of_width = cache(words.rolling_hashes)
        counts = np.maximum(lengths - widths + 1, 0)
        overlaps = []
        for part in slice_by_budget(counts, _VERIFY_SHINGLES):
            shingles = _gather_shingle_hashes(
                hashes_of_width, starts[part], counts[part], widths[part]
            )
            overlaps.append(
                index.overlaps(shingles, counts[part], items[part], holders.value)
            )
        similarity, own_shingles, first_word, n_words = map(
            np.concatenate, zip(*overlaps)
        )

        matches = np.flatnonzero(
            (similarity >= settings.threshold)
            | (own_shingles >= settings.quote_shingles)
        )
        order = matches[np.argsort(-similarity[matches], kind="stable")]
        best_idx = order[factorize((rows << 32 | items)[order])[1]]
        match_columns = (
            index.item_ids[items],
            starts - words.offsets[rows] + first_word,
            n_words,
            similarity,
        )
        yield chunk["doc_id"].take(rows[best_idx]), *(
            column[best_idx] for column in match_columns
        )
