"""Near-duplicate clustering with banded DartMinHash signatures (LSH) and exact weighted Jaccard similarity.

Each document is a weighted set of word shingles; a shingle that occurs n times has weight 1 + ln n. Exact
duplicates are collapsed first. The remaining documents are candidates if their signatures match on a whole band,
and each candidate pair is either compared exactly or already known to be in the same cluster.

A small bucket is a single tile. A large one is first split into tiles that share only the document with the
smallest id, which clusters a large group of near-duplicates in linear time. Documents still outside the bucket's
largest cluster are then compared with the whole bucket, tile by tile. That pass skips documents with too much
unique text to reach the threshold with any other, so buckets caused by boilerplate also take linear time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    combine_hashes,
    to_list_array,
    flatten_list_array,
    mix64,
    factorize,
    counts_to_offsets,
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
from tillroll.llm.darts import dart_signatures
from tillroll.llm.linking import find_component_roots, deal_tiles, to_star_edges
from tillroll.llm.tasks import (
    Columns,
    map_groups,
    map_partitions,
    map_texts,
    stage_and_clean_shuffle,
    text_chunks,
)
from tillroll.llm.words import count_terms, tokenize_normalized
from tillroll.operators.joins import join_lookup
from tillroll.session import unstage

# Minimum load per document, in shingles. This also bounds the number of documents per tile.
_MIN_LOAD = 256
_SLICE_SHINGLES = 100_000
_SIGNATURE_CHUNK_BYTES = 1 << 17
_MATRIX_COLUMNS = 1024
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MinHashSettings:
    """LSH settings. The defaults give 99.93% candidate recall at the threshold and miss 1 pair in 80,000 at 0.85."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    band_size: int = 6
    tile_shingles: int = 250_000


def cluster_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``class_id`` (its cluster's smallest id) and ``kept`` (true for that id).

    Matching ignores case and punctuation, and a text shorter than a shingle counts as one shingle. Null text is
    treated as empty; texts without words match only their exact duplicates. Rows that share an id are one
    document, which can match on any of their texts. Rows with a null id are dropped, other columns are ignored,
    and empty input produces empty output.
    """
    texts = select_id_and_text(documents).filter("doc_id IS NOT NULL")
    schema = "doc_id long, digest binary, load long, buckets array<long>"
    signatures = stage_and_clean_shuffle(
        map_partitions(texts, partial(_compute_signatures, settings), schema)
    )
    deduped = stage_and_clean_shuffle(
        signatures.groupBy("digest").agg(
            F.min("doc_id").alias("root"),
            F.first("load").alias("load"),
            F.first("buckets").alias("buckets"),
        )
    )
    exact_edges = join_lookup(
        signatures, deduped.select("digest", "root"), ["digest"]
    ).selectExpr("doc_id AS node", "root")

    members = stage_and_clean_shuffle(_candidate_buckets(deduped, settings))
    candidates = stage_and_clean_shuffle(
        filter_by_ids(texts, members.select("doc_id").distinct(), "left_semi")
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        with_text = tiles.join(candidates, "doc_id")
        return map_groups(
            with_text,
            ["bucket", "tile"],
            partial(_link_similar_pairs, settings),
            "node long, root long",
        )

    clusters = find_component_roots(
        stage_and_clean_shuffle(
            exact_edges.filter("node <> root").union(
                find_edges(_initial_tiles(members))
            )
        )
    )
    large_buckets = members.filter("n_tiles > 1")
    if (
        total_load := large_buckets.select("doc_id", "load")
        .distinct()
        .agg(F.sum("load"))
        .first()[0]
    ):
        eligible_ids = _prefilter_by_overlap(
            candidates.join(large_buckets, "doc_id", "left_semi"), total_load, settings
        )
        new_edges = stage_and_clean_shuffle(
            find_edges(
                _remaining_tiles(
                    large_buckets.join(eligible_ids, "doc_id", "left_semi"),
                    clusters,
                    settings,
                )
            )
        )
        clusters = (
            clusters
            if new_edges.isEmpty()
            else find_component_roots(clusters.union(new_edges))
        )
    for staged_df in (deduped, members, candidates):
        unstage(staged_df)

    ids = (
        signatures.select("doc_id")
        .distinct()
        .join(clusters.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    )
    return ids.selectExpr(
        "doc_id", "coalesce(root, doc_id) AS class_id", "root IS NULL AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep rows with the smallest ``doc_id`` in each cluster and rows with a null id, preserving all columns.

    Rows with the same non-null id and text are deduplicated deterministically.
    """
    retained = filter_by_ids(
        documents,
        cluster_near_duplicates(documents, settings).filter("NOT kept"),
        "left_anti",
    )
    duplicate_ids = stage_and_clean_shuffle(
        retained.select(document_id())
        .dropna()
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
    )
    if duplicate_ids.isEmpty():
        return retained
    unique, duplicates = (
        filter_by_ids(retained, duplicate_ids, how)
        for how in ("left_anti", "left_semi")
    )
    rows = duplicates.select(
        document_id(), sanitized_text(), F.struct("*").alias("row")
    )
    return unique.union(
        rows.groupBy("doc_id", "text")
        .agg(F.expr("min_by(row, to_json(row)) AS row"))
        .select("row.*")
    )


def _sublinear_tf(occurrences: np.ndarray) -> np.ndarray:
    return np.where(occurrences > 0, 1 + np.log(np.maximum(occurrences, 1)), 0)


def _compute_signatures(
    settings: MinHashSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in text_chunks(batches, _SIGNATURE_CHUNK_BYTES):
        words = tokenize_normalized(chunk["text"])
        rows, shingles, counts = count_terms(*words.shingles(settings.shingle_words))
        ranks = dart_signatures(
            rows,
            shingles,
            _sublinear_tf(counts),
            len(chunk),
            settings.bands * settings.band_size,
        )
        coordinates = combine_hashes(
            ranks[words.counts > 0].view(np.uint64), np.arange(ranks.shape[1])
        )
        buckets = coordinates.reshape(-1, settings.band_size).sum(axis=1).view(np.int64)
        yield (
            chunk["doc_id"],
            list(
                map(
                    xxhash.xxh3_128_digest,
                    chunk["text"].cast(pa.large_binary()).to_pylist(),
                )
            ),
            np.maximum(words.counts, _MIN_LOAD),
            to_list_array(
                counts_to_offsets((words.counts > 0) * settings.bands), buckets
            ),
        )


def _candidate_buckets(deduped: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return members of non-singleton buckets, keyed by a hash of the member ids to deduplicate identical buckets."""
    entries = deduped.selectExpr("root AS doc_id", "load", "explode(buckets) AS band")
    band_stats = entries.groupBy("band").agg(
        F.bit_xor(F.xxhash64("doc_id")).alias("bucket"),
        F.min("doc_id").alias("leader"),
        F.count("*").alias("n_members"),
        F.ceil(F.sum("load") / settings.tile_shingles).alias("n_tiles"),
    )
    members = join_lookup(
        entries, band_stats.filter("n_members > 1"), ["band"], "inner"
    )
    return members.select("bucket", "leader", "n_tiles", "doc_id", "load").distinct()


def _initial_tiles(members: DataFrame) -> DataFrame:
    tiles = "IF(doc_id = leader, sequence(0, n_tiles - 1), array(pmod(xxhash64(doc_id, bucket), n_tiles)))"
    return members.selectExpr(
        "bucket",
        f"explode({tiles}) AS tile",
        "doc_id",
        "true AS asks",
        "true AS answers",
    )


def _prefilter_by_overlap(
    texts: DataFrame, total_load: int, settings: MinHashSettings
) -> DataFrame:
    """Return the ``doc_id`` of texts whose fraction of weight shared with other texts meets the threshold."""
    keyed = texts.withColumn("text_key", F.xxhash64("text"))
    n_slices = total_load // _SLICE_SHINGLES + 1
    schema = (
        "slice long, shingles array<long>, text_keys array<long>, shares array<double>"
    )
    slices = map_texts(
        keyed, partial(_partition_shingles, settings.shingle_words, n_slices), schema
    )
    unique_fractions = map_groups(
        slices, ["slice"], _unique_weight_fractions, "text_key long, share double"
    ).groupBy("text_key")
    ineligible = unique_fractions.agg(F.sum("share").alias("share")).filter(
        F.col("share") > 1 - settings.threshold + 2 * _FLOAT_TOLERANCE
    )
    return keyed.join(ineligible, "text_key", "left_anti").select("doc_id")


def _partition_shingles(
    shingle_words: int, n_slices: int, chunk: pa.RecordBatch
) -> Columns:
    """Hash-partition a chunk's distinct shingles. Those unique to one text carry their fraction of its weight."""
    rows, shingles, counts = count_terms(
        *tokenize_normalized(chunk["text"]).shingles(shingle_words)
    )
    codes, first_indices = factorize(shingles)
    fractions = np.where(
        np.bincount(codes)[codes] == 1,
        _sublinear_tf(counts) / np.bincount(rows, _sublinear_tf(counts))[rows],
        0,
    )
    order = first_indices[np.argsort(shingles[first_indices] % n_slices)]
    slices = (shingles[order] % n_slices).view(np.int64)
    offsets = run_offsets(slices)
    columns = (shingles.view(np.int64), chunk["text_key"].to_numpy()[rows], fractions)
    return slices[offsets[:-1]], *(
        to_list_array(offsets, column[order]) for column in columns
    )


def _unique_weight_fractions(
    batch: pa.RecordBatch, slices: np.ndarray
) -> Iterator[Columns]:
    shingles, text_keys, fractions = (
        flatten_list_array(batch[name])[1]
        for name in ("shingles", "text_keys", "shares")
    )
    codes = factorize(shingles)[0]
    text_codes, first_indices = factorize(text_keys)
    yield text_keys[first_indices], np.bincount(
        text_codes, np.where(np.bincount(codes)[codes] == 1, fractions, 0)
    )


def _remaining_tiles(
    large_buckets: DataFrame, clusters: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Build tiles that compare members outside their bucket's largest cluster against all members of the bucket."""
    clustered = large_buckets.join(
        clusters.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    clustered = stage_and_clean_shuffle(
        clustered.selectExpr(
            "bucket", "doc_id", "load", "coalesce(root, doc_id) AS class_id"
        )
    )
    sizes = clustered.groupBy("bucket", "class_id").count()
    largest = sizes.groupBy("bucket").agg(
        F.expr("max(struct(count, class_id)).class_id AS largest")
    )
    roles = join_lookup(clustered, largest, ["bucket"]).selectExpr(
        "*", "class_id <> largest AS asks", "true AS answers"
    )
    return deal_tiles(
        stage_and_clean_shuffle(roles), ["bucket"], "doc_id", settings.tile_shingles
    )


def _link_similar_pairs(
    settings: MinHashSettings, batch: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[Columns]:
    """Yield a spanning forest of the pairs that meet the similarity threshold within each tile."""
    total_weights, rows, columns, weights = _build_overlap_matrix(
        batch["text"], tiles, settings.shingle_words
    )
    ids = batch["doc_id"].to_numpy()
    is_query, is_candidate = (
        batch[flag].to_numpy(zero_copy_only=False) for flag in ("asks", "answers")
    )
    edges = []
    for (start, stop), (lo, hi) in zip(
        pairwise(tiles), pairwise(np.searchsorted(rows, tiles))
    ):
        if hi > lo:
            left = np.flatnonzero(is_query[start:stop])
            right = np.flatnonzero(is_candidate[start:stop])
            intersection = _intersection_weight(
                rows[lo:hi] - start, columns[lo:hi], weights, left, right, stop - start
            )
            union = (
                total_weights[start + left, None]
                + total_weights[start + right]
                - intersection
            )
            left_idx, right_idx = np.nonzero(
                intersection >= (settings.threshold - _FLOAT_TOLERANCE) * union
            )
            pairs = ids[start + left[left_idx]], ids[start + right[right_idx]]
            edges.append(
                to_star_edges(*pairs) if len(left_idx) > 16 * (stop - start) else pairs
            )
    if edges:
        yield to_star_edges(*map(np.concatenate, zip(*edges)))


def _build_overlap_matrix(
    texts: pa.Array, tiles: np.ndarray, shingle_words: int
) -> tuple[np.ndarray, ...]:
    """Return each text's total weight and a sparse 0/1 matrix with column weights for computing intersections.

    The nth occurrence of a shingle is an element weighted by its marginal contribution, so the minimum of two
    shingle weights is the sum over shared elements. Elements that occur in the same texts of a tile, such as a
    shared passage, are merged into one column.
    """
    rows, shingles, counts = count_terms(
        *tokenize_normalized(texts).shingles(shingle_words)
    )
    total_weights = np.bincount(rows, _sublinear_tf(counts), len(texts))
    rows = np.repeat(rows, counts)
    nth = concat_ranges(1, counts)
    elements, first_indices = factorize(
        combine_hashes(
            np.repeat(shingles, counts),
            counts_to_parent_indices(np.diff(tiles))[rows] << 32 | nth,
        )
    )
    row_set_hashes = np.zeros(len(first_indices), np.uint64)
    np.add.at(row_set_hashes, elements, mix64(rows))

    shared = np.flatnonzero(np.bincount(elements) > 1)
    columns, representatives = factorize(row_set_hashes[shared])
    nth = nth[first_indices[shared]]
    column_index = np.full(len(first_indices), -1)
    column_index[shared[representatives]] = np.arange(len(representatives))
    entries = np.flatnonzero(column_index[elements] >= 0)
    return (
        total_weights,
        rows[entries],
        column_index[elements[entries]],
        np.bincount(columns, _sublinear_tf(nth) - _sublinear_tf(nth - 1)),
    )


def _intersection_weight(
    rows: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    intersection = np.zeros((len(left), len(right)))
    end = columns.max() + 1
    for start in range(columns.min(), end, _MATRIX_COLUMNS):
        stop = min(start + _MATRIX_COLUMNS, end)
        in_block = (columns >= start) & (columns < stop)
        block = np.zeros((n_rows, stop - start))
        block[rows[in_block], columns[in_block] - start] = 1
        intersection += (block[left] * weights[start:stop]) @ block[right].T
    return intersection
