"""Near-duplicate vector detection using cross-polytope LSH (Andoni et al., "Practical and Optimal LSH", 2015).

Each vector is rotated by three rounds of random sign flips and a fast Hadamard transform, then hashed to the nearest
signed axis. Several such hashes form the key for one table. A vector is indexed in its primary bucket and also
probes the nearest other buckets (multi-probe LSH). Candidate pairs are verified by cosine similarity in double
precision.

Identical vectors are deduplicated before the search. A pair is counted only in the first table where it collides,
so tasks can emit counts and spanning forests instead of shuffling a list of pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    slice_by_budget,
    combine_hashes,
    to_list_array,
    flatten_list_array,
    counts_to_parent_indices,
)
from tillroll.llm.linking import find_component_roots, deal_tiles, to_star_edges
from tillroll.llm.tasks import (
    Columns,
    map_groups,
    map_partitions,
    stage_and_clean_shuffle,
)
from tillroll.operators.joins import join_lookup

_ROTATION_ROUNDS = 3
# Short vectors are padded because there are few distinct Hadamard rotations in low dimensions.
_MIN_DIMENSIONS = 64
_PROBE_AXES = 4
_HASH_CHUNK_VALUES = 1 << 17

_BUCKET_KEYS = ["space", "hash_table", "key"]
_VALID_EMBEDDING_FILTER = """label IS NOT NULL AND exists(vector, x -> x <> 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


@dataclass(frozen=True)
class CrossPolytopeSettings:
    """Settings for cross-polytope LSH.

    With the defaults, recall at the threshold is 99.9% in 64 dimensions and 97% in 768, and higher for closer pairs.

    Each hash in a key divides the random collision rate by twice the dimension. In 64 dimensions the defaults
    therefore suit about ten million vectors per label. At the same recall, four hashes with 20 tables suit a billion
    vectors, and five hashes with 36 tables suit a hundred billion.
    """

    threshold: float = 0.93
    tables: int = 12
    hashes_per_key: int = 3
    probes: int = 8
    tile_vectors: int = 1000
    seed: int = 0


def find_embedding_duplicates(
    embeddings: DataFrame, settings: CrossPolytopeSettings = CrossPolytopeSettings()
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the smallest id in the component) and ``kept``.

    Two rows are linked if they have the same ``label`` and the cosine similarity of their ``embedding`` is at least
    the threshold. Rows with a null label, or a vector that is null, empty, zero or has a null or non-finite element,
    are never linked; nor are vectors of different lengths. For duplicate ids, one valid row is chosen
    deterministically. Rows with a null id are dropped, other columns are ignored, and empty input gives empty output.
    """
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "label", "embedding AS vector"
    ).dropna(subset="vec_id")
    digest_expr = "concat(xxhash64(label, vector), ':', xxhash64(1, vector, label))"
    vectors = vectors.selectExpr(
        "*", f"IF({_VALID_EMBEDDING_FILTER}, {digest_expr}, NULL) AS digest"
    )
    id_digests = stage_and_clean_shuffle(
        vectors.groupBy("vec_id").agg(F.min("digest").alias("digest"))
    )
    copy_counts = (
        id_digests.dropna()
        .groupBy("digest")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("n_copies"))
    )

    deduplicated = (
        vectors.filter("digest IS NOT NULL")
        .dropDuplicates(["digest"])
        .join(copy_counts, "digest")
    )
    deduplicated = deduplicated.selectExpr(
        "digest", "node", "n_copies", "xxhash64(label, size(vector)) AS space", "vector"
    )
    schema = f"{deduplicated.schema.toDDL()}, keys array<int>"
    hashed = stage_and_clean_shuffle(
        map_partitions(deduplicated, partial(_hash_batches, settings), schema)
    )

    tiles = deal_tiles(
        _candidate_bucket_members(hashed, settings.probes),
        _BUCKET_KEYS,
        "node",
        settings.tile_vectors,
    )
    tiled_vectors = tiles.join(hashed.drop("digest", "space"), "node")
    schema = "node long, root long, n_links long"
    verified_links = stage_and_clean_shuffle(
        map_groups(
            tiled_vectors,
            [*_BUCKET_KEYS, "tile"],
            partial(_verify_candidates, settings),
            schema,
        )
    )

    degrees = verified_links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = find_component_roots(verified_links.filter("node <> root"))
    node_summary = (
        hashed.select("digest", "node", "n_copies")
        .join(degrees, "node", "left")
        .join(components, "node", "left")
    )
    return join_lookup(id_digests, node_summary, ["digest"]).selectExpr(
        "vec_id",
        "coalesce(n_copies - 1, 0) + coalesce(n_links, 0) AS n_links",
        "coalesce(root, node, vec_id) AS component_id",
        "vec_id = coalesce(root, node, vec_id) AS kept",
    )


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Compute the orthonormal Walsh-Hadamard transform of each column in O(d log d); d must be a power of two."""
    size = len(columns)
    current = columns * columns.dtype.type(size**-0.5)
    scratch = np.empty_like(columns)
    for _ in range(size.bit_length() - 1):
        np.add(current[0::2], current[1::2], out=scratch[: size // 2])
        np.subtract(current[0::2], current[1::2], out=scratch[size // 2 :])
        current, scratch = scratch, current
    return current


def probe_keys(vectors: np.ndarray, settings: CrossPolytopeSettings) -> np.ndarray:
    """Return the bucket keys to probe for each unit vector and table: the primary key, then the next most likely."""
    n_vectors, dimensions = vectors.shape
    padded = np.zeros(
        (max(_MIN_DIMENSIONS, 1 << (dimensions - 1).bit_length()), n_vectors),
        np.float32,
    )
    padded[:dimensions] = vectors.T
    shape = (settings.tables, settings.hashes_per_key, _ROTATION_ROUNDS, len(padded), 1)
    signs = np.random.RandomState(settings.seed).choice(np.float32([-1, 1]), shape)
    n_axes = max(
        _PROBE_AXES, int(np.ceil(settings.probes ** (1 / settings.hashes_per_key)))
    )

    table_keys = []
    for table_signs in signs:
        keys = np.zeros((n_vectors, 1), np.uint64)
        costs = np.zeros((n_vectors, 1), np.float32)
        for rotation in table_signs:
            vertices, gaps = _nearest_vertices(padded, rotation, n_axes)
            keys = combine_hashes(keys[:, :, None], vertices[:, None, :]).reshape(
                n_vectors, -1
            )
            costs = (costs[:, :, None] + gaps[:, None, :]).reshape(n_vectors, -1)
            best_idx = np.argsort(costs, axis=1, kind="stable")[:, : settings.probes]
            keys = np.take_along_axis(keys, best_idx, 1)
            costs = np.take_along_axis(costs, best_idx, 1)
        table_keys.append(keys.astype(np.int32))
    return np.stack(table_keys, axis=1)


def _nearest_vertices(
    columns: np.ndarray, rotation: np.ndarray, n_axes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest signed axes after rotation, and each one's gap in magnitude from the nearest axis."""
    for signs in rotation:
        columns = hadamard_transform(columns * signs)
    rotated = np.ascontiguousarray(columns.T)
    magnitudes = np.abs(rotated)
    axes = np.empty((len(rotated), n_axes), np.int64)
    for rank in range(n_axes):
        axes[:, rank] = magnitudes.argmax(axis=1)
        magnitudes[np.arange(len(magnitudes)), axes[:, rank]] = -1
    nearest = np.take_along_axis(rotated, axes, 1)
    return axes * 2 + (nearest < 0), np.abs(nearest[:, :1]) - np.abs(nearest)


def _unit_vectors(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of the L2-normalized vectors. Scaling first prevents overflow when squaring."""
    offsets, values = flatten_list_array(column)
    values = values.astype(np.float64)
    rows = counts_to_parent_indices(np.diff(offsets))
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1])[rows]
    return (
        offsets,
        values / np.sqrt(np.add.reduceat(values * values, offsets[:-1]))[rows],
    )


def _hash_batches(
    settings: CrossPolytopeSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            length_group = batch.filter(lengths == length)
            for rows in slice_by_budget(
                np.full(len(length_group), max(length, _MIN_DIMENSIONS)),
                _HASH_CHUNK_VALUES,
            ):
                chunk = length_group[rows]
                keys = probe_keys(
                    _unit_vectors(chunk["vector"])[1].reshape(len(chunk), -1), settings
                )
                yield *chunk.columns, to_list_array(
                    np.arange(len(chunk) + 1) * keys[0].size, keys.ravel()
                )


def _candidate_bucket_members(hashed: DataFrame, n_probes: int) -> DataFrame:
    """Return the members of buckets where a probe hits an indexed vector with a smaller id. Most probes miss."""
    entries = hashed.selectExpr(
        "space", "node", "posexplode(keys) AS (probe, key)"
    ).selectExpr(
        "space",
        f"probe DIV {n_probes} AS hash_table",
        "key",
        "node",
        f"probe % {n_probes} = 0 AS answers",
    )
    bucket_min_ids = (
        entries.filter("answers")
        .groupBy(*_BUCKET_KEYS)
        .agg(F.min("node").alias("first"))
    )
    queries = stage_and_clean_shuffle(
        join_lookup(entries, bucket_min_ids, _BUCKET_KEYS, "inner").filter(
            "node > first"
        )
    )
    min_id_members = queries.selectExpr(
        *_BUCKET_KEYS, "first AS node", "true AS answers", "false AS asks"
    ).distinct()
    return (
        queries.drop("first")
        .withColumn("asks", F.lit(True))
        .unionByName(min_id_members)
        .withColumn("load", F.lit(1))
    )


def _verify_candidates(
    settings: CrossPolytopeSettings, batch: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[Columns]:
    """Verify candidate pairs, then yield a spanning forest of the new links and each vector's new link count.

    In each pair only the larger id probes for the smaller, so a pair collides at most once per table.
    """
    offsets, values = _unit_vectors(batch["vector"])
    keys = flatten_list_array(batch["keys"])[1].reshape(len(batch), settings.tables, -1)
    ids, n_copies, table_idx, is_query, is_indexed = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("node", "n_copies", "hash_table", "asks", "answers")
    )
    degrees = np.zeros(len(batch), np.int64)
    forest = []
    for start, stop in pairwise(tiles):
        vectors = values[offsets[start] : offsets[stop]].reshape(stop - start, -1)
        left = np.flatnonzero(is_query[start:stop])
        right = np.flatnonzero(is_indexed[start:stop])
        is_similar = vectors[left] @ vectors[right].T >= settings.threshold
        src, dst = np.nonzero(
            is_similar & (ids[start + left, None] > ids[start + right])
        )
        src, dst = start + left[src], start + right[dst]
        for earlier_table in range(table_idx[start]):
            if len(src):
                is_new = (keys[src, earlier_table] != keys[dst, earlier_table, :1]).all(
                    axis=1
                )
                src, dst = src[is_new], dst[is_new]
        if len(src):
            np.add.at(degrees, src, n_copies[dst])
            np.add.at(degrees, dst, n_copies[src])
            forest.append(to_star_edges(ids[src], ids[dst]))
    if forest:
        nodes, roots = to_star_edges(*map(np.concatenate, zip(*forest)))
        yield nodes, roots, np.zeros_like(nodes)
        yield ids[degrees > 0], ids[degrees > 0], degrees[degrees > 0]
