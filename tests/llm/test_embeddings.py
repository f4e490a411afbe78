"""Tests for embedding near-duplicate detection against a brute-force pairwise comparison."""

from itertools import combinations
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpora import table, with_clashing_columns
from tillroll.llm.embeddings import (
    CrossPolytopeSettings,
    find_embedding_duplicates,
    hadamard_transform,
    probe_keys,
)


def make_embeddings_df(spark, rows):
    return table(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float32()),
        label=pa.int32(),
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(rows):
    valid = {}
    for vec_id, vector, label in rows:
        values = np.array(vector or [], np.float32).astype(float)
        if (
            vec_id is not None
            and label is not None
            and np.isfinite(values).all()
            and values.any()
        ):
            valid[vec_id] = (label, len(values)), l2_normalize(values)
    degrees = {vec_id: 0 for vec_id, _, _ in rows if vec_id is not None}
    components = {vec_id: {vec_id} for vec_id in degrees}
    for left, right in combinations(valid, 2):
        if (
            valid[left][0] == valid[right][0]
            and valid[left][1] @ valid[right][1] >= 0.93
        ):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return [
        (vec_id, degrees[vec_id], min(members), vec_id == min(members))
        for vec_id, members in components.items()
    ]


def test_fast_transform_matches_hadamard_matrix():
    indices = np.arange(16)
    assert np.allclose(
        hadamard_transform(np.eye(16)),
        (-1.0) ** np.bitwise_count(indices[:, None] & indices) / 4,
    )


@pytest.mark.parametrize("dimensions", [3, 64, 300])
def test_recall_at_similarity_threshold(dimensions):
    rng = np.random.default_rng(dimensions)
    settings = CrossPolytopeSettings()
    vectors = l2_normalize(rng.normal(size=(2000, dimensions)))
    probes = probe_keys(vectors, settings)
    primary_buckets = probe_keys(make_vectors_at_cosine(rng, vectors, 0.93), settings)[
        :, :, :1
    ]
    assert (probes == primary_buckets).any(axis=(1, 2)).mean() >= 0.97
    assert (
        dimensions == 3
        or (probes[1:] == primary_buckets[:-1]).any(axis=(1, 2)).mean() < 0.005
    )


def test_matches_brute_force_on_clusters_chains_duplicates_and_edge_cases(
    spark, many_partitions
):
    rng = np.random.default_rng(1)
    centre, *unrelated = l2_normalize(rng.normal(size=(30, 64)))
    cluster = [
        make_vectors_at_cosine(rng, centre, cosine)
        for cosine in rng.uniform(0.95, 1, 50)
    ]
    chain = [unrelated[0]]
    for _ in range(8):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.94))
    near_threshold = [
        make_vectors_at_cosine(rng, unrelated[1], 0.929),
        make_vectors_at_cosine(rng, unrelated[2], 0.931),
    ]
    vectors = [
        *cluster,
        *cluster[:5],
        *chain,
        *unrelated,
        *near_threshold,
        1e30 * centre,
        1e-30 * centre,
        -centre,
    ]
    rows = [
        (int(vec_id), list(vector), 1)
        for vec_id, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [1.0, 2.0],
        [1.0, 2.0, 0.0],
    ]
    rows += [(1000 + n, vector, 1) for n, vector in enumerate(edge_cases * 2)]
    rows += [
        (vec_id, list(centre), label)
        for vec_id, label in [(-1, 2), (-2, None), (-3, None), (None, 1)]
    ]
    rows.append(rows[0])

    result_df = find_embedding_duplicates(
        with_clashing_columns(make_embeddings_df(spark, rows)),
        CrossPolytopeSettings(tile_vectors=16),
    )
    assert_rows_equal(result_df.collect(), brute_force_duplicates(rows))


def test_empty_table(spark):
    result_df = find_embedding_duplicates(make_embeddings_df(spark, []))
    assert result_df.collect() == [] and [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
