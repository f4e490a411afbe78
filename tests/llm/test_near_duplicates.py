"""Test near-duplicate clustering against a brute-force pairwise comparison, and MinHash signature accuracy."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tillroll.llm import near_duplicates
from tillroll.llm.arrays import mix64
from tillroll.llm.darts import dart_signatures
from tillroll.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tillroll.llm.queries import minhash_dedup


def weighted_shingles(text) -> Counter:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    counts = Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def brute_force_clusters(rows):
    rows = [
        (doc_id, text or "", weighted_shingles(text))
        for doc_id, text in rows
        if doc_id is not None
    ]
    clusters = {doc_id: {doc_id} for doc_id, _, _ in rows}
    for (id_a, text_a, shingles_a), (id_b, text_b, shingles_b) in combinations(rows, 2):
        if (
            text_a == text_b
            or shingles_a
            and (shingles_a & shingles_b).total()
            >= (0.8 - 1e-9) * (shingles_a | shingles_b).total()
        ):
            clusters |= dict.fromkeys(merged := clusters[id_a] | clusters[id_b], merged)
    return [
        (doc_id, min(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    ]


@pytest.mark.parametrize(
    ("n_elements", "heaviest"), [(1, 3), (6, 0.9), (40, 20), (30_000, 2)]
)
def test_signature_match_rate_approximates_weighted_jaccard(n_elements, heaviest):
    weights = np.random.default_rng(n_elements).uniform(0.01, heaviest, (2, n_elements))
    rows = np.repeat([0, 2], n_elements)
    elements = np.tile(mix64(np.arange(n_elements)), 2)
    sig_a, empty_sig, sig_b = dart_signatures(rows, elements, weights.ravel(), 3, 4096)
    assert np.mean(sig_a == sig_b) == pytest.approx(
        weights.min(0).sum() / weights.max(0).sum(), abs=0.03
    )
    assert np.isfinite([sig_a, sig_b]).all() and np.isinf(empty_sig).all()
    assert np.array_equal(
        sig_a,
        dart_signatures(rows[:n_elements], elements[:n_elements], weights[0], 1, 4096)[
            0
        ],
    )


def test_clustering_handles_duplicates_transitive_matches_threshold_and_edge_cases(
    spark,
):
    base = generate_text(1, 104)
    threshold_text = generate_text(2, 14)
    rows = [
        *enumerate(
            [
                base,
                base,
                base.upper(),
                replace_words(base, 20, 40),
                replace_words(base, 20, 40, 60, 80),
            ],
            10,
        ),
        (20, replace_words(base, 10, 30, 50, mark="y")),
        (30, threshold_text),
        (31, " ".join(threshold_text.split()[:12])),
        (32, " ".join(threshold_text.split()[3:])),
        (40, generate_text(3, 60) + " la" * 9),
        (41, generate_text(3, 60) + " la" * 900),
        (50, "ONE!"),
        *edge_case_rows(),
    ]
    clusters = cluster_near_duplicates(
        with_clashing_columns(make_documents_df(spark, rows))
    ).collect()
    assert_rows_equal(clusters, brute_force_clusters(rows))
    assert {
        (14, 10, False),
        (20, 20, True),
        (31, 30, False),
        (32, 32, True),
        (41, 40, False),
    } <= set(clusters)


def test_large_buckets_preserve_matches_across_tiles(spark, many_partitions):
    rng = random.Random(0)
    borderline_base = generate_text(4, 120)
    similar_base = generate_text(5, 300)
    rows = [
        (n, replace_words(borderline_base, *rng.sample(range(5, 115, 7), 4)))
        for n in range(70)
    ]
    rows += [(100 + n, replace_words(similar_base, n)) for n in range(70)]
    expected = brute_force_clusters(rows)
    assert 3 < len({row[1] for row in expected}) < 60
    settings = MinHashSettings(bands=48, band_size=4, tile_shingles=1500)
    assert_rows_equal(
        cluster_near_duplicates(make_documents_df(spark, rows), settings).collect(),
        expected,
    )


def test_shared_boilerplate_alone_does_not_trigger_extra_comparisons(
    spark, monkeypatch
):
    boilerplate = generate_text(6, 100)
    compared_ids = []
    original_deal_tiles = near_duplicates.deal_tiles
    rows = [(n, f"{boilerplate} {generate_text(100 + n, 30)}") for n in range(80)]
    rows += [
        (100, f"{boilerplate} {generate_text(7, 8)}"),
        (101, f"{boilerplate} {generate_text(8, 8)}"),
    ]

    def deal_tiles_spy(members_df, *args):
        compared_ids.extend(row.doc_id for row in members_df.collect())
        return original_deal_tiles(members_df, *args)

    monkeypatch.setattr(near_duplicates, "deal_tiles", deal_tiles_spy)
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows), MinHashSettings(tile_shingles=600)
    )
    assert_rows_equal(clusters_df.collect(), brute_force_clusters(rows))
    assert set(compared_ids) == {100, 101}


def test_drop_near_duplicates_preserves_all_columns(spark):
    docs_df = with_clashing_columns(
        make_documents_df(
            spark, [(2, "same text"), (1, "same text"), (None, "same text")]
        )
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df).collect(),
        docs_df.filter("NOT doc_id <=> 2").collect(),
    )


def test_deduplicates_rows_with_same_id_and_text(spark):
    expected = [
        (1, "same text", "a"),
        (1, "another text", "a"),
        (3, None, None),
        (4, "alone", "a"),
    ]
    duplicates = [
        (1, "same text", "b"),
        (1, "same text", "a"),
        (2, "same text", "a"),
        (2, "same text", "a"),
        (3, None, None),
    ]
    assert_rows_equal(
        drop_near_duplicates(
            make_documents_df(spark, duplicates + expected, source=pa.string())
        ).collect(),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_minhash_dedup_matches_brute_force(spark, small_dir):
    rows = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows_equal(
        minhash_dedup(spark, small_dir).collect(), brute_force_clusters(rows)
    )
