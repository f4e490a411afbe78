"""Tests for quality and toxicity scoring on held-out labels, and nearest-neighbour search against brute force."""

import pickle
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)
from tillroll.llm.arrays import MISSING, counts_to_offsets
from tillroll.llm.block_max import BlockMaxIndex, SparseVectors
from tillroll.llm.corpus import binary_labels
from tillroll.llm.quality import CoTrainingSettings, score_quality
from tillroll.llm.queries import quality_scores, toxicity_scores
from tillroll.llm.toxicity import NeighbourSettings, score_toxicity, select_terms


def labels(spark, rows, column):
    return table(spark, list(rows), **{"doc_id": pa.int64(), column: pa.int32()})


def to_sparse_vectors(matrix) -> SparseVectors:
    return SparseVectors(
        counts_to_offsets((matrix > 0).sum(1)),
        np.nonzero(matrix)[1],
        matrix[matrix > 0],
    ).normalized()


@pytest.mark.parametrize(
    ("n_examples", "n_terms"), [(0, 5), (3, 5), (700, 6), (700, 200)]
)
def test_nearest_neighbours_are_exact_and_break_ties_by_lowest_index(
    n_examples, n_terms
):
    rng = np.random.default_rng(n_terms)
    shape = (n_examples + 300, n_terms)
    matrix = (
        rng.integers(1, 3, shape)
        * (rng.random(shape) < 0.5 / np.arange(1, n_terms + 1) ** 0.7)
        * 1.0
    )
    indices, cosines = BlockMaxIndex(to_sparse_vectors(matrix[300:]), n_terms).nearest(
        to_sparse_vectors(matrix[:300]), 10
    )

    unit_vectors = matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9
    )
    for row, dot_products in enumerate(
        (unit_vectors[:300] @ unit_vectors[300:].T).round(9)
    ):
        expected = [
            i
            for i in np.argsort(-dot_products, kind="stable")[:10]
            if dot_products[i] > 0
        ]
        assert indices[row].tolist() == expected + [MISSING] * (10 - len(expected))
        assert cosines[row, : len(expected)] == pytest.approx(dot_products[expected])


def test_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    matrix = np.column_stack([np.full(6400, 0.1), np.eye(50)[np.arange(6400) % 50]])
    calls = []
    original_cosines = BlockMaxIndex._cosines
    monkeypatch.setattr(
        BlockMaxIndex,
        "_cosines",
        lambda *args: calls.append(1) or original_cosines(*args),
    )
    BlockMaxIndex(to_sparse_vectors(matrix), 51).nearest(
        to_sparse_vectors(matrix[:1]), 10
    )
    assert len(calls) == 1


def test_index_size_scales_with_postings_not_terms_times_blocks():
    n_terms = 128_000
    examples = SparseVectors(
        np.arange(0, n_terms + 1, 10), np.arange(n_terms), np.ones(n_terms)
    ).normalized()
    index = BlockMaxIndex(examples, n_terms)
    query_rows = np.arange(0, len(examples), 9)
    assert index.nearest(examples.take(query_rows), 2)[0].tolist() == [
        [row, MISSING] for row in query_rows
    ]
    assert len(pickle.dumps(index)) < 100 * n_terms


def test_drops_invalid_and_conflicting_labels(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, None),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 7),
        (None, 1),
    ]
    assert sorted(binary_labels(labels(spark, rows, "toxic"), "toxic").collect()) == [
        (1, 1),
        (2, 0),
    ]


def test_toxicity_generalizes_to_inflected_insults(spark):
    def make_text(n):
        insults = [
            random.Random(n + k).choice(["grumblefog", "snarkle"])
            + generate_text(n + k, 1)
            for k in range(3)
        ]
        return " ".join([generate_text(n, 80), *insults * (n % 4 == 0)])

    rows = [
        *((n, make_text(n)) for n in range(300)),
        (5000, make_text(0)),
        *edge_case_rows(),
    ]
    labels_df = labels(
        spark, [(n, int(n % 4 == 0)) for n in range(200)] + [(777, 1)], "toxic"
    )
    settings = NeighbourSettings(max_examples=120)
    scored = score_toxicity(
        *map(with_clashing_columns, (make_documents_df(spark, rows), labels_df)),
        settings,
    ).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert sorted(row.doc_id for row in scored if row.predicted) == [
        *range(0, 300, 4),
        5000,
    ]
    by_id = {row.doc_id: row for row in scored}
    assert by_id[5000][1:] == by_id[0][1:] and by_id[9000].evidence == []
    assert [
        (hit.doc_id % 4, hit.doc_id < 200, hit.toxic) for hit in by_id[296].evidence
    ] == [(0, True, 1)] * 5
    assert_rows_equal(
        score_toxicity(
            make_documents_df(spark, rows, 1), labels_df, settings
        ).collect(),
        scored,
    )


def test_common_term_weakly_correlated_with_label_is_not_selected(spark):
    rows = [
        (n, "the" * (n % 20 < 10 + 2 * (n % 2)) + " ugh" * (n % 4 == 1), n % 2)
        for n in range(8000)
    ]
    examples_df = make_documents_df(spark, rows, label=pa.int32())
    assert len(select_terms(examples_df, np.array([4000, 4000]))) == 1


def test_learns_insult_that_only_cooccurs_with_more_frequent_one(spark):
    # Both insults are made up for the test.
    rows = [
        (
            n,
            generate_text(n, 40)
            + " grumblefog" * (n % 4 == 0)
            + " snarkle" * (n % 8 == 0),
        )
        for n in range(200)
    ]
    labels_df = labels(spark, [(n, int(n % 4 == 0)) for n in range(200)], "toxic")
    scored_df = score_toxicity(
        make_documents_df(
            spark, [*rows, (-2, ""), (-1, f"{generate_text('new', 40)} snarkle")]
        ),
        labels_df,
    )
    empty_row, toxic_row = sorted(scored_df.filter("doc_id < 0").collect())
    assert [(hit.doc_id % 8, hit.toxic) for hit in toxic_row.evidence] == [(0, 1)] * 5
    assert (empty_row.predicted, toxic_row.predicted) == (0, 1)


def test_every_significant_term_is_indexed(spark):
    words = [f"{n:04}" for n in range(6000)]
    rows = [(n, " ".join(words) if n % 2 else "fine") for n in range(20)]
    labels_df = labels(spark, [(n, n % 2) for n in range(20)], "toxic")
    scored_df = score_toxicity(
        make_documents_df(spark, [*rows, *enumerate(words, 100)]), labels_df
    )
    assert scored_df.filter("doc_id >= 100 AND size(evidence) = 5").count() == len(
        words
    )


def test_co_training_learns_quality_of_unlabelled_sources(spark):
    def make_row(n, source, suffix):
        return (
            n,
            " ".join(word + suffix for word in generate_text(n, 60).split()),
            source,
        )

    labelled = [
        make_row(n, *(("shop", "$$$") if n % 2 else ("library", "")))
        for n in range(200)
    ]
    unlabelled = [
        make_row(n, *(("casino", "$$$") if n % 2 else ("archive", "")))
        for n in range(200, 800)
    ]
    docs_df = make_documents_df(
        spark,
        [*labelled, *unlabelled, (-1, "", "casino"), (-2, "", "archive")],
        source=pa.string(),
    )
    labels_df = labels(spark, [(n, 1 - n % 2) for n in range(200)], "quality")

    def compute_log_odds_ratio(rounds):
        scores_df = score_quality(
            docs_df, labels_df, ["source"], CoTrainingSettings(rounds=rounds)
        ).filter("doc_id < 0")
        archive_score, casino_score = (
            row.metadata_score for row in sorted(scores_df.collect())
        )
        return np.log(
            archive_score / (1 - archive_score) * (1 - casino_score) / casino_score
        )

    assert (
        compute_log_odds_ratio(0) == pytest.approx(0, abs=1e-4)
        and compute_log_odds_ratio(2) > 1
    )


def test_unlabelled_edge_case_rows_and_empty_tables(spark):
    df = with_clashing_columns(
        make_documents_df(
            spark, [(*row, None) for row in edge_case_rows()], source=pa.string()
        )
    )
    assert [
        row.score
        for row in score_quality(df, labels(spark, [], "quality"), ["source"]).collect()
    ] == [0.5] * 17
    assert [
        row.predicted
        for row in score_toxicity(df, labels(spark, [], "toxic")).collect()
    ] == [0] * 17
    assert (
        score_quality(
            make_documents_df(spark, []), labels(spark, [(1, 1)], "quality"), []
        ).collect()
        == []
    )
    assert (
        score_toxicity(
            make_documents_df(spark, []), labels(spark, [(1, 1)], "toxic")
        ).collect()
        == []
    )


def test_single_class_labels(spark):
    docs_df = make_documents_df(spark, edge_case_rows())
    label_rows = [(n, 1) for n in range(8998, 9005)]
    assert all(
        0 <= row.score <= 1
        for row in score_quality(
            docs_df, labels(spark, label_rows, "quality"), []
        ).collect()
    )
    assert all(
        0 <= row.score <= 1
        for row in score_toxicity(docs_df, labels(spark, label_rows, "toxic")).collect()
    )


@pytest.mark.parametrize(
    ("job", "column"), [(quality_scores, "quality"), (toxicity_scores, "toxic")]
)
def test_held_out_accuracy(spark, medium_dir, job, column):
    scores_df = job(spark, medium_dir)
    rows = scores_df.join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    y_true, y_pred, y_score = np.array(
        [(row[column], row.predicted, row.score) for row in rows if row.held_out]
    ).T
    assert (
        np.mean(y_true == y_pred) >= 0.93
        and np.mean((y_score - y_true) ** 2) < 0.6 * y_true.var()
    )
