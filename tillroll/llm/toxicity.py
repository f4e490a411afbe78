"""Toxicity scoring with a k-nearest-neighbour classifier that returns the nearest labelled examples as evidence.

Documents are TF-IDF vectors over words and word prefixes. A few toxic words barely affect cosine similarity over
the full vocabulary, so features are first selected using the labels (Yang and Pedersen, 1997): the vocabulary is
every term that the G-test associates with toxicity. Document frequencies are computed over the whole corpus.

A broadcast ``BlockMaxIndex`` finds each document's exact nearest neighbours, whose votes are weighted by squared
cosine similarity. A logistic regression, fitted on leave-one-out votes, calibrates the votes into a probability.
It also uses the density of vocabulary terms in the text, which cosine similarity does not capture.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    MISSING,
    HashTable,
    to_list_array,
    flatten_list_array,
    factorize,
    counts_to_offsets,
    counts_to_parent_indices,
)
from tillroll.llm.block_max import BlockMaxIndex, SparseVectors
from tillroll.llm.corpus import binary_labels, bounded_sample, select_id_and_text
from tillroll.llm.logistic import LogisticModel, fit_logistic
from tillroll.llm.tasks import (
    Columns,
    map_partitions,
    map_texts,
    stage_and_clean_shuffle,
    text_chunks,
)
from tillroll.llm.words import count_terms, tokenize_normalized, hash_slices

_PREFIX_LENGTHS = (4, 5, 6, 7)
# Critical value of the G statistic at p = 0.001.
_G_TEST_THRESHOLD = 10.83
# In a large sample even "the" can be significant, so a term must also be this many times as frequent in toxic examples.
_MIN_LIFT = 2
_MAX_BUFFERED_TERMS = 1 << 20
# Prior model: the odds are proportional to the toxic-to-clean vote ratio, and low when there are no votes.
_UNCALIBRATED_MODEL = LogisticModel(np.array([1.0, -1.0, 0.0]), -1.0)
_SCORE_SCHEMA = "doc_id long, score double, predicted int, evidence array<struct<doc_id: long, cosine: double, toxic: int>>"


@dataclass(frozen=True)
class NeighbourSettings:
    """Classifier settings. ``max_examples`` caps the number of labelled documents used, half per label.

    The vocabulary and the broadcast index contain only terms from those examples, so their size scales with it.
    """

    neighbours: int = 25
    evidence: int = 5
    max_examples: int = 20_000


def score_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    settings: NeighbourSettings = NeighbourSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` (1 if score >= 0.5) and ``evidence`` (nearest examples) per row.

    The score is the probability that the ``toxic`` label is 1 and depends only on the row's text. Ties between
    neighbours are broken by id. A text with no vocabulary terms, such as a null or empty one, has no neighbours
    and is scored like the examples that have none. Null or conflicting labels are ignored; with no labels, nothing
    is predicted toxic. Null and duplicate ids pass through, other columns are ignored, and empty input gives
    empty output.
    """
    sc = documents_df.sparkSession.sparkContext
    texts_df = select_id_and_text(documents_df)
    labelled_df = stage_and_clean_shuffle(
        binary_labels(labels_df, "toxic").join(
            texts_df.select("doc_id"), "doc_id", "left_semi"
        )
    )
    clean_df, toxic_df = (
        bounded_sample(
            labelled_df.filter(f"label = {label}"), settings.max_examples // 2
        )
        for label in (0, 1)
    )
    sampled_df = stage_and_clean_shuffle(clean_df.union(toxic_df))
    n_labelled = _label_counts(labelled_df)
    n_sampled = _label_counts(sampled_df)

    terms = select_terms(texts_df.join(F.broadcast(sampled_df), "doc_id"), n_sampled)
    count_fn = partial(_count_vocabulary, sc.broadcast(HashTable(terms)))
    term_counts_df = stage_and_clean_shuffle(
        map_texts(
            texts_df,
            count_fn,
            "doc_id long, n_words long, terms array<int>, counts array<int>",
        )
    )
    idf = _compute_idf(term_counts_df, len(terms))

    examples_df = term_counts_df.join(F.broadcast(sampled_df), "doc_id").groupBy(
        "doc_id", "label"
    )
    examples_df = (
        examples_df.agg(F.max(F.struct("n_words", "terms", "counts")).alias("row"))
        .select("*", "row.*")
        .drop("row")
    )
    classifier = NeighbourClassifier(
        examples_df.toArrow().sort_by("doc_id"),
        idf,
        n_labelled / np.maximum(n_sampled, 1),
        settings,
    )
    return map_partitions(
        term_counts_df, partial(_score_batches, sc.broadcast(classifier)), _SCORE_SCHEMA
    )


def select_terms(examples_df: DataFrame, n_examples: np.ndarray) -> np.ndarray:
    """Return the sorted hashes of all significant terms, given texts with a ``label`` column."""
    partial_counts_df = map_partitions(
        examples_df, _count_terms_by_label, "term long, clean long, toxic long"
    )
    totals_df = partial_counts_df.groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    significant_terms = (
        totals_df.filter(_g_statistic(*map(float, n_examples)) >= _G_TEST_THRESHOLD)
        .select("term")
        .toArrow()
    )
    return np.sort(significant_terms["term"].to_numpy().view(np.uint64))


class NeighbourClassifier:
    """A k-nearest-neighbour classifier over indexed examples, with logistic calibration of the votes."""

    def __init__(
        self,
        examples: pa.Table,
        idf: np.ndarray,
        label_weights: np.ndarray,
        settings: NeighbourSettings,
    ):
        batch = pa.record_batch(
            [column.combine_chunks() for column in examples.columns],
            schema=examples.schema,
        )
        self.ids = batch["doc_id"].to_numpy()
        self.labels = batch["label"].to_numpy()
        self.idf = idf
        self.label_weights = label_weights
        self.settings = settings
        vectors, density = self._vectors(batch)
        self.index = BlockMaxIndex(vectors, len(idf))

        neighbours, cosines = self.index.nearest(vectors, settings.neighbours + 1)
        exclude_mask = neighbours == np.arange(len(batch))[:, None]
        exclude_mask[:, -1] |= ~exclude_mask.any(axis=1)
        features = self._features(
            neighbours, np.where(exclude_mask, 0, cosines), density
        )
        self.curve = fit_logistic(
            features, self.labels, 1, label_weights[self.labels], _UNCALIBRATED_MODEL
        )

    def score(self, batch: pa.RecordBatch) -> Columns:
        """Score a batch of term counts and return the output columns."""
        vectors, density = self._vectors(batch)
        neighbours, cosines = self.index.nearest(vectors, self.settings.neighbours)
        scores = self.curve.probabilities(
            self._features(neighbours, cosines, density)
        ).round(9)
        evidence_mask = (neighbours != MISSING) & (
            np.arange(self.settings.neighbours) < self.settings.evidence
        )
        fields = [
            self.ids[neighbours[evidence_mask]],
            cosines[evidence_mask],
            self.labels[neighbours[evidence_mask]],
        ]
        evidence = pa.StructArray.from_arrays(fields, ["doc_id", "cosine", "toxic"])
        return (
            batch["doc_id"],
            scores,
            (scores >= 0.5).astype(np.int32),
            to_list_array(counts_to_offsets(evidence_mask.sum(1)), evidence),
        )

    def _vectors(self, batch: pa.RecordBatch) -> tuple[SparseVectors, np.ndarray]:
        (offsets, terms), counts = (
            flatten_list_array(batch["terms"]),
            flatten_list_array(batch["counts"])[1],
        )
        vectors = SparseVectors(
            offsets, terms, (1 + np.log(counts)) * self.idf[terms]
        ).normalized()
        occurrences = np.bincount(
            counts_to_parent_indices(vectors.sizes), counts, len(batch)
        )
        return vectors, occurrences / np.maximum(batch["n_words"].to_numpy(), 1)

    def _features(
        self, neighbours: np.ndarray, cosines: np.ndarray, density: np.ndarray
    ) -> np.ndarray:
        labels = np.append(self.labels, MISSING)[neighbours]
        toxic_votes, clean_votes = (
            (cosines**2 * (labels == label)).sum(axis=1) for label in (1, 0)
        )
        return np.log(
            np.column_stack([toxic_votes + 0.1, clean_votes + 0.1, density + 0.001])
        )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and word prefix, and the word count of each text."""
    tokens = tokenize_normalized(texts)
    row_indices = [tokens.rows]
    hashes = [tokens.hashes]
    lengths = tokens.ends - tokens.starts
    for prefix_length in _PREFIX_LENGTHS:
        token_indices = np.flatnonzero(lengths > prefix_length)
        row_indices.append(tokens.rows[token_indices])
        hashes.append(
            ~hash_slices(
                tokens.data,
                tokens.starts[token_indices],
                np.full(len(token_indices), prefix_length),
            )
        )
    return np.concatenate(row_indices), np.concatenate(hashes), tokens.counts


def _label_counts(labels_df: DataFrame) -> np.ndarray:
    return np.array(
        labels_df.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )


def _count_terms_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield partial document frequencies per term and label for one partition."""

    def aggregate_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> Columns:
        terms, labels = map(np.concatenate, zip(*parts))
        codes, first_indices = factorize(terms)
        return terms[first_indices].view(np.int64), *(
            np.bincount(codes[labels == label], minlength=len(first_indices))
            for label in (0, 1)
        )

    buffer = []
    for chunk in text_chunks(batches):
        row_indices, terms, _ = count_terms(*_extract_terms(chunk["text"])[:2])
        buffer.append((terms, chunk["label"].to_numpy()[row_indices]))
        if sum(len(terms) for terms, _ in buffer) >= _MAX_BUFFERED_TERMS:
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)


def _g_statistic(n_clean: float, n_toxic: float) -> Column:
    """Return the G statistic of a term's 2x2 contingency table, or null unless its toxic lift exceeds ``_MIN_LIFT``."""
    term_rate = F.try_divide(F.col("clean") + F.col("toxic"), F.lit(n_clean + n_toxic))
    cells = [
        (observed, rate * total)
        for count, total in ((F.col("clean"), n_clean), (F.col("toxic"), n_toxic))
        for observed, rate in ((count, term_rate), (total - count, 1 - term_rate))
    ]
    contributions = [
        F.coalesce(observed * F.log(F.try_divide(observed, expected)), F.lit(0))
        for observed, expected in cells
    ]
    return F.when(
        F.col("toxic") * n_clean > _MIN_LIFT * F.col("clean") * n_toxic,
        2 * sum(contributions),
    )


def _count_vocabulary(vocabulary: Broadcast, chunk: pa.RecordBatch) -> Columns:
    row_indices, hashes, n_words = _extract_terms(chunk["text"])
    row_indices, terms, counts = count_terms(row_indices, hashes)
    term_ids = vocabulary.value.get(terms)
    in_vocabulary = term_ids != MISSING
    offsets = counts_to_offsets(
        np.bincount(row_indices[in_vocabulary], minlength=len(chunk))
    )
    return (
        chunk["doc_id"],
        n_words,
        to_list_array(offsets, term_ids[in_vocabulary]),
        to_list_array(offsets, counts[in_vocabulary]),
    )


def _compute_idf(term_counts_df: DataFrame, n_terms: int) -> np.ndarray:
    doc_counts = (
        term_counts_df.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_frequencies = np.bincount(
        doc_counts["term"].to_numpy(), doc_counts["count"].to_numpy(), n_terms
    )
    return 1 + np.log((1 + term_counts_df.count()) / (1 + doc_frequencies))


def _score_batches(
    voters: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        yield voters.value.score(batch)
