"""A naive Bayes language identification model over hashed byte trigrams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.errors import InputError
from tillroll.llm.arrays import counts_to_parent_indices
from tillroll.llm.corpus import document_id, sanitized_text
from tillroll.llm.tasks import Columns, map_partitions, text_chunks
from tillroll.llm.words import SPACE, tokenize_normalized

# Language tag for text that matches none of the model's languages.
UNDETERMINED = "und"
# Limits the size of the broadcast model, which takes about 256 KiB per language.
MAX_LANGUAGES = 400

_SLOT_BITS = 16
_SLOTS = 1 << _SLOT_BITS
# An unknown language is modelled as uniform over trigrams. Known languages are interpolated with it at this weight.
_BACKOFF_WEIGHT = 0.1
# Trigrams overlap and words repeat, so log likelihoods are scaled down to offset the independence assumption.
_TRIGRAM_OVERLAP_FACTOR = 3


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log ratios of each trigram's probability to its probability in an unknown language."""

    known: tuple[str, ...]
    log_ratios: np.ndarray

    @property
    def languages(self) -> tuple[str, ...]:
        """The known languages in order, followed by ``UNDETERMINED``."""
        return *self.known, UNDETERMINED

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log likelihood for each of ``languages``, up to a constant, and whether it has letters."""
        slots, offsets = _trigram_slots(texts)
        scores = np.zeros((len(texts), len(self.languages)))
        for language_idx, log_ratios in enumerate(self.log_ratios):
            scores[:, language_idx] = np.add.reduceat(
                log_ratios.take(slots), offsets[:-1], dtype=np.float64
            )
        return (
            scores / _TRIGRAM_OVERLAP_FACTOR,
            np.minimum.reduceat(slots, offsets[:-1]) < _SLOTS,
        )


def fit_language_model(
    examples: DataFrame, samples_per_language: int = 5_000
) -> LanguageModel:
    """Fit the model on full-text trigram counts from about ``samples_per_language`` documents per ``lang``.

    Languages with fewer documents use all of them. Documents are sampled by id hash and stratified by language,
    so rare languages are learned as well as common ones.
    """
    tag = F.lower(F.trim(F.col("lang").cast("string"))).alias("lang")
    labelled = examples.select(document_id(), tag, "text").filter(
        ~F.col("lang").isin("", UNDETERMINED)
    )
    doc_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise InputError(
            f"The column lang has over {MAX_LANGUAGES} values; it should hold language tags."
        )
    known_languages = sorted(doc_counts)
    doc_count_map = F.create_map(
        *[F.lit(part) for entry in doc_counts.items() for part in entry]
    ).cast("map<string, long>")
    sample = labelled.filter(
        F.pmod(F.xxhash64("doc_id"), doc_count_map[F.col("lang")])
        < samples_per_language
    )

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(len(known_languages) * (_SLOTS + 1), np.int64)
        for chunk in text_chunks(batches):
            slots, offsets = _trigram_slots(chunk["text"])
            language_idx = np.array(
                [known_languages.index(lang) for lang in chunk["lang"].to_pylist()]
            )
            np.add.at(
                totals,
                language_idx[counts_to_parent_indices(np.diff(offsets))] * (_SLOTS + 1)
                + slots,
                1,
            )
        yield np.flatnonzero(totals), totals[totals > 0]

    sparse_counts = map_partitions(
        sample.select("lang", sanitized_text()), count_trigrams, "cell long, n long"
    )
    sparse_counts = sparse_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(known_languages), _SLOTS + 1))
    counts.ravel()[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    probs = counts / np.maximum(counts[:, :_SLOTS].sum(axis=1, keepdims=True), 1)
    log_ratios = np.log(
        (1 - _BACKOFF_WEIGHT) * probs * _SLOTS + _BACKOFF_WEIGHT
    ).astype(np.float32)
    log_ratios[:, _SLOTS] = 0
    return LanguageModel(tuple(known_languages), log_ratios)


def _trigram_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slot of the trigram centred on each byte, and the text offsets.

    Non-letter bytes map to the sentinel slot ``_SLOTS``.
    """
    words = tokenize_normalized(texts)
    padded = np.pad(
        np.where(words.data > ord("9"), words.data, SPACE),
        (1, 2),
        constant_values=SPACE,
    )
    trigrams = np.ndarray(len(words.data), "<u4", padded, strides=(1,)) & 0xFFFFFF
    trigrams *= np.uint32(0x9E3779B1)
    trigrams >>= 32 - _SLOT_BITS
    return (
        np.where(padded[1:-2] == SPACE, _SLOTS, trigrams).astype(np.int64),
        words.text_starts,
    )
