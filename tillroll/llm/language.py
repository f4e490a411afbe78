"""Language identification by Bayesian fusion of text and metadata.

    P(language | all) ~ P(text | language) * P(declared tag | language) * P(language | host, suffix)

The text likelihood comes from ``language_model``. The other two terms are estimated from the whole input by summing
the text-only language probabilities ("votes") by declared tag, which measures each tag's reliability, and by host.
Priors are smoothed hierarchically: host towards domain, domain towards suffix, and suffix towards the corpus prior
adjusted for the suffix's country. Each level uses leave-one-out counts to avoid double-counting evidence.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions import quoted
from tillroll.llm.arrays import to_list_array
from tillroll.llm.corpus import filter_by_ids, sanitized_text
from tillroll.llm.language_model import UNDETERMINED, LanguageModel
from tillroll.llm.markup import (
    extract_declared_language,
    extract_host,
    extract_visible_text,
)
from tillroll.llm.tasks import Columns, map_texts, stage_and_clean_shuffle
from tillroll.operators.joins import join_lookup

# Country-code TLDs where each language is prevalent.
COUNTRY_SUFFIXES = {
    "de": ("at", "ch", "de"),
    "en": ("au", "ca", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("be", "ca", "ch", "fr"),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("be", "nl"),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_DOMAIN_PATTERN = r"[^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$"
# Pseudo-count given to the parent level's prior, and the odds multiplier for a country's languages.
_SMOOTHING = 10.0
_COUNTRY_ODDS = 20.0
# Noise floor added to the metadata probabilities so that they can't override strong text evidence.
_NOISE_RATE = 0.01


def page_evidence(pages: DataFrame) -> DataFrame:
    """Derive the ``text``, ``host`` and ``declared`` evidence columns from each page's ``url`` and ``html``."""
    return pages.withColumns(
        {
            "text": extract_visible_text("html"),
            "host": extract_host("url"),
            "declared": extract_declared_language("html"),
        }
    )


def document_evidence(documents: DataFrame) -> DataFrame:
    """Add evidence columns to plain documents, using ``source`` as the ``host`` and a null ``declared`` tag."""
    return documents.withColumns(
        {"host": F.lower("source"), "declared": F.lit(None).cast("string")}
    )


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    ids: Sequence[str] = ("doc_id",),
    min_confidence: float = 0.65,
) -> DataFrame:
    """Predict each row's language from its ``text``, ``host`` and ``declared`` tag.

    Returns the ``ids`` columns, ``language``, ``confidence``, ``text_language`` (the text-only prediction) and
    ``kept``, which is true if the language is known and its confidence is at least ``min_confidence``.

    Null inputs contribute no evidence. Text that has no letters or resembles no known language is labelled ``und``;
    text without letters has confidence 0. Ties go to the first tag in order. Null and duplicate ids pass through,
    other columns are ignored, and empty input gives empty output.
    """
    languages = model.languages
    model_broadcast = df.sparkSession.sparkContext.broadcast(model)
    tags = F.lit(list(languages))
    declared_idx = (
        F.coalesce(
            F.nullif(F.array_position(tags, F.lower("declared")), F.lit(0)),
            F.lit(len(languages)),
        )
        - 1
    )
    inputs = df.select(
        F.struct(*map(quoted, ids)).alias("ids"),
        F.col("host").cast("string"),
        F.when(F.col("declared").isNotNull(), declared_idx).cast("int").alias("claim"),
        sanitized_text(),
    )

    def score_texts(chunk: pa.RecordBatch) -> Columns:
        scores, has_letters = model_broadcast.value.log_likelihoods(chunk["text"])
        likelihoods = np.exp(scores - scores.max(axis=1, keepdims=True))
        votes = (
            likelihoods / likelihoods.sum(axis=1, keepdims=True) * has_letters[:, None]
        )
        return *chunk.columns[:-1], to_list_array(
            np.arange(len(chunk) + 1) * len(languages), votes.ravel()
        )

    schema = StructType(
        [*inputs.drop("text").schema, *StructType.fromDDL("votes array<double>")]
    )
    evidence = stage_and_clean_shuffle(map_texts(inputs, score_texts, schema))

    corpus_prior, tag_likelihoods = _corpus_statistics(evidence, len(languages))
    host_priors = _host_priors(evidence, languages, corpus_prior)
    prior = F.coalesce(
        _dirichlet_smooth(_subtract_clamped("host_votes", "votes"), "host_base"),
        F.lit(corpus_prior.tolist()),
    )
    tag_lookup = df.sparkSession.createDataFrame(
        pa.table(
            {"claim": range(len(tag_likelihoods)), "trust": tag_likelihoods.tolist()}
        )
    )
    joined = join_lookup(evidence, host_priors, ["host"]).join(
        F.broadcast(tag_lookup), "claim", "left"
    )
    metadata_weights = _multiply_elementwise(
        F.transform(prior, lambda prob: prob + _NOISE_RATE), "trust"
    )
    posteriors = joined.select(
        "ids", "votes", _multiply_elementwise("votes", metadata_weights).alias("odds")
    )

    def predict_language(weights_col: str) -> Column:
        best_tag = F.element_at(
            tags, F.array_position(weights_col, F.array_max(weights_col)).cast("int")
        )
        return F.when(F.array_max(weights_col) > 0, best_tag).otherwise(UNDETERMINED)

    confidence = F.coalesce(
        F.round(F.try_divide(F.array_max("odds"), _array_sum("odds")), 9), F.lit(0.0)
    )
    return posteriors.select(
        "ids.*",
        predict_language("odds").alias("language"),
        confidence.alias("confidence"),
        predict_language("votes").alias("text_language"),
        (
            (predict_language("odds") != UNDETERMINED) & (confidence >= min_confidence)
        ).alias("kept"),
    )


def filter_by_language(
    documents: DataFrame, model: LanguageModel, languages: Sequence[str] | None = None
) -> DataFrame:
    """Keep documents confidently identified as one of ``languages`` (by default, any known language).

    All columns are preserved. If a row is rejected, every row with its id is dropped; rows with a null id are kept.
    A model fitted without any labels cannot classify, so the input is returned unchanged.
    """
    if not model.known:
        return documents
    predictions = identify_languages(document_evidence(documents), model)
    is_accepted = F.col("kept") & F.col("language").isin(
        list(model.known if languages is None else languages)
    )
    return filter_by_ids(documents, predictions.filter(~is_accepted), "left_anti")


def _corpus_statistics(
    evidence: DataFrame, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the corpus-wide language prior and P(declared tag | language)."""
    language_counts = np.ones(n_languages)
    # Start from a prior that declared tags are about 80% accurate.
    confusion_matrix = _SMOOTHING * (0.8 * np.eye(n_languages) + 0.2 / n_languages)
    for declared_idx, votes in (
        evidence.groupBy("claim").agg(_sum_vectors("votes", n_languages)).collect()
    ):
        language_counts += votes
        if declared_idx is not None:
            confusion_matrix[declared_idx] += votes
    return (
        language_counts / language_counts.sum(),
        confusion_matrix / confusion_matrix.sum(axis=0) + _NOISE_RATE,
    )


def _host_priors(
    evidence: DataFrame, languages: Sequence[str], corpus_prior: np.ndarray
) -> DataFrame:
    """Return each ``host`` with its ``host_votes`` and the base distribution for smoothing them, ``host_base``.

    Regardless of page count, a host contributes at most one vote to its domain, as does a domain to its suffix.
    """

    def normalize_votes(votes_col: str) -> Column:
        totals = F.array_repeat(
            F.greatest(_array_sum(votes_col), F.lit(1.0)), len(languages)
        )
        return F.zip_with(votes_col, totals, lambda count, total: count / total)

    def aggregate_votes(df: DataFrame, votes_col: str, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            _sum_vectors(votes_col, len(languages)).alias(f"{keys[0]}_votes")
        )

    hosts = aggregate_votes(
        evidence.filter("host IS NOT NULL"), "votes", "host"
    ).withColumns(
        {
            "host_vote": normalize_votes("host_votes"),
            "domain": F.coalesce(
                F.regexp_substr("host", F.lit(_DOMAIN_PATTERN)), "host"
            ),
            "suffix": F.regexp_extract("host", r"\.([^.]+)$", 1),
        }
    )
    hosts = stage_and_clean_shuffle(hosts)
    domains = aggregate_votes(hosts, "host_vote", "domain", "suffix").withColumn(
        "domain_vote", normalize_votes("domain_votes")
    )
    country_weights = [
        F.when(
            F.col("suffix").isin(*COUNTRY_SUFFIXES.get(language, ())),
            _COUNTRY_ODDS * prob,
        ).otherwise(prob)
        for language, prob in zip(languages, corpus_prior.tolist())
    ]
    suffixes = aggregate_votes(domains, "domain_vote", "suffix").withColumn(
        "country", F.array(*country_weights)
    )

    domain_base = _dirichlet_smooth(
        _subtract_clamped("suffix_votes", "domain_vote"), normalize_votes("country")
    )
    domains = join_lookup(domains, suffixes, ["suffix"]).select(
        "domain", "domain_votes", domain_base.alias("base")
    )
    host_base = _dirichlet_smooth(
        _subtract_clamped("domain_votes", "host_vote"), "base"
    )
    return join_lookup(hosts, domains, ["domain"]).select(
        "host", "host_votes", host_base.alias("host_base")
    )


def _sum_vectors(vector_col: str, size: int) -> Column:
    return F.array(*(F.sum(F.col(vector_col)[i]) for i in range(size)))


def _array_sum(vector: Column | str) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def _subtract_clamped(left: str, right: str) -> Column:
    return F.zip_with(left, right, lambda x, y: F.greatest(x - y, F.lit(0.0)))


def _multiply_elementwise(vector: Column | str, factors: Column | str) -> Column:
    """Return the elementwise product, or ``vector`` unchanged if ``factors`` is null."""
    return F.coalesce(F.zip_with(vector, factors, lambda x, y: x * y), vector)


def _dirichlet_smooth(votes: Column, base: Column | str) -> Column:
    """Return the Dirichlet posterior mean, adding ``_SMOOTHING`` pseudo-counts distributed according to ``base``."""
    smoothed_counts = F.zip_with(
        votes, base, lambda count, prob: count + _SMOOTHING * prob
    )
    return F.zip_with(
        smoothed_counts,
        F.array_repeat(_array_sum(votes) + _SMOOTHING, F.size(base)),
        lambda count, total: count / total,
    )
