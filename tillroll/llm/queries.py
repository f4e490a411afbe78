"""Corpus jobs that run each operator with its production settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.bpe import DEFAULT_RANKS, encode_documents
from tillroll.llm.corpus import is_held_out
from tillroll.llm.decontamination import flag_contaminated
from tillroll.llm.embeddings import find_embedding_duplicates
from tillroll.llm.language import document_evidence, identify_languages, page_evidence
from tillroll.llm.language_model import fit_language_model
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.near_duplicates import cluster_near_duplicates
from tillroll.llm.quality import score_quality
from tillroll.llm.substrings import remove_repeated_passages
from tillroll.llm.token_counts import DEFAULT_MODEL, count_tokens
from tillroll.llm.toxicity import score_toxicity
from tillroll.sources.tables import read_table


def substring_dedup(
    spark: SparkSession, data_dir: str, min_words: int = 13
) -> DataFrame:
    """Remove passages found in earlier documents and return word counts and the SHA-256 of each remaining text."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(texts, min_words, single_spaced=True).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2("text", 256).alias("kept_sha256"),
        "longest_repeat",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. Training excludes the 20% ``held_out`` labels."""
    scores = score_quality(
        read_table(spark, data_dir, "documents"), _training_labels(spark, data_dir)
    )
    return scores.select("doc_id", is_held_out().alias("held_out"), *scores.columns[1:])


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches at cosine similarity >= 0.93 and its connected component."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best match."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and similarity >= 0.8."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic. Training excludes the 20% ``held_out`` labels."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"), _training_labels(spark, data_dir)
    )
    evidence = F.to_json("evidence").alias("evidence")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", evidence
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str = DEFAULT_RANKS
) -> DataFrame:
    """Return each document's byte-level BPE token count and SHA-256 hashes of its token ids and decoded bytes."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), ranks_path, round_trip=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    model_path: str = DEFAULT_MODEL,
    limit: int = 4096,
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length ``limit``."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), model_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document names or quotes, with the positions of the base phrases."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and web page. Each row has either a ``doc_id`` or a ``page_id``."""
    documents, pages = (
        read_table(spark, data_dir, name) for name in ("documents", "pages")
    )
    evidence = document_evidence(
        documents.select("doc_id", "text", "source")
    ).unionByName(
        page_evidence(pages.select("page_id", "url", "html")), allowMissingColumns=True
    )
    return identify_languages(
        evidence, fit_language_model(documents), ids=("doc_id", "page_id")
    )


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())
