"""Corpus preprocessing pipeline: language filtering, MinHash and substring deduplication, decontamination, BPE.

Each stage consumes the output of the previous stage. All stages but the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import quoted
from tillroll.llm.bpe import encode_documents
from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.language import filter_by_language
from tillroll.llm.language_model import fit_language_model
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.substrings import remove_repeated_passages
from tillroll.llm.tasks import stage_and_clean_shuffle
from tillroll.session import unstage
from tillroll.sources.tables import read_table

# Shorter repeats are mostly common phrases, and removing them would break up sentences (Lee et al., 2022).
PASSAGE_WORDS = 50


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not confidently identified as one of the corpus's labelled languages."""
    return filter_by_language(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document and recompute ``n_chars``. Drop documents that lose every word."""
    packed_df = docs.select(
        "doc_id", "text", F.struct(*map(quoted, docs.drop("text").columns)).alias("row")
    )
    deduped_df = remove_repeated_passages(
        packed_df, PASSAGE_WORDS, seed_words=13, measure_repeats=False
    )
    updated_columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return deduped_df.filter("n_removed < n_words OR n_words = 0").select(
        *(
            updated_columns.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, plus the SHA-256 of the decoded text for round-trip validation."""
    return encode_documents(docs, round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", filter_languages),
    ("minhash_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = raw_df = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        previous_df = docs
        docs = stage_and_clean_shuffle(apply_stage(spark, docs, sf_dir))
        if previous_df is not raw_df:
            unstage(previous_df)
    return docs
