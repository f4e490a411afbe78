"""DataFrame helpers shared by the operators: reading text, sampling examples and filtering documents by ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tasks import stage_and_clean_shuffle
from tillroll.operators.ordering import top_n_rows

# Maximum number of IDs to broadcast to executors, about 30 MB in a join's hash table.
MAX_BROADCAST_IDS = 1_000_000

FOLDS = 5


def document_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return the ``text`` column as tasks expect it: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with columns that an operator adds."""
    return docs_df.select(document_id(), sanitized_text())


def is_held_out() -> Column:
    """Check whether a document is in the 20% holdout split used for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one (``doc_id``, ``label``) row per document, dropping conflicting labels and those other than 0 or 1."""
    typed_df = labels.select(
        document_id(), F.col(label_col).try_cast("int").alias("label")
    )
    grouped = typed_df.filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy(
        "doc_id"
    )
    return (
        grouped.agg(F.min("label").alias("label"), F.max("label").alias("top"))
        .filter("label = top")
        .drop("top")
    )


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Deterministically sample at most ``size`` rows from a materialized DataFrame, using a hash of ``doc_id``."""
    return top_n_rows(df, [F.xxhash64("doc_id"), *df.columns], size, df.count())


def filter_by_ids(docs_df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the documents whose ``doc_id`` is in ``ids``.

    The IDs are counted first. Up to ``MAX_BROADCAST_IDS`` are broadcast to avoid shuffling the text; larger sets
    use a shuffle join, with the same result.
    """
    ids = stage_and_clean_shuffle(ids.select("doc_id"))
    right_df = F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    return docs_df.join(right_df, docs_df["doc_id"] == ids["doc_id"], how)
