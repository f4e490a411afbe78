"""Deduplicate and filter raw transactions into valid sales.

Each feed is cleaned independently, in three stages whose order matters: remove exact duplicates, drop failed
payment attempts whose transaction also succeeded, then require a positive quantity. A successful payment with
an invalid quantity therefore still supersedes its failed attempts, and a failure with no success is kept.

``scope`` lists additional grouping columns within which rows are compared, such as the source workbook.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.privacy import row_fingerprint
from tillroll.functions.text import equals_normalized
from tillroll.operators.dedupe import drop_exact_duplicates
from tillroll.operators.joins import join_lookup
from tillroll.operators.screen import flag_possible_duplicates
from tillroll.schema import BUSINESS_COLUMNS, FAILED, SUCCESSFUL

PAYMENT_KEY = ("data_source", "transaction_id")

EXACT_DUPLICATE = "exact_duplicate"
PAYMENT_CONFLICT = "payment_conflict"
INVALID_QUANTITY = "invalid_quantity"


@cache
def has_status(status: str) -> Column:
    """Return whether the payment status equals ``status``, ignoring case and padding. Never null."""
    return equals_normalized("payment_status", status)


@cache
def is_positive(name: str) -> Column:
    """Return whether the column is greater than 0. False for null and NaN."""
    return F.coalesce((F.col(name) > 0) & ~F.isnan(name), F.lit(False))


@cache
def fingerprint() -> Column:
    """Return a hash of the data source and business columns that identifies exact duplicates within a feed."""
    return row_fingerprint({"data_source": "string", **BUSINESS_COLUMNS}).alias(
        "fingerprint"
    )


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Append a ``fingerprint`` column to raw rows.

    It must stay after its source columns for as long as they are present. Joining by column name would move it
    to the front, and the optimizer would then spend seconds inferring a constraint for each subset of them.
    """
    return df.select("*", fingerprint())


def keep_positive(df: DataFrame, name: str = "quantity") -> DataFrame:
    """Keep rows where the column is greater than 0 and not NaN."""
    return df.filter(f"{name} > 0 AND NOT isnan({name})")


def deduplicate_feeds(
    feeds: DataFrame, *aggregates: Column, scope: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate each feed on its raw business columns, keeping the lowest ``row_id``."""
    return drop_exact_duplicates(
        feeds, [*scope, "data_source", *BUSINESS_COLUMNS], "row_id", *aggregates
    )


def find_recovered_payments(
    attempts: DataFrame, success_marker: Column, scope: Sequence[str] = ()
) -> DataFrame:
    """Find transactions that have both a failed and a successful payment attempt.

    ``settled_by`` is the minimum ``success_marker`` over the successful attempts. Null ids form a single group.
    Only the key, status and marker are read, and only the few matching transactions reach the downstream join.
    """
    outcomes = attempts.groupBy(*scope, *PAYMENT_KEY).agg(
        F.min(F.when(has_status(SUCCESSFUL), success_marker)).alias("settled_by"),
        F.bool_or(has_status(FAILED)).alias("has_failed"),
    )
    return outcomes.filter("has_failed AND settled_by IS NOT NULL").drop("has_failed")


def deduplicate_attempts(
    feeds: DataFrame, *aggregates: Column, scope: Sequence[str] = ()
) -> DataFrame:
    """Apply ``deduplicate_feeds`` and add the ``is_failed`` flag used by ``flag_settled_failures``.

    The flag is an aggregate to prevent predicate pushdown below the grouping, so failed and non-failed rows share
    one scan and one shuffle. Filters on the status itself would be pushed down, causing a separate scan for each.
    """
    return deduplicate_feeds(
        feeds,
        F.bool_or(has_status(FAILED)).alias("is_failed"),
        *aggregates,
        scope=scope,
    )


def flag_settled_failures(
    df: DataFrame, recovered: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``settled_by`` from ``recovered`` to failed rows. All other rows bypass the join and its shuffle.

    If an ``is_failed`` column is present, it is used instead of the payment status and then dropped.
    """
    is_failed = F.col("is_failed") if "is_failed" in df.columns else has_status(FAILED)
    failures = join_lookup(df.filter(is_failed), recovered, [*scope, *PAYMENT_KEY])
    return failures.unionByName(df.filter(~is_failed), allowMissingColumns=True).drop(
        "is_failed"
    )


def resolve_payment_conflicts(
    df: DataFrame, attempts: DataFrame | None = None, scope: Sequence[str] = ()
) -> DataFrame:
    """Drop the failed rows of transactions that also succeeded.

    Payment outcomes are read from ``attempts``, which defaults to ``df``. Passing the feed from before
    deduplication gives the same result and scans only two columns.
    """
    recovered = find_recovered_payments(
        df if attempts is None else attempts, F.lit(True), scope
    )
    return (
        flag_settled_failures(df, recovered, scope)
        .filter("settled_by IS NULL")
        .drop("settled_by")
    )


def filter_valid_sales(
    feeds: DataFrame, scope: Sequence[str] = (), attempts: DataFrame | None = None
) -> DataFrame:
    """Return the raw rows that pass all three cleaning stages. ``attempts`` defaults to ``feeds``."""
    attempts = feeds if attempts is None else attempts
    return keep_positive(
        resolve_payment_conflicts(
            deduplicate_attempts(feeds, scope=scope), attempts, scope
        )
    )


def classify_rows(
    feeds: DataFrame, scope: Sequence[str] = (), attempts: DataFrame | None = None
) -> DataFrame:
    """Deduplicate rows, adding a ``copies`` count and a ``removed_as`` reason that is null for valid sales."""
    deduplicated = deduplicate_attempts(
        feeds, F.count("*").alias("copies"), scope=scope
    )
    recovered = find_recovered_payments(
        feeds if attempts is None else attempts, F.lit(True), scope
    )
    flagged = flag_settled_failures(deduplicated, recovered, scope)
    reason = F.when(F.isnotnull("settled_by"), PAYMENT_CONFLICT).when(
        ~is_positive("quantity"), INVALID_QUANTITY
    )
    return flagged.withColumn("removed_as", reason).drop("settled_by")


def classify_rows_low_shuffle(feeds: DataFrame) -> DataFrame:
    """Return the same result as ``classify_rows`` with a much smaller shuffle, at the cost of two extra scans.

    Only failed rows and possible duplicates are shuffled. All other rows are classified map-side.
    """
    flagged = flag_possible_duplicates(feeds, ["data_source", *BUSINESS_COLUMNS])
    needs_shuffle = F.col("may_repeat") | has_status(FAILED)
    classified = classify_rows(flagged.filter(needs_shuffle), attempts=feeds)
    # Adding 0 normalizes -0.0 to 0.0, matching groupBy.
    normalized_doubles = {
        name: F.col(name) + 0.0
        for name, dtype in BUSINESS_COLUMNS.items()
        if dtype == "double"
    }
    classification = {
        "copies": F.lit(1),
        "removed_as": F.when(~is_positive("quantity"), INVALID_QUANTITY),
    }
    return classified.union(
        flagged.filter(~needs_shuffle)
        .withColumns(normalized_doubles | classification)
        .select(*classified.columns)
    )


def extract_valid_sales(classified: DataFrame) -> DataFrame:
    """Extract valid sales from already classified rows. The result matches ``filter_valid_sales``."""
    return classified.filter("removed_as IS NULL").drop("removed_as", "copies")
